"""Identify the language of texts with error-correcting output codes.

Every language gets a codeword. For each bit, a binary classifier tells the
languages with a 1 from those with a 0 by the log-odds of a text's character
trigrams. Decoding picks the language whose codeword has the smallest loss, where
reliable bits weigh more, and flags texts for which a second one is about as near.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.tasks import ship_code

#: Trigrams are hashed to this many features.
FEATURE_BITS = 14
#: Up to this many languages all possible bits are used; beyond, a random code of 15 + 3 log2(n) bits.
EXHAUSTIVE = 6
#: A text counts as this many trigrams at most, so that long texts don't all score 1.
EVIDENCE = 60
#: Texts that score less are ambiguous.
SURE = 0.6
#: Texts handled together, in characters.
CHUNK = 1_000_000
UNKNOWN = "und"


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the trigrams of all texts in one array, and where each text starts.

    Case, digits and signs don't count; every text has two trigrams at least.
    """
    joined = [f"  {text.lower()}  " for text in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), "<u4").copy()
    codes[(codes < 97) | ((codes > 122) & (codes < 170))] = 32
    mixed = codes[:-2] * np.uint32(0x9E3779B1)
    mixed += codes[1:-1] * np.uint32(0x85EBCA77)
    mixed ^= mixed >> np.uint32(15)
    mixed += codes[2:] * np.uint32(0xC2B2AE3D)
    mixed *= np.uint32(0x27D4EB2F)
    starts = np.cumsum([0, *map(len, joined[:-1])])
    return (mixed >> np.uint32(32 - FEATURE_BITS)).astype(np.int32), starts


def in_chunks(texts: list[str]) -> Iterator[slice]:
    """Slices of consecutive texts with about ``CHUNK`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages; no bit is the same for all."""
    if n < 2:
        return np.zeros((n, 0), np.int8)
    if n <= EXHAUSTIVE:
        bits = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(bits, np.int8).reshape(-1, n).T
    size = 15 + 3 * int(np.ceil(np.log2(n)))
    codes = (np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (n, size)) for seed in range(200))

    def distance(code: np.ndarray) -> int:
        apart = (code[:, None] != code[None]).sum(2)
        return int(apart[~np.eye(n, dtype=bool)].min())

    best = max(codes, key=distance)
    return best[:, np.abs(best.sum(0)) < n]


@dataclass
class LanguageModel:
    """Languages, their codewords, and a weight for each bit and feature."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        """Make the binary classifiers from the feature counts of each language."""
        languages = sorted(counts)
        codes = codewords(len(languages))
        # Languages count alike, however many texts they have.
        share = np.array([(counts[x] + 0.5) / (counts[x] + 0.5).sum() for x in languages])
        share = share.reshape(len(languages), 1 << FEATURE_BITS)
        ones = np.array([share[codes[:, b] > 0].mean(0) for b in range(codes.shape[1])])
        zeros = np.array([share[codes[:, b] < 0].mean(0) for b in range(codes.shape[1])])
        weights = np.log(ones / zeros) if len(ones) else np.zeros((0, 1 << FEATURE_BITS))
        apart = ((ones - zeros) * weights).sum(1) if len(ones) else np.zeros(0)
        return cls(languages, codes, weights.astype(np.float32), apart / max(apart.mean(), 1e-12) if len(ones) else apart)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred, score, ambiguous`` of each text; ``und`` if it is null or has no letter."""
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "ambiguous": False}, index=range(len(texts)))
        rows = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        if not self.languages or not rows:
            return out
        own = [texts[i] for i in rows]
        best, score = np.zeros(len(own), int), np.ones(len(own))
        for part in in_chunks(own) if len(self.languages) > 1 else []:
            features, starts = trigrams(own[part])
            n = np.diff(np.append(starts, len(features)))
            odds = np.array([np.add.reduceat(bit[features], starts, dtype=np.float64) for bit in self.weights]).T
            margins = odds / n[:, None] * np.minimum(n, EVIDENCE)[:, None]
            loss = np.logaddexp(0, -margins[:, None] * self.codes) @ self.reliability / len(self.reliability)
            chance = np.exp(loss.min(1, keepdims=True) - loss)
            best[part], score[part] = loss.argmin(1), 1 / chance.sum(1)
        out.loc[rows, "lang_pred"] = np.array(self.languages, object)[best]
        out.loc[rows, "score"] = score
        out.loc[rows, "ambiguous"] = score < SURE
        return out


def train(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of all rows with ``text`` and ``lang``; rows where one is null are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << FEATURE_BITS, np.int64))
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in in_chunks(texts := list(texts)):
                    counts[lang] += np.bincount(trigrams(texts[part])[0], minlength=1 << FEATURE_BITS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "feature": used, "n": own[used]})

    ship_code(labelled.sparkSession)
    rows = labelled.select("lang", "text").dropna().mapInPandas(count, "lang string, feature int, n long")
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << FEATURE_BITS))
    # At most 2 ** FEATURE_BITS rows for each language.
    for row in rows.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["lang"]][row["feature"]] = row["n"]
    return LanguageModel.from_counts(dict(counts))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that training never sees; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents with a ``lang`` that aren't held out and predict all of them.

    Returns ``doc, held_out, language``: the row as a struct of all its columns and
    a struct of ``lang_pred, score, ambiguous``. Null texts and texts without letters
    are ``und`` with score 0, and so is every text if no row has a language to learn
    from. Repeated rows are treated alike. An empty table gives an empty result.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))))

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(list(texts))

    return docs.select(
        F.struct("*").alias("doc"), held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("language")
    )
