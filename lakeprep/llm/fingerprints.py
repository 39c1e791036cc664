"""Fingerprint documents by closed syncmers.

A k-mer is ``K`` characters in a row. It is a closed syncmer if, of the ``S``-mers
inside it, the one with the smallest hash is the first or the last. Whether a
k-mer is chosen depends on nothing around it, so a passage keeps its anchors
wherever it moves. A fingerprint holds the hashes of all syncmers, each with its place
in the text, so it grows with the text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lakeprep.llm.order import with_followers
from lakeprep.llm.tasks import ship_code

#: The ``K - S + 1`` = 8 S-mers of a k-mer are compared in three steps of doubling.
K, S = 12, 5
#: Characters of texts whose fingerprints are handed on together.
TOGETHER = 4_000_000
_ANCHOR = np.dtype([("hash", ">u4"), ("at", ">u4")])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def anchors(text: str) -> np.ndarray:
    """The fingerprint as an array of ``hash, at``, by ascending place.

    A text shorter than a k-mer has itself as its only anchor; an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) < K:
        own = hashlib.blake2b(codes.tobytes(), digest_size=4).digest()
        return np.array([(int.from_bytes(own, "big"), 0)][: len(codes)], _ANCHOR)
    n = len(codes) - S + 1
    inner = codes[:n].copy()
    for i in range(1, S):
        inner *= _STEP
        inner += codes[i : i + n]
    inner = _mixed(inner * _STEP)
    least = np.minimum(inner[:-1], inner[1:])
    least = np.minimum(least[:-2], least[2:])
    least = np.minimum(least[:-4], least[4:])
    last = K - S
    at = np.flatnonzero((least == inner[: len(least)]) | (least == inner[last:]))
    # Three S-mers cover all characters of the k-mer.
    whole = (inner[at] * _STEP + inner[at + S]) * _STEP + inner[at + last]
    found = np.empty(len(at), _ANCHOR)
    found["hash"], found["at"] = _mixed(whole) >> np.uint64(32), at
    return found


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """Each hash with the number of equal ones before it, so that all differ."""
    order = np.argsort(hashes, kind="stable")
    _, counts = np.unique(hashes, return_counts=True)
    before = np.empty(len(hashes), np.uint64)
    before[order] = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    return (hashes.astype(np.uint64) << np.uint64(32)) | before


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of anchors that two fingerprints have in common in the same order, from 0 to 1.

    Of repeated anchors, the first answers to the first, the second to the second
    and so on. Two empty texts are alike.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    _, places, others = np.intersect1d(
        _numbered(one["hash"]), _numbered(other["hash"]), assume_unique=True, return_indices=True
    )
    rising: list[int] = []  # longest rising sequence of places
    for at in places[np.argsort(others)].tolist():
        i = bisect_left(rising, at)
        rising[i : i + 1] = [at]
    return 2 * len(rising) / (len(one) + len(other))


def edit(text: str, following: str) -> str:
    """The text with its second half replaced by the first as many characters of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, and compare them.

    The edited text takes its second half from the next document by descending
    ``doc_id`` (null last, equal ids by text; after the last the first). Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; the last two compare the text's fingerprint with the edited text's
    and the next document's. Null texts are empty. Repeated rows are documents of
    their own, and a single document follows itself. An empty table gives an empty
    result. Other columns are ignored.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows, size = [], 0
            ids = batch["doc_id"].astype(object)
            for part, follows, doc_id, text in zip(batch["range"], batch["follows"], ids, batch["text"], strict=True):
                text = text or ""
                own = anchors(text)
                if last is not None and last[0] == part:
                    _, before_id, before, marks = last
                    edited = edit(before, text)
                    edited_marks = anchors(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append(
                        (
                            None if pd.isna(before_id) else int(before_id),
                            len(before),
                            digest,
                            marks.tobytes().hex(),
                            edited_marks.tobytes().hex(),
                            likeness(marks, edited_marks),
                            likeness(marks, own),
                        )
                    )
                    size += len(before)
                    if size >= TOGETHER:
                        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                        rows, size = [], 0
                last = None if follows else (part, doc_id, text, own)
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    ship_code(docs.sparkSession)
    return with_followers(docs).mapInPandas(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
