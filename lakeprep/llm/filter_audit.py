"""Audit how filters interact: what each would remove in every order they can run in.

What an order does to a text depends only on the set of filters that the text fails,
its mask. Every mask is mapped to a wide integer of 64-bit fields: one for each step of
each order, which is 1 if the text is removed there, and a few for the mask itself.
Adding up the integers of all texts of a part adds up all fields at once. Equal masks
are counted before that, so a part adds one multiple for each mask, and no field
overflows below 2 ** 63 texts.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.tasks import ship_code

#: The filter that a text fails if it repeats the text of a smaller ``doc_id``.
COPIES = "E"
COLUMNS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)
_FIELD = np.dtype("<i8")


def text_filters(text: Column) -> dict[str, Column]:
    """For each filter that looks at one text alone, whether the text fails it.

    ``A``: under 200 words. ``B``: fewer than half of the words are distinct. ``C``: more
    than 2 % of the characters are capitals A-Z. ``D``: holds a sign that is rare in prose.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


class Outcomes:
    """The wide integer of every mask, and how to read sums of them. Bit ``i`` of a mask is filter ``i``."""

    def __init__(self, filters: str):
        self.filters = filters
        self.orders = ["".join(order) for order in permutations(filters)]
        self.of_mask = [self._packed(mask) for mask in range(1 << len(filters))]

    def _packed(self, mask: int) -> int:
        failed = [f for i, f in enumerate(self.filters) if mask >> i & 1]
        firsts = [next((f for f in order if f in failed), None) for order in self.orders]
        removed = [f == first for order, first in zip(self.orders, firsts, strict=True) for f in order]
        fails = [f in failed for f in self.filters]
        alone = [failed == [f] for f in self.filters]
        return int.from_bytes(np.array([*removed, *fails, *alone, True], _FIELD).tobytes(), "little")

    def read(self, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Texts removed by order and step, texts that fail each filter, that fail no other, and all texts."""
        n, steps = len(self.filters), len(self.orders) * len(self.filters)
        fields = np.frombuffer(total.to_bytes((steps + 2 * n + 1) * _FIELD.itemsize, "little"), _FIELD)
        removed, fails, alone, texts = np.split(fields, [steps, steps + n, steps + 2 * n])
        return removed.reshape(-1, n), fails, alone, int(texts[0])

    def report(self, counts: pd.DataFrame) -> pd.DataFrame:
        """All steps of all orders for one part, from its ``part, mask, good, toxic, n``."""

        def total(rows: pd.DataFrame) -> int:
            return sum(n * self.of_mask[mask] for mask, n in zip(rows["mask"].tolist(), rows["n"].tolist(), strict=True))

        removed, fails, alone, texts = self.read(total(counts))
        order = np.array([[self.filters.index(f) for f in order] for order in self.orders])
        shapley = np.array([removed[order == i].sum() for i in range(len(self.filters))])
        return pd.DataFrame(
            {
                "part": counts["part"].iloc[0],
                "filter_order": np.repeat(self.orders, len(self.filters)),
                "step": np.tile(np.arange(1, len(self.filters) + 1), len(self.orders)),
                "kept": (texts - removed.cumsum(1)).ravel(),
                "removed": removed.ravel(),
                "redundant": (fails[order] - removed).ravel(),
                "unique_fails": alone[order].ravel(),
                "good_lost": self.read(total(counts[counts["good"]]))[0].ravel(),
                "toxic_lost": self.read(total(counts[counts["toxic"]]))[0].ravel(),
                "shapley": shapley[order].ravel(),
            }
        )


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic, n``: the documents of each source by what they fail and how they are labelled."""
    text = F.coalesce("text", F.lit(""))
    bits = [fails.cast("int") * (1 << i) for i, fails in enumerate(text_filters(text).values())]
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    rows = docs.select(
        doc_id,
        F.coalesce("source", F.lit("")).alias("part"),
        F.when(F.col("doc_id").isNotNull(), F.md5(text)).alias("same"),
        reduce(lambda a, b: a + b, bits).alias("mask"),
    )
    known = labels.groupBy(doc_id).agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic")
    )
    kind = ["mask", "part", "good", "toxic"]
    each = (
        rows.join(known, "doc_id", "left")
        .na.fill(False, ["good", "toxic"])
        .groupBy("doc_id", "same", *kind)
        .agg(F.count("*").alias("n"))
    )
    # Copies are folded before they meet: a text brings one row for each kind of document that has it.
    alike = each.groupBy("same", *kind).agg(F.min(F.struct("doc_id", "n")).alias("first"), F.sum("n").alias("n"))
    least = F.min("first.doc_id").over(Window.partitionBy("same"))
    alike = alike.withColumn("firsts", F.when(F.col("first.doc_id").eqNullSafe(least), F.col("first.n")).otherwise(0))
    both = F.array(
        F.struct("mask", F.col("firsts").alias("n")),
        F.struct((F.col("mask") + (1 << len(bits))).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")),
    )
    return (
        alike.select("part", "good", "toxic", F.inline(both))
        .where("n > 0")
        .groupBy("part", "mask", "good", "toxic")
        .agg(F.sum("n").alias("n"))
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the five filters and step, what the step does.

    Returns ``part, filter_order, step`` and counts of the part's documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail its filter but went earlier),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed, with
    ``quality`` or ``toxic`` 1 in ``labels``), and ``shapley``, what its filter removes in all
    orders together. A null text is empty, and a null source is the part ``''``. Rows that
    repeat a ``doc_id`` and its text aren't copies of each other; a document with a null
    ``doc_id`` neither is a copy nor has any. An empty table gives an empty result. Other
    columns are ignored.
    """
    ship_code(docs.sparkSession)
    outcomes = Outcomes("".join(text_filters(F.lit(""))) + COPIES)
    # A part has at most four rows for each mask.
    return mask_counts(docs, labels).groupBy("part").applyInPandas(lambda counts: outcomes.report(counts), COLUMNS)
