"""Hand the rows of a table to tasks in the order of their ids, with each row's follower."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges for each shuffle partition; several even out partitions that get more than others.
RANGES_EACH = 3
#: Stands for a null id, which comes before all others.
NO_ID = -(2**63)


def _key(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))


def range_bounds(docs: DataFrame) -> list[int]:
    """Ids that part the rows into ranges of about equal counts; as many as there are tasks, not rows."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * RANGES_EACH
    ids = docs.select(_key(docs).cast("double").alias("id"))
    return sorted({int(x) for x in ids.approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n)})


def in_ranges(docs: DataFrame) -> DataFrame:
    """``range, doc_id, text``: partitions hold whole ranges, sorted by range and ``doc_id``.

    A higher range holds higher ids; null ids come first.
    """
    bounds = np.array(range_bounds(docs), np.int64)

    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right"))

    rows = docs.select(place(_key(docs)).alias("range"), docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.repartition("range").sortWithinPartitions("range", "doc_id")


def with_followers(docs: DataFrame) -> DataFrame:
    """``range, follows, doc_id, text`` by descending ``doc_id`` in each range, for tasks that need the next row.

    After the rows of a range comes the first row of the next lower one once more,
    marked by ``follows``; the lowest range is followed by the highest row of all.
    Rows with equal ids are in the order of their texts.
    """
    bounds = range_bounds(docs)

    def range_of(key: int) -> int:
        return bisect_left(bounds, key + 1)

    edges = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, key.to_numpy(), side="right"))

    # The highest id of each range, as many as there are ranges.
    heads = sorted(
        row["head"]
        for row in docs.select(_key(docs).alias("key"))
        .groupBy(place("key").alias("range"))
        .agg(F.max("key").alias("head"))
        .collect()
    )
    after = {head: range_of(heads[(i + 1) % len(heads)]) for i, head in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def places(key: pd.Series) -> pd.Series:
        own = np.searchsorted(edges, key.to_numpy(), side="right")
        # A row that follows another range's last one goes there too, as -1 - range.
        return pd.Series([[r, -1 - after[k]] if k in after else [r] for r, k in zip(own.tolist(), key, strict=True)])

    rows = docs.select(
        F.explode(places(_key(docs))).alias("to"), docs["doc_id"].cast("long").alias("doc_id"), docs["text"]
    )
    return (
        rows.select(
            F.when(F.col("to") < 0, -1 - F.col("to")).otherwise(F.col("to")).alias("range"),
            (F.col("to") < 0).alias("follows"),
            "doc_id",
            "text",
        )
        .repartition("range")
        .sortWithinPartitions("range", "follows", F.col("doc_id").desc_nulls_last(), "text")
    )
