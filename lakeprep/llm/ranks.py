"""Number the rows of each group without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 512


def ranked(
    rows: DataFrame, keys: list[str], order: list[str], classes: DataFrame | None = None
) -> DataFrame:
    """Add ``rank``, from 0, to the rows of each group of ``keys``.

    A group is dealt over ``SLOTS`` slots by the hash of ``order``. Rows are
    numbered inside their slot and moved up by the sizes of the slots before it,
    so a group that holds a third of all rows still spreads over the cluster.
    ``classes`` may bring more columns for each group; groups it lacks are
    dropped. ``keys`` must not be null, and ``rows`` is read twice, so pass a
    stored table.
    """
    rows = rows.withColumn("_slot", F.pmod(F.xxhash64(*order), F.lit(SLOTS)))
    starts = (
        rows.groupBy(*keys, "_slot")
        .agg(F.count("*").alias("_n"))
        .withColumn("_start", F.sum("_n").over(Window.partitionBy(*keys).orderBy("_slot")) - F.col("_n"))
        .drop("_n")
    )
    if classes is not None:
        starts = starts.join(classes, keys)
    in_slot = F.row_number().over(Window.partitionBy(*keys, "_slot").orderBy(*order))
    return (
        rows.withColumn("_row", in_slot)
        .join(starts, [*keys, "_slot"])
        .withColumn("rank", F.col("_start") + F.col("_row") - 1)
        .drop("_slot", "_start", "_row")
    )
