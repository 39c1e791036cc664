"""Keeping a date-partitioned Parquet table current: upsert and day backfill.

Plain Parquet has no row-level update, so both operations rewrite whole date
partitions, and only the partitions they must: the ones a batch lands in or
vacates (upsert), or the ones inside a date range (backfill).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators.clean import RAW_ID, RAW_TIMESTAMP, latest_raw_version
from lakeprep.session import scratch_folder
from lakeprep.sinks.lake import day_number, replace_days


def upsert_latest(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    tiebreak: Sequence[str] = ("seq",),
) -> int:
    """Merge cleaned, dated ``batch`` rows into the table so each delivered id
    keeps only its latest version (``_raw_id``/``_raw_timestamp`` rule).

    Rewrites the partitions the batch's winners land in and those that held a
    replaced version, so an id that moves to another day leaves no stale row.
    Batch rows no later than the only row that the table holds of their id change
    nothing, so replaying a batch rewrites no partition. Returns the partitions rewritten.
    """
    existing = spark.read.parquet(table_path)
    cols = existing.columns
    # Structs compare field by field with null as the least value, as the latest-version rule does.
    version = F.struct(RAW_TIMESTAMP, *[c for c in tiebreak if c in cols])
    held = existing.groupBy(F.col(RAW_ID).alias("_held")).agg(
        F.count("*").alias("_rows"), F.max(version).alias("_latest"), F.max(day_number()).alias("_day")
    )
    batch = latest_raw_version(batch.select(*cols), tiebreak)
    changes = batch.join(held, batch[RAW_ID] == held["_held"], "left").where(
        F.col("_rows").isNull() | (F.col("_rows") > 1) | (version > F.col("_latest"))
    ).select(*cols, "_rows", "_day")
    with scratch_folder(spark, "upsert_batch") as saved:
        changes.write.parquet(saved)
        changes = spark.read.schema(changes.schema).parquet(saved)
        winners = changes.select(*cols)
        # Dates are few (one per calendar day), so the list fits on the driver.
        old_and_new = F.explode(F.array_compact(F.array("_day", day_number())))
        days = {row[0] for row in changes.select(old_and_new).distinct().collect()}
        repeated = changes.where("_rows > 1").select(RAW_ID)
        if days and not repeated.isEmpty():
            # Runs that only append leave several versions of an id, one of which may be the latest.
            old_versions = existing.join(repeated, RAW_ID, "left_semi").select(*cols)
            days |= {row[0] for row in old_versions.select(day_number()).distinct().collect()}
            winners = latest_raw_version(old_versions.unionByName(winners), tiebreak).select(*cols)
        if days:
            in_scope = day_number().isin(list(days))
            kept = existing.where(in_scope).join(changes.select(RAW_ID), RAW_ID, "left_anti").select(*cols)
            replace_days(kept.unionByName(winners), table_path, in_scope)
    return len(days)


def backfill_days(
    spark: SparkSession,
    table_path: str,
    recomputed: DataFrame,
    start: _dt.date,
    end: _dt.date,
) -> None:
    """Replace the table's partitions dated ``start..end`` (inclusive) with
    the recomputed rows of those dates; every other partition is untouched."""
    in_range = day_number().between(int(f"{start:%Y%m%d}"), int(f"{end:%Y%m%d}"))
    columns = spark.read.parquet(table_path).columns
    replace_days(recomputed.where(in_range).select(*columns), table_path, in_range)
