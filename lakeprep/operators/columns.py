"""Audit and partition-date columns of the processed zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.time import written_date

SOURCE_FILE = "_source_file"
AUDIT_COLUMNS = ("_processed_at", SOURCE_FILE, "_job_run_id")
DATE_PARTS = ("year", "month", "day")


def with_source_file(df: DataFrame) -> DataFrame:
    """Capture each row's input file at the scan, before any shuffle.

    Reads ``_metadata.file_path`` of a file source; inputs that do not come
    from files (or have no file path) get null, never the empty string.
    """
    if SOURCE_FILE in df.columns:
        return df
    try:
        path = F.col("_metadata.file_path")
        df.select(path)
    except Exception:
        return df.withColumn(SOURCE_FILE, F.lit(None).cast("string"))
    return df.withColumn(SOURCE_FILE, F.when(path != "", path))


def audit_columns(
    df: DataFrame,
    run_time: _dt.datetime,
    run_id: str = "local",
) -> DataFrame:
    """Add ``_processed_at`` (one clock read for the run), ``_source_file`` and
    ``_job_run_id``, in that order, after the input columns.

    ``_source_file`` must have been captured at the scan (``with_source_file``);
    when it was not, it is null.
    """
    data = [c for c in df.columns if c != SOURCE_FILE]
    source = F.col(SOURCE_FILE) if SOURCE_FILE in df.columns else F.lit(None).cast("string")
    return df.select(
        *[F.col(c) for c in data],
        F.lit(run_time).cast("timestamp").alias("_processed_at"),
        source.alias(SOURCE_FILE),
        F.lit(run_id).cast("string").alias("_job_run_id"),
    )


def event_date_partitions(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Integer year, month, day of the date written at the start of ``ts``.

    A text or timestamp column both work; a timestamp column gives its date in
    the session time zone. Existing ``year``/``month``/``day`` columns are replaced.
    """
    dtype = df.schema[ts].dataType.simpleString()
    d: Column = written_date(F.col(ts)) if dtype == "string" else F.to_date(F.col(ts))
    return _with_date(df, d)


def processing_date_partitions(df: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """Year, month, day of the run's UTC date on every row."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(_dt.timezone.utc)
    return _with_date(df, F.lit(run_time.date()))


def date_partitions(df: DataFrame, run_time: _dt.datetime, ts: str = "timestamp") -> DataFrame:
    """Event date when the input has a ``ts`` column, else the run date.

    The run date is not a per-row fallback: rows of an input with the column
    whose time is unreadable get null dates.
    """
    if ts in df.columns:
        return event_date_partitions(df, ts)
    return processing_date_partitions(df, run_time)


def _with_date(df: DataFrame, d: Column) -> DataFrame:
    keep = [c for c in df.columns if c not in DATE_PARTS]
    return df.select(
        *[F.col(c) for c in keep],
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    )
