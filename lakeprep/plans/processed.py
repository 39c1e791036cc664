"""Jobs of the processed zone: cleaning steps, audit and date columns, the batch
job itself, and reports over the raw catalog table.

Each job takes ``(spark, tables_dir)`` and reads ``raw_transactions`` (or the
customer dimension) from that folder.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.time import event_time, event_time_sql
from lakeprep.operators import clean
from lakeprep.operators.columns import (
    audit_columns as _audit,
    date_partitions,
    event_date_partitions as _event_dates,
)
from lakeprep.session import ensure_settings, run_clock, scratch_folder, work_path
from lakeprep.sinks.lake import catalog_register, day_number, write_partitioned
from lakeprep.sources.tables import read_table

RAW = "raw_transactions"


def raw_transactions(spark: SparkSession, tables_dir: str, with_file: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, RAW, with_file=with_file)


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exact id: greatest timestamp text (nulls last), then greatest seq."""
    return clean.dedup_latest(raw_transactions(spark, tables_dir))


def dedup_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exact (id, timestamp): replays removed, every version kept."""
    return clean.dedup_composite_key(raw_transactions(spark, tables_dir))


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column without leading and trailing spaces."""
    return clean.trim_strings(raw_transactions(spark, tables_dir))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row whose id is not null."""
    return clean.drop_null_keys(raw_transactions(spark, tables_dir))


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest row per exact id, then trimmed text, then null ids dropped."""
    return clean.clean_records(raw_transactions(spark, tables_dir))


def audit_columns(
    spark: SparkSession,
    tables_dir: str,
    run_time: _dt.datetime | None = None,
    run_id: str = "local",
) -> DataFrame:
    """Raw rows stamped with ``_processed_at``, ``_source_file`` and ``_job_run_id``."""
    raw = raw_transactions(spark, tables_dir, with_file=True)
    return _audit(raw, run_time or run_clock(), run_id)


def event_date_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows plus integer year, month and day of the date written in ``timestamp``."""
    return _event_dates(raw_transactions(spark, tables_dir))


def processing_date_partitions(
    spark: SparkSession, tables_dir: str, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Customer profiles (no ``timestamp`` column) dated with the run's UTC date."""
    profiles = read_table(spark, tables_dir, "customer_profiles")
    return date_partitions(profiles, run_time or run_clock())


def event_time_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq``, the raw time text and its UTC instant (null unless ISO-8601)."""
    raw = raw_transactions(spark, tables_dir)
    return raw.select("seq", "timestamp", event_time("timestamp").alias("event_time"))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that one run of the batch job read, wrote and dropped, as counted during its write."""
    with scratch_folder(spark, "counted") as target:
        run = run_batch(spark, tables_dir, target)
    counts = (run.rows_read, run.rows_written, run.rows_read - run.rows_written)
    return spark.createDataFrame([counts], "rows_read bigint, rows_processed bigint, rows_dropped bigint")


@dataclass
class BatchRun:
    """Outcome of one batch run: where it wrote and what it counted."""

    target: str
    run_id: str
    run_time: _dt.datetime
    rows_read: int
    rows_written: int
    table: str | None
    #: First and last event day written, as YYYYMMDD; None if all rows are undated.
    days: tuple[int | None, int | None]


def process(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    run_time: _dt.datetime,
    run_id: str = "local",
    mode: str = "append",
    table: str | None = None,
    read_obs: Observation | None = None,
    cleaner=clean.clean_records,
    searched: Sequence[str] = (),
) -> BatchRun:
    """Clean, audit, date and write ``raw`` as partitioned Parquet in one action.

    ``raw`` should carry ``_source_file`` captured at its scan. Rows read and
    rows written are observed during the write itself, so they are the counts
    of this run and not of a second evaluation. A caller that counts another
    unit as read (envelopes rather than records) attaches its own
    ``read_obs`` upstream; otherwise the rows of ``raw`` are counted.
    """
    if read_obs is None:
        read_obs = Observation("rows_read")
        raw = raw.observe(read_obs, F.count(F.lit(1)).alias("n"))
    written_obs = Observation("rows_written")
    day = F.nullif(day_number(), F.lit(0))
    out = (
        raw.transform(cleaner)
        .transform(lambda d: _audit(d, run_time, run_id))
        .transform(lambda d: date_partitions(d, run_time))
        .observe(written_obs, F.count(F.lit(1)).alias("n"), F.min(day).alias("first"), F.max(day).alias("last"))
    )
    write_partitioned(out, target, mode=mode, searched=searched)
    if table:
        catalog_register(spark, table, target, out.schema)
    return BatchRun(
        target=target,
        run_id=run_id,
        run_time=run_time,
        rows_read=int(read_obs.get.get("n", 0)),
        rows_written=int(written_obs.get.get("n", 0)),
        table=table,
        days=(written_obs.get.get("first"), written_obs.get.get("last")),
    )


def this_run(spark: SparkSession, run: BatchRun) -> DataFrame:
    """The rows a run wrote, read back from the days it wrote to, without the internal key columns."""
    df = spark.read.parquet(run.target).drop(clean.RAW_ID, clean.RAW_TIMESTAMP)
    first, last = run.days
    df = df.where((day_number() == 0) | day_number().between(first or 0, last or 0))
    return df.where(
        (F.col("_job_run_id") == F.lit(run.run_id))
        & (F.col("_processed_at") == F.lit(run.run_time).cast("timestamp"))
    ).select(
        *[c for c in df.columns if c not in ("year", "month", "day")],
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("day").cast("int"),
    )


def run_batch(
    spark: SparkSession,
    tables_dir: str,
    target: str,
    run_time: _dt.datetime | None = None,
    run_id: str = "local",
    mode: str = "append",
    table: str | None = None,
    searched: Sequence[str] = (),
) -> BatchRun:
    """The batch job: read the whole raw table, clean, audit, date, write, count.

    One action writes Snappy Parquet partitioned by year/month/day (null dates
    in the default partition) and observes rows read and written. The key and time
    as delivered are stored too, so that later upserts can tell versions apart. When
    ``table`` is set the folder is registered under that name, new partitions included.
    Name columns as ``searched`` if single values of them are looked up later.
    """
    ensure_settings(spark)
    raw = raw_transactions(spark, tables_dir, with_file=True)
    keep_keys = partial(clean.clean_records, keep_raw_keys=True)
    return process(spark, raw, target, run_time or run_clock(), run_id, mode, table, cleaner=keep_keys, searched=searched)


def raw_to_processed(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    run_time: _dt.datetime | None = None,
    run_id: str = "local",
    mode: str = "append",
    table: str | None = None,
) -> DataFrame:
    """Do ``run_batch`` and return the rows it wrote, read back.

    Without a ``target`` the rows go to a new work folder.
    """
    target = target or work_path(spark, "processed")
    return this_run(spark, run_batch(spark, tables_dir, target, run_time, run_id, mode, table))


def profiles_to_processed(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    run_time: _dt.datetime | None = None,
    run_id: str = "local",
    mode: str = "append",
) -> DataFrame:
    """The batch job over the customer dimension: no id, no timestamp column, so
    no dedup or null-key drop and every row dated with the run's UTC date."""
    ensure_settings(spark)
    target = target or work_path(spark, "processed_profiles")
    raw = read_table(spark, tables_dir, "customer_profiles", with_file=True)
    run = process(spark, raw, target, run_time or run_clock(), run_id, mode, None)
    return this_run(spark, run)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw column: rows, nulls, exact distinct values, text lengths.

    Rows are counted per column and value first, so that one narrow shuffle serves
    the distinct values of all columns.
    """
    raw = raw_transactions(spark, tables_dir)
    types = {f.name: f.dataType for f in raw.schema.fields}
    # Adding zero turns -0.0 into 0.0, which are equal but not written alike.
    texts = [(F.col(c) + F.lit(0.0) if t == T.DoubleType() else F.col(c)).cast("string").alias(c) for c, t in types.items()]
    values = raw.select(*texts).unpivot([], raw.columns, "column_name", "value")
    length = F.char_length("value")
    stats = (
        values.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.min(length).alias("shortest"),
            F.max(length).alias("longest"),
        )
    )
    # An empty table has columns too.
    columns = spark.createDataFrame(
        [(c, t == T.StringType()) for c, t in types.items()], "column_name string, is_text boolean"
    )
    return columns.join(stats, "column_name", "left").select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")],
        F.when(F.col("is_text"), F.col("shortest")).alias("min_length"),
        F.when(F.col("is_text"), F.col("longest")).alias("max_length"),
    )


def transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every id that arrived in two or more versions."""
    versions = clean.dedup_composite_key(raw_transactions(spark, tables_dir)).where(
        F.col("id").isNotNull()
    )
    ordered = F.sort_array(F.collect_list(F.struct("timestamp", "seq", "amount")))
    return (
        versions.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            ordered.alias("__v"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "id",
            "versions",
            "first_timestamp",
            "last_timestamp",
            F.transform("__v", lambda v: v["amount"]).alias("amounts"),
        )
    )


def _ingest_date(c: str = "ingestion_time"):
    return F.try_to_date(F.substring(F.col(c), 1, 10), "yyyy-MM-dd")


def replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double reads and re-deliveries per source and ingestion day.

    Copies of one ``seq`` are first collapsed (counting them), so later steps
    work on distinct deliveries. A delivery is a re-delivery when its exact
    (id, timestamp) pair was delivered earlier with a smaller ``seq``.
    """
    raw = raw_transactions(spark, tables_dir)
    deliveries = raw.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("id").alias("id"),
        F.first("timestamp").alias("timestamp"),
        F.first("source").alias("source"),
        F.first("ingestion_time").alias("ingestion_time"),
    )
    # Deliveries without an id or time are no re-deliveries; their seq spreads them over all tasks.
    alone = F.when(F.col("id").isNull() | F.col("timestamp").isNull(), F.col("seq"))
    pair = Window.partitionBy("id", "timestamp", alone)
    flagged = deliveries.withColumn(
        "redelivered",
        F.col("id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("seq") > F.min("seq").over(pair)),
    )
    return (
        flagged.groupBy("source", _ingest_date().alias("ingest_date"))
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("double_reads"),
            F.count_if("redelivered").cast("bigint").alias("redeliveries"),
            F.count_distinct("id").cast("bigint").alias("distinct_ids"),
        )
    )


_HOUR = 3600 * 1_000_000


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source and lateness band between event time and ingestion time."""
    raw = raw_transactions(spark, tables_dir).dropDuplicates(["seq"])
    ev = event_time("timestamp")
    ing = F.try_to_timestamp(F.col("ingestion_time"))
    lag_us = F.unix_micros(ing) - F.unix_micros(ev)
    band = (
        F.when(ev.isNull(), "untimed")
        .when(lag_us < 0, "negative")
        .when(lag_us < _HOUR, "under_1h")
        .when(lag_us < 24 * _HOUR, "1h_24h")
        .when(lag_us < 7 * 24 * _HOUR, "1d_7d")
        .otherwise("over_7d")
    )
    return (
        raw.select("source", band.alias("band"), (lag_us / F.lit(float(_HOUR))).alias("lag_h"))
        .groupBy("source", "band")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("lag_h").cast("double").alias("max_lag_hours"),
        )
    )


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a whole catalog table by database and table name, with no filter.

    A missing table raises ``AnalysisException``; it never reads as empty.
    """
    ensure_settings(spark)
    return spark.table(f"{database}.{table}")


# Reference SQL (DuckDB dialect) over the tables as views, stating what each job of the same name returns.

DEDUP_COMPOSITE_KEY_SQL = """
SELECT * FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY seq DESC) = 1
"""

EVENT_TIME_TYPING_SQL = f"""
SELECT seq, "timestamp", {event_time_sql('"timestamp"')} AS event_time FROM raw_transactions
"""

COLUMN_PROFILE_SQL = """
WITH texts AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_transactions),
longer AS (SELECT * FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) AS rows, count(*) - count(v) AS nulls, count(DISTINCT v) AS distinct_values,
  min(CASE WHEN column_name NOT IN ('amount', 'seq') THEN length(v) END) AS min_length,
  max(CASE WHEN column_name NOT IN ('amount', 'seq') THEN length(v) END) AS max_length
FROM longer GROUP BY column_name
"""

TRANSACTION_VERSIONS_SQL = f"""
SELECT id, count(*) AS versions, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
  list(amount ORDER BY "timestamp" ASC NULLS FIRST, seq ASC) AS amounts
FROM ({DEDUP_COMPOSITE_KEY_SQL}) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

REPLAY_REPORT_SQL = """
WITH firsts AS (SELECT id, "timestamp", min(seq) AS first_seq FROM raw_transactions GROUP BY ALL)
SELECT source, TRY_CAST(substr(ingestion_time, 1, 10) AS DATE) AS ingest_date, count(*) AS rows,
  count(*) - count(DISTINCT seq) AS double_reads,
  count(DISTINCT CASE WHEN seq > first_seq THEN seq END) AS redeliveries,
  count(DISTINCT id) AS distinct_ids
FROM raw_transactions LEFT JOIN firsts USING (id, "timestamp") GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH lags AS (
  SELECT source, (epoch_us(CAST(ingestion_time AS TIMESTAMP)) - epoch_us({event_time_sql('"timestamp"')})) / 3.6e9 AS lag
  FROM (SELECT DISTINCT ON (seq) * FROM raw_transactions)
)
SELECT source, CASE WHEN lag IS NULL THEN 'untimed' WHEN lag < 0 THEN 'negative' WHEN lag < 1 THEN 'under_1h'
    WHEN lag < 24 THEN '1h_24h' WHEN lag < 168 THEN '1d_7d' ELSE 'over_7d' END AS band,
  count(*) AS rows, max(lag) AS max_lag_hours
FROM lags GROUP BY ALL
"""
