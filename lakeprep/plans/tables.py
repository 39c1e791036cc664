"""Processed-table jobs: partitioned writes, catalog registration, pruned
date-range queries, compaction, upserts, day backfills and the latest-version
view over appended runs.

The processed table is Parquet partitioned by integer ``year/month/day``
(null dates in the default partition). Tables that take upserts also carry
``_raw_id`` and ``_raw_timestamp``, the key and time as delivered, so the
latest-version rule can be applied exactly across runs after trimming.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.text import total_cents
from lakeprep.operators import clean, merge
from lakeprep.operators.columns import AUDIT_COLUMNS, SOURCE_FILE, audit_columns, event_date_partitions, with_source_file
from lakeprep.session import ensure_settings, run_clock, work_path
from lakeprep.sinks.lake import DATE_PARTS, catalog_register as _register, compact, write_partitioned
from lakeprep.sources.tables import read_table

INTERNAL = (clean.RAW_ID, clean.RAW_TIMESTAMP)


def cleaned_dated(raw: DataFrame, keep_raw_keys: bool = False) -> DataFrame:
    """``clean_records`` then ``event_date_partitions``."""
    return raw.transform(lambda d: clean.clean_records(d, keep_raw_keys=keep_raw_keys)).transform(
        event_date_partitions
    )


def _recleaned(raw: DataFrame, table: DataFrame, run_id: str) -> DataFrame:
    """``raw`` cleaned and dated, with the internal and audit columns that ``table`` has."""
    rows = cleaned_dated(with_source_file(raw), keep_raw_keys=clean.RAW_ID in table.columns)
    return audit_columns(rows, run_clock(), run_id) if AUDIT_COLUMNS[0] in table.columns else rows


def _public(df: DataFrame) -> DataFrame:
    """Data columns then integer date parts, without the internal merge columns."""
    data = [c for c in df.columns if c not in INTERNAL and c not in DATE_PARTS]
    return df.select(*data, *[F.col(p).cast("int").alias(p) for p in DATE_PARTS])


def parquet_partitioned_write(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    mode: str = "append",
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write cleaned, dated transactions as Snappy Parquet under
    ``year=/month=/day=`` folders and return what the folder holds."""
    ensure_settings(spark)
    path = path or work_path(spark, "processed")
    rows = cleaned_dated(read_table(spark, tables_dir, "raw_transactions"))
    write_partitioned(rows, path, mode=mode, max_records_per_file=rows_per_file)
    return _public(spark.read.parquet(path))


def catalog_register(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Register the processed folder ``path`` as ``table``, picking up new partitions."""
    ensure_settings(spark)
    schema = spark.read.parquet(path).schema
    fields = [f for f in schema.fields if f.name not in DATE_PARTS] + [
        T.StructField(p, T.IntegerType()) for p in DATE_PARTS
    ]
    return _public(_register(spark, table, path, T.StructType(fields)))


def partition_pruned_query(
    spark: SparkSession,
    path: str,
    start: _dt.date,
    end: _dt.date,
) -> DataFrame:
    """Rows and net amount per day from ``start`` to ``end`` inclusive.

    The range is turned into predicates on ``year, month, day`` alone, which
    the scan applies to folder names, so only partitions in the range are
    listed and read. Rows with a null date never match.
    """
    df = spark.read.parquet(path)
    if start > end:
        return df.limit(0).select(
            *DATE_PARTS, F.lit(0).cast("bigint").alias("rows"),
            F.lit(None).cast("decimal(18,2)").alias("net_amount"),
        )
    ym_lo, ym_hi = start.year * 12 + start.month, end.year * 12 + end.month
    ym = F.col("year") * 12 + F.col("month")
    # Coarse month bound (prunes whole months), then the exact day bounds.
    in_months = ym.between(ym_lo, ym_hi)
    after_start = (ym > ym_lo) | (F.col("day") >= start.day)
    before_end = (ym < ym_hi) | (F.col("day") <= end.day)
    return (
        df.where(in_months & after_start & before_end)
        .groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            total_cents("amount").alias("net_amount"),
        )
        .select(
            F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
            "rows", "net_amount",
        )
    )


def curated_compact(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    sort_by: Sequence[str] = ("seq",),
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Rewrite ``source`` into fewer files, sorted by ``sort_by``, at ``destination``."""
    destination = destination or work_path(spark, "compacted")
    return _public(compact(spark, source, destination, sort_by, rows_per_file))


def processed_upsert(spark: SparkSession, table_path: str, batch_raw: DataFrame, run_id: str = "local") -> DataFrame:
    """Merge a batch of raw rows into the processed table at ``table_path``.

    The batch is cleaned and dated like the batch job (keeping the delivered
    key and time, and audit columns if the table has them), then each id keeps
    only its latest version across table and batch. Returns the table after the merge.
    """
    ensure_settings(spark)
    merge.upsert_latest(spark, table_path, _recleaned(batch_raw, spark.read.parquet(table_path), run_id))
    return _public(spark.read.parquet(table_path))


def processed_backfill_days(
    spark: SparkSession,
    tables_dir: str,
    table_path: str,
    start: _dt.date,
    end: _dt.date,
    run_id: str = "local",
) -> DataFrame:
    """Recompute cleaned, dated rows from the whole raw table and replace the
    table's partitions dated ``start..end``; other partitions stay as they are.
    Returns the table's rows in the range afterwards."""
    ensure_settings(spark)
    raw = read_table(spark, tables_dir, "raw_transactions", with_file=True)
    recomputed = _recleaned(raw, spark.read.parquet(table_path), run_id)
    merge.backfill_days(spark, table_path, recomputed, start, end)
    d = F.make_date("year", "month", "day")
    after = spark.read.parquet(table_path)
    return _public(after.where(d.between(F.lit(start), F.lit(end))))


def processed_partition_stats(spark: SparkSession, path: str) -> DataFrame:
    """Data files, rows and bytes of every day folder of the table at ``path``.

    Many small files in a folder mean that it is time to compact. Undated rows have
    null ``year``, ``month`` and ``day``. Files are listed without reading their content.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    days = [F.col(p).cast("int").alias(p) for p in DATE_PARTS]
    sizes = files.groupBy(*days).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    rows = spark.read.parquet(path).groupBy(*days).agg(F.count("*").alias("rows"))
    counted = rows.select("rows", *[F.col(p).alias(f"_{p}") for p in DATE_PARTS])
    same_day = [sizes[p].eqNullSafe(counted[f"_{p}"]) for p in DATE_PARTS]
    return sizes.join(counted, same_day, "left").select(
        *DATE_PARTS, "files", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "bytes"
    )


def processed_latest_view(spark: SparkSession, path: str) -> DataFrame:
    """Latest version of each stored id in a table built by appended runs:
    greatest timestamp text (null last), then greatest seq."""
    df = spark.read.parquet(path)
    return _public(clean.dedup_latest(df))


# JSON lines of raw transactions, as delivered in raw files.
RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingestion_time", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def read_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction JSON-line files anywhere under ``root``, each row
    naming its file in ``_source_file`` (captured at the scan)."""
    ensure_settings(spark)
    df = spark.read.schema(RAW_RECORD_SCHEMA).option("recursiveFileLookup", "true").json(root)
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def source_file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of the raw files under ``root`` with the file each came from."""
    rows = clean.clean_records(read_raw_files(spark, root))
    return rows.select("seq", "id", "source", SOURCE_FILE)
