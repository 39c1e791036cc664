"""Landing-area jobs: webhook bodies to records, CSV dumps to processed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.text import cents
from lakeprep.functions.time import event_time
from lakeprep.operators import clean
from lakeprep.operators.columns import event_date_partitions
from lakeprep.session import ensure_settings, work_path
from lakeprep.sinks.lake import write_partitioned
from lakeprep.sources import landing
from lakeprep.sources.tables import read_table

LANDED = "landed_files"
PROCESSED_FEED_COLUMNS = (
    "id", "timestamp", "type", "amount", "currency", "customer_id", "product_id", "region", "file_path",
)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED)


def webhook_body_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transaction records of every landed JSON body."""
    ensure_settings(spark)
    return landing.webhook_records(landed_files(spark, tables_dir))


def invalid_webhook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed JSON files that are empty or not valid JSON."""
    return landing.invalid_json_files(landed_files(spark, tables_dir))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every landed CSV dump; malformed ones carry their raw text."""
    parsed = landing.parse_csv(landed_files(spark, tables_dir))
    return parsed.select("file_path", *landing.CSV_COLUMNS, "corrupt_record")


def _feed_order() -> list:
    return [
        F.col("timestamp").desc_nulls_last(),
        F.col("landed_at").desc_nulls_last(),
        F.col("file_path").desc_nulls_last(),
        F.col("record_no").desc_nulls_last(),
    ]


def csv_feed_to_processed(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    quarantine: str | None = None,
    mode: str = "append",
) -> DataFrame:
    """The file feed job: parse CSV dumps, quarantine malformed records, keep
    each id's latest record, trim, date in UTC and write partitioned Parquet.

    Parsed records are saved once to the shared work folder, so the quarantine
    write and the processed write read the same parse. Resent files repeat
    records; the per-id rule collapses them. Returns the rows written.
    """
    ensure_settings(spark)
    target = target or work_path(spark, "processed_feed")
    quarantine = quarantine or work_path(spark, "feed_quarantine")
    parsed_path = work_path(spark, "feed_parsed")
    landing.parse_csv(landed_files(spark, tables_dir), keep=("landed_at",)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    bad = parsed.where(F.col("corrupt_record").isNotNull())
    bad.select("file_path", "record_no", "corrupt_record", "landed_at").write.mode(mode).parquet(quarantine)
    typed = parsed.where(F.col("corrupt_record").isNull()).select(
        "id",
        event_time("timestamp").alias("timestamp"),
        "type",
        cents("amount").alias("amount"),
        "currency", "customer_id", "product_id", "region",
        "file_path", "landed_at", "record_no",
    )
    latest = clean.latest_per_key(typed, ["id"], _feed_order()).select(*PROCESSED_FEED_COLUMNS)
    rows = latest.transform(clean.trim_strings).transform(clean.drop_null_keys)
    rows = rows.transform(event_date_partitions)
    write_partitioned(rows, target, mode=mode)
    out = spark.read.parquet(target)
    return out.select(
        *PROCESSED_FEED_COLUMNS,
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
    )
