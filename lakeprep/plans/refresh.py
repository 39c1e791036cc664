"""One run that takes API envelopes, webhook bodies and CSV dumps through all zones of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.text import cents
from lakeprep.functions.time import event_time
from lakeprep.operators import clean, curate, quality
from lakeprep.operators.columns import event_date_partitions
from lakeprep.operators.envelope import RECORD_COLUMNS, unnest_envelopes
from lakeprep.session import ensure_settings, work_path
from lakeprep.sinks.lake import write_partitioned
from lakeprep.sources import landing
from lakeprep.sources.tables import read_table

#: Decides between records of one id, greatest first.
PRECEDENCE = ("timestamp", "arrived", "type", "amount", "currency", "customer_id", "product_id", "region")


def lake_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the records of all three feeds, keep apart what fails a check, and publish daily sales.

    Writes to the new folder ``root``: ``processed`` (by day), ``quarantine`` (rejected
    rows with their failed rules), ``malformed_csv``, ``invalid_json``, ``quality_report``
    and ``curated`` (by day). Returns the curated table read back.
    """
    ensure_settings(spark)
    root = root or work_path(spark, "lake")
    landed = read_table(spark, tables_dir, "landed_files")
    landing.invalid_json_files(landed).write.parquet(f"{root}/invalid_json")
    parsed_path = work_path(spark, "refresh-csv")
    landing.parse_csv(landed, keep=("landed_at",)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    malformed = F.col("corrupt_record").isNotNull()
    parsed.where(malformed).select("file_path", "record_no", "corrupt_record", "landed_at").write.parquet(
        f"{root}/malformed_csv"
    )

    envelopes = unnest_envelopes(read_table(spark, tables_dir, "raw_envelopes"))
    dumps = parsed.where(~malformed).withColumns({"timestamp": event_time("timestamp"), "amount": cents("amount")})
    records = (
        envelopes.select(*RECORD_COLUMNS, event_time("ingestion_time").alias("arrived"))
        .union(landing.webhook_records(landed, keep=("landed_at",)).select(*RECORD_COLUMNS, "landed_at"))
        .union(dumps.select(*RECORD_COLUMNS, "landed_at"))
    )
    latest = clean.latest_per_key(records, ["id"], [F.col(c).desc_nulls_last() for c in PRECEDENCE])
    rows = latest.transform(clean.trim_strings).transform(clean.drop_null_keys).transform(event_date_partitions)
    checked_path = work_path(spark, "refresh-checked")
    quality.tag(rows).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    quality.rule_counts(checked).write.parquet(f"{root}/quality_report")
    checked.where("NOT valid").drop("valid").write.parquet(f"{root}/quarantine")
    write_partitioned(checked.where("valid").drop("valid", "failed_rules"), f"{root}/processed")

    facts = spark.read.schema(rows.schema).parquet(f"{root}/processed")
    enriched = curate.enrich_join(
        facts, read_table(spark, tables_dir, "customer_profiles"), read_table(spark, tables_dir, "product_catalog")
    )
    daily = enriched.groupBy(*curate.DATE_KEYS, "segment", "category", "currency").agg(
        F.count("*").alias("txn_count"),
        F.count_if(curate.is_refund()).alias("refund_count"),
        F.sum("amount").cast("decimal(28,2)").alias("net_amount"),
        F.count_distinct("customer_id").alias("customers"),
    )
    write_partitioned(daily, f"{root}/curated")
    return spark.read.schema(daily.schema).parquet(f"{root}/curated").select(*daily.columns)
