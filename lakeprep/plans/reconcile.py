"""Jobs that account for records: their fate, missing pages, refunds' sales, repairs, read ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.time import event_time
from lakeprep.operators import quality
from lakeprep.operators.clean import clean_records
from lakeprep.session import ensure_settings, work_path
from lakeprep.sources.jdbc import range_predicate, split_ranges
from lakeprep.sources.tables import read_table


def record_fate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source and fate: written by the batch job, or why not.

    Rows are counted per source, id and time first, so an id that is delivered
    very often is a few rows by the time the latest version is looked up.
    """
    versions = (
        read_table(spark, tables_dir, "raw_transactions")
        .groupBy("source", "id", "timestamp", "seq")
        .agg(F.count("*").alias("copies"))
        .groupBy("source", "id", "timestamp")
        .agg(F.count("*").alias("n"), F.sum("copies").alias("copies"), F.max("seq").alias("last"))
    )
    latest = versions.groupBy("id").agg(F.max(F.struct("timestamp", "last")).alias("latest"))
    current = F.col("timestamp").eqNullSafe(F.col("latest.timestamp"))
    written = (current & F.col("last").eqNullSafe(F.col("latest.last"))).cast("long")
    no_id, n = F.col("id").isNull(), F.col("n")
    fates = {
        "double_read": F.col("copies") - n,
        "no_id": F.when(no_id, n),
        "superseded": F.when(~no_id & ~current, n),
        "redelivered": F.when(~no_id & current, n - written),
        "written": F.when(~no_id, written),
    }
    each = F.array(*(F.struct(F.lit(fate).alias("fate"), rows.alias("rows")) for fate, rows in fates.items()))
    return (
        versions.join(latest, "id", "left")
        .select("source", F.inline(each))
        .where("rows > 0")
        .groupBy("source", "fate")
        .agg(F.sum("rows").alias("rows"))
    )


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that a response announced (``has_more``) but that the same run didn't store."""
    payload = F.try_parse_json("data")
    page = F.try_variant_get(payload, "$.metadata.page", "variant")
    more = F.try_variant_get(payload, "$.metadata.has_more", "variant")
    number = F.when(F.schema_of_variant(page) == "BIGINT", F.try_variant_get(page, "$", "bigint"))
    announces = (F.schema_of_variant(more) == "BOOLEAN") & F.try_variant_get(more, "$", "boolean")
    paged = (
        read_table(spark, tables_dir, "raw_envelopes")
        .select("metadata.source", "metadata.ingestion_time", number.alias("own"), announces.alias("more"))
        .where("own IS NOT NULL")
    )
    # Each response stands for its own page and, if it announces one, for the next.
    stands_for = F.array(
        F.struct(F.col("own").alias("page"), F.lit(0).alias("announced")),
        F.struct(F.when(F.col("more"), F.col("own") + 1).alias("page"), F.lit(1).alias("announced")),
    )
    return (
        paged.select("source", "ingestion_time", F.inline(stands_for))
        .where("page IS NOT NULL")
        .groupBy("source", "ingestion_time", "page")
        .agg(F.min("announced").alias("missing"), F.count("*").alias("envelopes"))
        .where("missing = 1")
        .drop("missing")
    )


def refund_sale_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refund with the same customer's latest earlier sale of the same product.

    Sales and refunds of a customer and product are walked through in the order of
    time, so nothing is joined. A refund without a customer, product or time has no
    sale; its ``seq`` keeps such refunds apart, as they would otherwise meet in one task.
    """
    ensure_settings(spark)
    rows = (
        read_table(spark, tables_dir, "raw_transactions")
        .transform(clean_records)
        .where(F.col("type").isin("sale", "refund"))
        .withColumn("refund", F.col("type") == "refund")
        .withColumn("time", event_time("timestamp"))
    )
    known = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("time").isNotNull()
    in_time = (
        Window.partitionBy("customer_id", "product_id", F.when(~known, F.col("seq")))
        .orderBy("time", "refund", "seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sale = F.when(~F.col("refund"), F.struct("seq", "id", "amount", "time"))
    days = (F.unix_micros("time") - F.unix_micros("sale.time")) / F.lit(86400e6)
    return (
        rows.where(known | F.col("refund"))
        .withColumn("sale", F.last(sale, ignorenulls=True).over(in_time))
        .where("refund")
        .select(
            "seq", "id", "customer_id", "product_id", "amount",
            F.col("sale.seq").alias("sale_seq"),
            F.col("sale.id").alias("sale_id"),
            F.col("sale.amount").alias("sale_amount"),
            days.alias("days_between"),
        )
    )


def quarantine_repair(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Repair what quality checks reject, and show what each row failed before and after.

    Valid and released rows are written to ``root/status=valid``, the others with the
    rules they still fail to ``root/status=quarantine``.
    """
    ensure_settings(spark)
    root = root or work_path(spark, "repaired")
    cleaned = read_table(spark, tables_dir, "raw_transactions").transform(clean_records)
    quality.write_split(quality.repair(cleaned), root)
    return (
        spark.read.parquet(root)
        .where(F.size("failed_before") > 0)
        .select(
            "seq", "id", "type", "region", "failed_before",
            F.col("failed_rules").alias("failed_after"),
            F.col("valid").alias("released"),
        )
    )


def jdbc_scan_check(
    spark: SparkSession,
    tables_dir: str,
    column: str = "seq",
    num_partitions: int = 8,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """Rows in each range that a parallel database read of ``raw_transactions`` would ask for.

    The conditions are those that ``jdbc_scan`` sends to the database.
    """
    rows = read_table(spark, tables_dir, "raw_transactions")
    least, greatest, n = rows.agg(F.min(column), F.max(column), F.count("*")).first()
    lower = lower if lower is not None else least or 0
    upper = upper if upper is not None else greatest or 0
    ranges = split_ranges(lower, upper, num_partitions)
    counts = rows.agg(
        *(F.count_if(F.expr(range_predicate(column, *ends))).alias(f"n{i}") for i, ends in enumerate(ranges))
    )
    each = F.array(
        *(
            F.struct(
                F.lit(i).alias("range_no"),
                F.lit(start).cast("bigint").alias("start_at"),
                F.lit(end).cast("bigint").alias("end_at"),
                F.col(f"n{i}").alias("rows"),
            )
            for i, (start, end) in enumerate(ranges)
        )
    )
    return counts.where(F.lit(n > 0)).select(F.inline(each))


# Reference SQL (DuckDB dialect) over the tables as views.

RECORD_FATE_REPORT_SQL = """
WITH counted AS (
  SELECT *, row_number() OVER (PARTITION BY seq) AS copy FROM raw_transactions
), placed AS (
  SELECT *, row_number() OVER latest AS place, first_value("timestamp") OVER latest AS latest_time
  FROM counted
  WINDOW latest AS (PARTITION BY copy = 1, id ORDER BY "timestamp" DESC NULLS LAST, seq DESC)
)
SELECT source,
       CASE WHEN copy > 1 THEN 'double_read' WHEN id IS NULL THEN 'no_id'
            WHEN "timestamp" IS DISTINCT FROM latest_time THEN 'superseded'
            WHEN place > 1 THEN 'redelivered' ELSE 'written' END AS fate,
       count(*) AS rows
FROM placed GROUP BY ALL
"""

MISSING_PAGES_SQL = """
WITH paged AS (
  SELECT metadata.source AS source, metadata.ingestion_time AS ingestion_time,
         CAST((data->'$.metadata.page') AS BIGINT) AS page, (data->'$.metadata.has_more') = 'true' AS more
  FROM raw_envelopes
  WHERE json_valid(data) AND json_type(data, '$.metadata.page') IN ('UBIGINT', 'BIGINT')
)
SELECT source, ingestion_time, page + 1 AS page, count(*) AS envelopes
FROM paged a
WHERE more AND NOT EXISTS (
  SELECT 1 FROM paged b
  WHERE b.source IS NOT DISTINCT FROM a.source AND b.ingestion_time IS NOT DISTINCT FROM a.ingestion_time
    AND b.page = a.page + 1)
GROUP BY ALL
"""

JDBC_SCAN_CHECK_SQL = """
WITH bounds AS (
  SELECT min(seq) AS low, max(seq) - min(seq) AS width FROM raw_transactions
), ranges AS (
  SELECT i, CASE WHEN i > 0 THEN low + i * width // 8 END AS start_at,
         CASE WHEN i < 7 THEN low + (i + 1) * width // 8 END AS end_at
  FROM bounds, range(8) AS numbers(i)
)
SELECT CAST(i AS INT) AS range_no, start_at, end_at,
       count(*) FILTER (WHERE coalesce(seq >= start_at, start_at IS NULL)
                          AND coalesce(seq < end_at, end_at IS NULL OR seq IS NULL)) AS rows
FROM ranges, raw_transactions GROUP BY ALL
"""
