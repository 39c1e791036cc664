"""The quality jobs: validate cleaned transactions, quarantine failures, report per rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators import quality
from lakeprep.operators.clean import clean_records
from lakeprep.operators.columns import event_date_partitions
from lakeprep.plans.curated import CLEANED_TRANSACTIONS_SQL
from lakeprep.session import ensure_settings, work_path
from lakeprep.sources.tables import read_table


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_transactions").transform(clean_records)


def quality_validate(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Tag cleaned rows with their failed rules; write valid and quarantined rows.

    Both sets come out of one write, and the result is read back from it, so
    valid plus rejected rows are exactly the input.
    """
    ensure_settings(spark)
    root = root or work_path(spark, "quality")
    tagged = quality.tag(_cleaned(spark, tables_dir))
    quality.write_split(tagged, root)
    return spark.read.parquet(root).select("seq", "id", "failed_rules", "valid")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rule: rows checked, rows failed, passed."""
    tagged = quality.tag(_cleaned(spark, tables_dir))
    return quality.rule_counts(tagged)


def data_quality_check(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Validate processed rows per event day, quarantine failures and write the report.

    Rows are tagged once and saved (split into valid and quarantine); the
    per-day report is computed from the saved rows and written as Parquet
    partitioned by date. Returns the report read back.
    """
    ensure_settings(spark)
    root = root or work_path(spark, "quality_daily")
    report_path = report_path or work_path(spark, "quality_report")
    processed = _cleaned(spark, tables_dir).transform(event_date_partitions)
    quality.write_split(quality.tag(processed), root)
    saved = spark.read.parquet(root)
    report = quality.rule_counts(saved, by=("year", "month", "day"))
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path).select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        "rule", "rows_checked", "rows_failed", "passed",
    )


# Reference SQL (DuckDB dialect) over the tables as views: the rules applied
# to the cleaned, dated transactions of ``CLEANED_TRANSACTIONS_SQL``.

QUALITY_TAGGED_SQL = CLEANED_TRANSACTIONS_SQL + """
, counted AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS id_rows FROM txn
), tagged AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(id IS NOT NULL AND id <> '', false) THEN 'id_present' END,
      CASE WHEN NOT coalesce(id_rows = 1, false) THEN 'id_unique' END,
      CASE WHEN NOT coalesce("timestamp" IS NOT NULL, false) THEN 'time_present' END,
      CASE WHEN NOT coalesce(type IN ('sale', 'refund'), false) THEN 'type_known' END,
      CASE WHEN NOT coalesce(amount IS NOT NULL AND NOT (type = 'sale' AND amount < 0)
                             AND NOT (type = 'refund' AND amount > 0), false) THEN 'amount_sign' END,
      CASE WHEN NOT coalesce(regexp_matches(region, '^[A-Z]{2}-[A-Z]{2}$'), false)
           THEN 'region_format' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM counted
), rules(rule) AS (
  VALUES ('id_present'), ('id_unique'), ('time_present'), ('type_known'),
         ('amount_sign'), ('region_format')
)
"""

QUALITY_VALIDATE_SQL = QUALITY_TAGGED_SQL + """
SELECT seq, id, failed_rules, len(failed_rules) = 0 AS valid FROM tagged
"""

QUALITY_REPORT_SQL = QUALITY_TAGGED_SQL + """
SELECT r.rule, (SELECT count(*) FROM tagged) AS rows_checked,
       (SELECT count(*) FROM tagged t WHERE list_contains(t.failed_rules, r.rule)) AS rows_failed,
       (SELECT count(*) FROM tagged t WHERE list_contains(t.failed_rules, r.rule)) = 0 AS passed
FROM rules r
"""

DATA_QUALITY_CHECK_SQL = QUALITY_TAGGED_SQL + """
SELECT t.year, t.month, t.day, r.rule, count(*) AS rows_checked,
       count(*) FILTER (WHERE list_contains(t.failed_rules, r.rule)) AS rows_failed,
       count(*) FILTER (WHERE list_contains(t.failed_rules, r.rule)) = 0 AS passed
FROM tagged t, rules r
GROUP BY t.year, t.month, t.day, r.rule
"""
