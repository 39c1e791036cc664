"""Curated reports over cleaned transactions.

Each job reads ``raw_transactions`` (and dimensions where needed), applies the
batch job's cleaning and event dating, and aggregates. Only the columns a
report needs reach the Parquet scan: the cleaning window and trims are pruned
by the optimizer to the referenced columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators import curate
from lakeprep.operators.clean import clean_records
from lakeprep.operators.columns import event_date_partitions
from lakeprep.sinks.lake import replace_days
from lakeprep.session import work_path
from lakeprep.sources.tables import read_table


def cleaned_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``raw_transactions`` after ``clean_records``, with event-date partitions."""
    raw = read_table(spark, tables_dir, "raw_transactions")
    return raw.transform(clean_records).transform(event_date_partitions)


def curated_daily_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transactions, refunds and net amount per region and currency,
    counting only the latest version of each transaction."""
    return curate.daily_aggregate(cleaned_transactions(spark, tables_dir)).select(
        "year", "month", "day", "region", "currency", "txn_count", "refund_count", "net_amount"
    )


def sales_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net sales per region and currency with totals of seven days and of the month so far."""
    return curate.sales_trend(curated_daily_aggregate(spark, tables_dir))


def monthly_region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net sales, transactions and distinct customers per region."""
    return curate.monthly_region_sales(cleaned_transactions(spark, tables_dir)).select(
        "year", "month", "region", "txn_count", "net_amount", "customers"
    )


def refund_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and value of refunds per region and month."""
    return curate.refund_rate_by_region(cleaned_transactions(spark, tables_dir))


def top_products_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net sales in each month."""
    return curate.top_k_monthly(cleaned_transactions(spark, tables_dir), "product_id", k)


def top_customers_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net spend in each month."""
    return curate.top_k_monthly(cleaned_transactions(spark, tables_dir), "customer_id", k)


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per day, with exact transaction counts."""
    return curate.approx_daily_distinct_customers(cleaned_transactions(spark, tables_dir))


def amount_quantiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of sale amounts per region and month."""
    return curate.amount_quantiles_by_region(cleaned_transactions(spark, tables_dir))


def curated_enrich_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned transactions with customer and product attributes; unmatched facts kept."""
    facts = cleaned_transactions(spark, tables_dir)
    enriched = curate.enrich_join(
        facts,
        read_table(spark, tables_dir, "customer_profiles"),
        read_table(spark, tables_dir, "product_catalog"),
    )
    return enriched.select(
        "seq", "id", "customer_id", "product_id", "amount",
        "segment", "home_region", "product_name", "category", "unit_price",
    )


def customer_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime activity per customer and whether the customer is known."""
    return curate.customer_activity(
        cleaned_transactions(spark, tables_dir),
        read_table(spark, tables_dir, "customer_profiles"),
    )


def dimension_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cleaned transactions point at unknown customers or products."""
    return curate.dimension_coverage(
        cleaned_transactions(spark, tables_dir),
        read_table(spark, tables_dir, "customer_profiles"),
        read_table(spark, tables_dir, "product_catalog"),
    )


def processed_to_curated(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
) -> DataFrame:
    """The daily curated job: enrich, aggregate per day, segment and category, write.

    The curated table is partitioned by day. All its days are recomputed: each
    replaces its earlier rows, and a day that lost its last transaction is emptied.
    Returns the written table read back.
    """
    target = target or work_path(spark, "curated_daily_segment")
    facts = cleaned_transactions(spark, tables_dir)
    enriched = curate.enrich_join(
        facts,
        read_table(spark, tables_dir, "customer_profiles"),
        read_table(spark, tables_dir, "product_catalog"),
    )
    daily = curate.segment_category_daily(enriched)
    replace_days(daily, target)
    return spark.read.parquet(target).select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        "segment", "category", "txn_count", "refund_count", "net_amount", "customers",
    )


# Reference SQL (DuckDB dialect) over the tables as views, stating what each
# report returns. The cleaning CTE mirrors ``clean_records`` followed by
# ``event_date_partitions``; ``cents`` is the amount rounded half-up to cents.
CLEANED_TRANSACTIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY "timestamp" DESC NULLS LAST, seq DESC) AS rn
  FROM raw_transactions
), clean AS (
  SELECT trim(id, ' ') AS id, trim("timestamp", ' ') AS "timestamp", trim(type, ' ') AS type,
         amount, trim(currency, ' ') AS currency, trim(customer_id, ' ') AS customer_id,
         trim(product_id, ' ') AS product_id, trim(region, ' ') AS region,
         trim(description, ' ') AS description, seq, trim(source, ' ') AS source,
         trim(ingestion_time, ' ') AS ingestion_time, trim(source_file, ' ') AS source_file
  FROM ranked WHERE rn = 1 AND id IS NOT NULL
), dated AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)')
                 THEN CAST(try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM clean
), txn AS (
  SELECT *, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
         CAST(day(d) AS INT) AS day,
         TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS cents
  FROM dated
)
"""

CURATED_DAILY_AGGREGATE_SQL = CLEANED_TRANSACTIONS_SQL + """
SELECT year, month, day, region, currency, count(*) AS txn_count,
       count(*) FILTER (WHERE type = 'refund') AS refund_count,
       CAST(sum(cents) AS DECIMAL(18,2)) AS net_amount
FROM txn WHERE year IS NOT NULL
GROUP BY year, month, day, region, currency
"""

SALES_TREND_DAILY_SQL = f"""
WITH daily AS ({CURATED_DAILY_AGGREGATE_SQL}), dated AS (
  SELECT make_date(year, month, day) AS sales_date, region, currency, net_amount FROM daily
)
SELECT *,
       CAST(sum(coalesce(net_amount, 0)) OVER (
         PARTITION BY region, currency ORDER BY sales_date
         RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS net_7d,
       CAST(sum(coalesce(net_amount, 0)) OVER (
         PARTITION BY region, currency, date_trunc('month', sales_date) ORDER BY sales_date) AS DECIMAL(28,2)) AS net_month
FROM dated
"""

MONTHLY_REGION_SALES_SQL = CLEANED_TRANSACTIONS_SQL + """
SELECT year, month, region, count(*) AS txn_count,
       CAST(sum(cents) AS DECIMAL(18,2)) AS net_amount,
       count(DISTINCT customer_id) AS customers
FROM txn WHERE year IS NOT NULL
GROUP BY year, month, region
"""

REFUND_RATE_BY_REGION_SQL = CLEANED_TRANSACTIONS_SQL + """
SELECT year, month, region, count(*) AS txn_count,
       count(*) FILTER (WHERE type = 'refund') AS refund_count,
       CAST(count(*) FILTER (WHERE type = 'refund') AS DOUBLE) / count(*) AS refund_rate,
       CAST(sum(cents) FILTER (WHERE type = 'refund') AS DECIMAL(18,2)) AS refund_amount
FROM txn WHERE year IS NOT NULL
GROUP BY year, month, region
"""

_TOP_K_SQL = CLEANED_TRANSACTIONS_SQL + """
, per AS (
  SELECT year, month, {entity}, CAST(sum(cents) AS DECIMAL(18,2)) AS net_amount,
         count(*) AS txn_count
  FROM txn WHERE year IS NOT NULL AND {entity} IS NOT NULL
  GROUP BY year, month, {entity}
), ranked_entities AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                                    ORDER BY net_amount DESC NULLS LAST, {entity}) AS INT) AS rank
  FROM per
)
SELECT year, month, rank, {entity}, net_amount, txn_count FROM ranked_entities WHERE rank <= 10
"""
TOP_PRODUCTS_MONTHLY_SQL = _TOP_K_SQL.replace("{entity}", "product_id")
TOP_CUSTOMERS_MONTHLY_SQL = _TOP_K_SQL.replace("{entity}", "customer_id")

CUSTOMER_ACTIVITY_SUMMARY_SQL = CLEANED_TRANSACTIONS_SQL + """
SELECT t.customer_id, count(*) AS txn_count,
       count(*) FILTER (WHERE type = 'refund') AS refund_count,
       CAST(sum(cents) AS DECIMAL(18,2)) AS net_amount,
       min(d) AS first_date, max(d) AS last_date,
       bool_or(c.customer_id IS NOT NULL) AS known
FROM txn t LEFT JOIN customer_profiles c ON t.customer_id = c.customer_id
WHERE t.customer_id IS NOT NULL
GROUP BY t.customer_id
"""

CURATED_ENRICH_JOIN_SQL = CLEANED_TRANSACTIONS_SQL + """
SELECT t.seq, t.id, t.customer_id, t.product_id, t.amount, c.segment, c.home_region,
       p.product_name, p.category, p.unit_price
FROM txn t
LEFT JOIN customer_profiles c ON t.customer_id = c.customer_id
LEFT JOIN product_catalog p ON t.product_id = p.product_id
"""

DIMENSION_COVERAGE_SQL = CLEANED_TRANSACTIONS_SQL + """
SELECT 'customer' AS dimension, count(*) AS fact_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
                        (SELECT customer_id FROM customer_profiles WHERE customer_id IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN
                        (SELECT customer_id FROM customer_profiles WHERE customer_id IS NOT NULL)) AS unmatched_keys
FROM txn
UNION ALL
SELECT 'product', count(*),
       count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN
                        (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)),
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN
                        (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL))
FROM txn
"""

PROCESSED_TO_CURATED_SQL = CLEANED_TRANSACTIONS_SQL + """
SELECT year, month, day, c.segment, p.category, count(*) AS txn_count,
       count(*) FILTER (WHERE type = 'refund') AS refund_count,
       CAST(sum(cents) AS DECIMAL(18,2)) AS net_amount,
       count(DISTINCT t.customer_id) AS customers
FROM txn t
LEFT JOIN customer_profiles c ON t.customer_id = c.customer_id
LEFT JOIN product_catalog p ON t.product_id = p.product_id
WHERE year IS NOT NULL
GROUP BY year, month, day, c.segment, p.category
"""
