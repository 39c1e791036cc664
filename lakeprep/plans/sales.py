"""Sales totals at all levels, how published ones changed, and what a load changed in the table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.time import event_time, event_time_sql
from lakeprep.operators import clean
from lakeprep.operators.columns import event_date_partitions
from lakeprep.operators.curate import dated
from lakeprep.plans.curated import CLEANED_TRANSACTIONS_SQL, cleaned_transactions
from lakeprep.sources.tables import read_table

LEVELS = {
    "day_region": ("year", "month", "day", "region"),
    "day": ("year", "month", "day"),
    "month_region": ("year", "month", "region"),
    "month": ("year", "month"),
    "region": ("region",),
    "total": (),
}
_GROUPED = ("year", "month", "day", "region")
CONTENT = ("id", "timestamp", "type", "amount", "currency", "customer_id", "product_id", "region", "description")
CUTOFF = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _cents():
    return F.col("amount").try_cast("decimal(28,2)")


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, net amount and distinct customers per currency at every level from day and region to the total.

    Rows are added up per customer first, so the levels read customers rather than transactions. Each level is
    added up for itself: a task so holds the groups of one level in memory, not those of all.
    """
    each = (
        dated(cleaned_transactions(spark, tables_dir))
        .groupBy(*_GROUPED, "currency", "customer_id")
        .agg(F.count("*").alias("rows"), F.sum(_cents()).alias("amount"))
    )

    def totals(level: str, own: tuple[str, ...]) -> DataFrame:
        groups = each.groupBy("currency", *own).agg(
            F.sum("rows").alias("txn_count"),
            F.sum("amount").cast("decimal(28,2)").alias("net_amount"),
            F.count_distinct("customer_id").alias("customers"),
        )
        keys = [F.col(c) if c in own else F.lit(None).cast(each.schema[c].dataType).alias(c) for c in _GROUPED]
        return groups.select(F.lit(level).alias("level"), *keys, "currency", "txn_count", "net_amount", "customers")

    return reduce(DataFrame.union, [totals(*level) for level in LEVELS.items()])


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the published sales of each day changed with what was ingested, day by day.

    The version of a transaction that counts changes at most once for each day of ingestion. Only these changes,
    what the new version adds and the old one takes away, are added up over time.
    """
    raw = read_table(spark, tables_dir, "raw_transactions").where("id IS NOT NULL")
    times = raw.withColumns({"_time": F.col("timestamp"), "known_date": F.to_date(event_time("ingestion_time"))})
    rows = event_date_partitions(clean.trim_strings(times, exclude={"id", "_time"}))
    sold = F.make_date("year", "month", "day").alias("sales_date")
    version = F.struct(F.col("_time").alias("time"), "seq", sold, "currency", _cents().alias("amount"))
    newest = rows.where("known_date IS NOT NULL").groupBy("id", "known_date").agg(F.max(version).alias("version"))
    so_far = Window.partitionBy("id").orderBy("known_date").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    changed = newest.select(
        "known_date", F.max("version").over(so_far).alias("new"), F.max("version").over(before).alias("old")
    ).where("old IS NULL OR new > old")
    both = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")),
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")),
    )
    changes = (
        changed.select("known_date", F.inline(both))
        .select("known_date", "sign", "version.*")
        .where("sales_date IS NOT NULL")
        .groupBy("sales_date", "currency", "known_date")
        .agg(
            F.sum("sign").alias("rows"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("amounts"),
            F.sum(F.col("sign") * F.col("amount")).alias("amount"),
        )
    )
    upto = Window.partitionBy("sales_date", "currency").orderBy("known_date").rowsBetween(Window.unboundedPreceding, 0)
    amounts = F.coalesce(F.sum("amounts").over(upto), F.lit(0))
    state = changes.select(
        "sales_date",
        "currency",
        "known_date",
        F.sum("rows").over(upto).alias("txn_count"),
        F.when(amounts > 0, F.sum("amount").over(upto)).cast("decimal(28,2)").alias("net_amount"),
    )
    days = Window.partitionBy("sales_date", "currency").orderBy("known_date")
    old_count, old_amount = F.lag("txn_count", 1, 0).over(days), F.lag("net_amount").over(days)
    change = F.coalesce("net_amount", F.lit(0)) - F.coalesce(old_amount, F.lit(0))
    return (
        state.withColumn("differs", (F.col("txn_count") != old_count) | ~F.col("net_amount").eqNullSafe(old_amount))
        .withColumn("net_change", change.cast("decimal(28,2)"))
        .where("differs")
        .drop("differs")
    )


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that two tables with the same columns hold in different numbers.

    Each comes once, with ``change`` (``added`` or ``removed``) and ``copies``, the difference. Nulls are equal.
    One aggregation of both tables gives what two set differences would.
    """
    both = before.select("*", F.lit(-1).alias("copies")).union(after.select(*before.columns, F.lit(1).alias("copies")))
    counts = both.groupBy(*before.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    change = F.when(F.col("copies") > 0, "added").otherwise("removed")
    return counts.select(*before.columns, change.alias("change"), F.abs("copies").alias("copies"))


def processed_changes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """What the rows ingested from ``cutoff`` on changed in the cleaned transactions."""
    raw = read_table(spark, tables_dir, "raw_transactions")
    earlier = raw.where(event_time("ingestion_time") < F.lit(cutoff))
    before, after = (clean.clean_records(rows).select(*CONTENT) for rows in (earlier, raw))
    return table_changes(before, after)


SALES_CUBE_SQL = CLEANED_TRANSACTIONS_SQL + " UNION ALL ".join(
    f"""
SELECT '{level}' AS level, {", ".join(c if c in keys else f"NULL AS {c}" for c in _GROUPED)}, currency,
       count(*) AS txn_count, CAST(sum(cents) AS DECIMAL(28,2)) AS net_amount, count(DISTINCT customer_id) AS customers
FROM txn WHERE year IS NOT NULL GROUP BY {", ".join(("currency", *keys))}
"""
    for level, keys in LEVELS.items()
)

_STATE_SQL = """
SELECT trim(id, ' ') AS id, trim("timestamp", ' ') AS "timestamp", trim(type, ' ') AS type, amount,
       trim(currency, ' ') AS currency, trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
       trim(region, ' ') AS region, trim(description, ' ') AS description
FROM raw_transactions WHERE id IS NOT NULL AND {rows}
QUALIFY row_number() OVER (PARTITION BY raw_transactions.id ORDER BY raw_transactions."timestamp" DESC NULLS LAST, seq DESC) = 1
"""
PROCESSED_CHANGES_SQL = f"""
WITH before AS ({_STATE_SQL.format(rows=f"{event_time_sql('ingestion_time')} < TIMESTAMP '2024-03-01'")}),
after AS ({_STATE_SQL.format(rows="true")}),
changes AS (
  (SELECT *, 'added' AS change FROM (FROM after EXCEPT ALL FROM before))
  UNION ALL (SELECT *, 'removed' AS change FROM (FROM before EXCEPT ALL FROM after))
)
SELECT *, count(*) AS copies FROM changes GROUP BY ALL
"""

SALES_RESTATEMENTS_SQL = f"""
WITH raw AS (
  SELECT *, CAST({event_time_sql("ingestion_time")} AS DATE) AS known FROM raw_transactions WHERE id IS NOT NULL
), known AS (SELECT DISTINCT known AS known_date FROM raw), states AS (
  SELECT known_date, trim("timestamp", ' ') AS ts, trim(currency, ' ') AS currency,
         TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS cents
  FROM known JOIN raw ON known <= known_date
  QUALIFY row_number() OVER (PARTITION BY known_date, id ORDER BY "timestamp" DESC NULLS LAST, seq DESC) = 1
), dated AS (
  SELECT *, CASE WHEN regexp_matches(ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]|$)')
                 THEN CAST(try_strptime(substr(ts, 1, 10), '%Y-%m-%d') AS DATE) END AS sales_date FROM states
), sums AS (
  SELECT sales_date, currency, known_date, count(*) AS txn_count, sum(cents) AS net_amount
  FROM dated WHERE sales_date IS NOT NULL GROUP BY ALL
), days AS (
  SELECT g.sales_date, g.currency, k.known_date, coalesce(txn_count, 0) AS txn_count, net_amount
  FROM (SELECT DISTINCT sales_date, currency FROM sums) g CROSS JOIN known k
  LEFT JOIN sums s ON s.sales_date = g.sales_date AND s.currency IS NOT DISTINCT FROM g.currency
                   AND s.known_date = k.known_date
), compared AS (
  SELECT *, lag(txn_count, 1, 0) OVER w AS old_count, lag(net_amount) OVER w AS old_amount
  FROM days WINDOW w AS (PARTITION BY sales_date, currency ORDER BY known_date)
)
SELECT sales_date, currency, known_date, txn_count, CAST(net_amount AS DECIMAL(28,2)) AS net_amount,
       CAST(coalesce(net_amount, 0) - coalesce(old_amount, 0) AS DECIMAL(28,2)) AS net_change
FROM compared WHERE txn_count <> old_count OR net_amount IS DISTINCT FROM old_amount
"""
