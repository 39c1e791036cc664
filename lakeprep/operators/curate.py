"""Curated-zone operators: daily and monthly aggregates, enrichment, top-k.

Inputs are cleaned, dated transactions (``clean_records`` then
``event_date_partitions``). Grouped aggregates run as partial aggregation before
the shuffle, so a hot customer or region is collapsed per map task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.text import total_cents

DATE_KEYS = ("year", "month", "day")
MONTH_KEYS = ("year", "month")


def is_refund() -> Column:
    """The cleaned type is exactly ``'refund'`` (``'Refund'``, ``'chargeback'`` and null are not)."""
    return F.col("type") == "refund"


def net_amount(amount: str = "amount") -> Column:
    """Sum of amounts rounded half-up to cents, as ``decimal(18,2)``; nulls skipped."""
    return total_cents(amount)


def dated(df: DataFrame) -> DataFrame:
    """Rows with an event date."""
    return df.where(F.col("year").isNotNull())


def daily_aggregate(df: DataFrame, dims: Sequence[str] = ("region", "currency")) -> DataFrame:
    """Per day and dimensions: transaction count, refund count and net amount.

    Undated rows are left out; null dimension values are their own group.
    """
    return (
        dated(df)
        .groupBy(*DATE_KEYS, *dims)
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(is_refund()).alias("refund_count"),
            net_amount().alias("net_amount"),
        )
    )


def sales_trend(daily: DataFrame) -> DataFrame:
    """``daily_aggregate`` rows with rolling totals over seven calendar days and since the month began.

    The windows run over one row per day, not over transactions.
    """
    rows = daily.select(F.make_date(*DATE_KEYS).alias("sales_date"), "region", "currency", "net_amount")
    series = Window.partitionBy("region", "currency").orderBy(F.unix_date("sales_date")).rangeBetween(-6, 0)
    month = Window.partitionBy("region", "currency", F.trunc("sales_date", "month")).orderBy("sales_date")
    net = F.sum(F.coalesce("net_amount", F.lit(0).cast("decimal(18,2)")))
    return rows.withColumns(
        {"net_7d": net.over(series).cast("decimal(28,2)"), "net_month": net.over(month).cast("decimal(28,2)")}
    )


def monthly_region_sales(df: DataFrame) -> DataFrame:
    """Per month and region: transactions, net amount and distinct customers."""
    return (
        dated(df)
        .groupBy(*MONTH_KEYS, "region")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            net_amount().alias("net_amount"),
            F.count_distinct(F.col("customer_id")).alias("customers"),
        )
    )


def refund_rate_by_region(df: DataFrame) -> DataFrame:
    """Per month and region: refund share of transactions and refunded value."""
    return (
        dated(df)
        .groupBy(*MONTH_KEYS, "region")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(is_refund()).alias("refund_count"),
            total_cents(F.when(is_refund(), F.col("amount"))).alias("refund_amount"),
        )
        .select(
            *MONTH_KEYS,
            "region",
            "txn_count",
            "refund_count",
            (F.col("refund_count") / F.col("txn_count")).cast("double").alias("refund_rate"),
            "refund_amount",
        )
    )


def top_k_monthly(df: DataFrame, entity: str, k: int = 10) -> DataFrame:
    """The ``k`` entities with the greatest net amount in each month.

    Ties go to the smaller entity id; a null net amount ranks last. The
    aggregate per (month, entity) is partial before the shuffle, and the
    ``rank <= k`` filter becomes a partial ``WindowGroupLimit`` so each map task
    sends at most ``k`` rows per month to the final ranking.
    """
    per_entity = (
        dated(df)
        .where(F.col(entity).isNotNull())
        .groupBy(*MONTH_KEYS, entity)
        .agg(net_amount().alias("net_amount"), F.count(F.lit(1)).alias("txn_count"))
    )
    w = Window.partitionBy(*MONTH_KEYS).orderBy(
        F.col("net_amount").desc_nulls_last(), F.col(entity).asc()
    )
    return (
        per_entity.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*MONTH_KEYS, F.col("rank").cast("int"), entity, "net_amount", "txn_count")
    )


def approx_daily_distinct_customers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact transaction count and a HyperLogLog++ estimate of distinct customers.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well inside 5% of the exact count. The sketch is merged partially
    before the shuffle, so memory per group is fixed.
    """
    return (
        dated(df)
        .groupBy(*DATE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.approx_count_distinct(F.col("customer_id"), rsd).cast("double").alias("customers_approx"),
        )
    )


def amount_quantiles_by_region(
    df: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per month and region: sale count, approximate median and 95th percentile.

    ``percentile_approx`` returns a value of the group whose rank is within
    ``sales / accuracy`` of the exact rank; ``accuracy=10000`` keeps that far
    inside 1% and its summary per group has a fixed size.
    """
    sales = dated(df).where((F.col("type") == "sale") & F.col("amount").isNotNull())
    return sales.groupBy(*MONTH_KEYS, "region").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx(F.col("amount"), 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx(F.col("amount"), 0.95, accuracy).cast("double").alias("p95"),
    )


def enrich_join(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Add customer segment and home region, and product name, category and price.

    Left joins on exact key text keep every fact once (dimension keys are
    unique). The planner broadcasts a dimension only when its estimated size
    is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles,
    and adaptive execution splits a hot customer's partition.
    """
    cust = customers.select(
        F.col("customer_id").alias("__cust_key"), "segment", "home_region"
    )
    prod = products.select(
        F.col("product_id").alias("__prod_key"), "product_name", "category", "unit_price"
    )
    return (
        facts.join(cust, F.col("customer_id") == F.col("__cust_key"), "left")
        .join(prod, F.col("product_id") == F.col("__prod_key"), "left")
        .drop("__cust_key", "__prod_key")
    )


def segment_category_daily(enriched: DataFrame) -> DataFrame:
    """Per day, customer segment and product category: counts, net amount, customers."""
    return (
        dated(enriched)
        .groupBy(*DATE_KEYS, "segment", "category")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(is_refund()).alias("refund_count"),
            net_amount().alias("net_amount"),
            F.count_distinct(F.col("customer_id")).alias("customers"),
        )
    )


def customer_activity(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime activity per customer id, and whether the id is a known customer.

    The facts are aggregated per customer first; the much smaller result is
    then semi-matched against the dimension with a left join on unique keys.
    """
    d = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    per = (
        facts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(is_refund()).alias("refund_count"),
            net_amount().alias("net_amount"),
            F.min(d).alias("first_date"),
            F.max(d).alias("last_date"),
        )
    )
    known = customers.select(F.col("customer_id").alias("__known")).distinct()
    return per.join(known, F.col("customer_id") == F.col("__known"), "left").select(
        "customer_id",
        "txn_count",
        "refund_count",
        "net_amount",
        "first_date",
        "last_date",
        F.col("__known").isNotNull().alias("known"),
    )


def dimension_coverage(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Two rows (customer, product): fact rows, null keys, unmatched rows and keys.

    The facts are read once and reduced to one row per key with its row count, so
    the match against the dimensions shuffles distinct keys, not facts.
    """
    names = ("customer", "product")
    both = F.array(*(F.struct(F.lit(n).alias("dimension"), F.col(f"{n}_id").alias("k")) for n in names))
    per_key = facts.select(F.inline(both)).groupBy("dimension", "k").agg(F.count("*").alias("n"))
    known = [
        table.select(F.lit(n).alias("dimension"), F.col(f"{n}_id").alias("k"), F.lit(True).alias("matched"))
        for n, table in zip(names, (customers, products), strict=True)
    ]
    missing = F.col("k").isNotNull() & F.col("matched").isNull()
    counts = {
        "fact_rows": F.col("n"),
        "null_keys": F.when(F.col("k").isNull(), F.col("n")),
        "unmatched_rows": F.when(missing, F.col("n")),
        "unmatched_keys": F.when(missing, 1),
    }
    # One aggregation without groups, so both rows appear for an empty table too.
    totals = [
        F.coalesce(F.sum(F.when(F.col("dimension") == n, count)), F.lit(0)).cast("bigint").alias(f"{n}_{name}")
        for n in names
        for name, count in counts.items()
    ]
    rows = [
        F.struct(F.lit(n).alias("dimension"), *(F.col(f"{n}_{name}").alias(name) for name in counts)) for n in names
    ]
    matched = known[0].union(known[1]).distinct()
    return per_key.join(matched, ["dimension", "k"], "left").agg(*totals).select(F.inline(F.array(*rows)))
