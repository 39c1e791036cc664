"""Curated reports against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import math

import pytest

from lakeprep.plans import curated
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (curated.curated_daily_aggregate, curated.CURATED_DAILY_AGGREGATE_SQL),
    (curated.monthly_region_sales, curated.MONTHLY_REGION_SALES_SQL),
    (curated.refund_rate_by_region, curated.REFUND_RATE_BY_REGION_SQL),
    (curated.top_products_monthly, curated.TOP_PRODUCTS_MONTHLY_SQL),
    (curated.top_customers_monthly, curated.TOP_CUSTOMERS_MONTHLY_SQL),
    (curated.customer_activity_summary, curated.CUSTOMER_ACTIVITY_SUMMARY_SQL),
    (curated.curated_enrich_join, curated.CURATED_ENRICH_JOIN_SQL),
    (curated.dimension_coverage, curated.DIMENSION_COVERAGE_SQL),
    (curated.processed_to_curated, curated.PROCESSED_TO_CURATED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_approx_distinct_customers_within_five_percent(spark, sf01):
    got = {
        (r.year, r.month, r.day): (r.txn_count, r.customers_approx)
        for r in curated.approx_daily_distinct_customers(spark, sf01).collect()
    }
    _, rows = duckdb_rows(
        sf01,
        curated.CLEANED_TRANSACTIONS_SQL
        + "SELECT year, month, day, count(*), count(DISTINCT customer_id) FROM txn "
        "WHERE year IS NOT NULL GROUP BY ALL",
    )
    assert len(rows) == len(got)
    for y, m, d, n, exact in rows:
        txn, approx = got[(y, m, d)]
        assert txn == n
        assert abs(approx - exact) <= 0.05 * exact


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    got = {
        (r.year, r.month, r.region): r for r in curated.amount_quantiles_by_region(spark, sf01).collect()
    }
    _, rows = duckdb_rows(
        sf01,
        curated.CLEANED_TRANSACTIONS_SQL
        + "SELECT year, month, region, list(amount ORDER BY amount) FROM txn "
        "WHERE year IS NOT NULL AND type = 'sale' AND amount IS NOT NULL GROUP BY ALL",
    )
    assert len(rows) == len(got)
    for y, m, region, amounts in rows:
        r = got[(y, m, region)]
        n = len(amounts)
        assert r.sales == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks, (q, v)
            assert min(abs(k - target) for k in ranks) <= tol
