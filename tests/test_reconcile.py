"""Jobs that account for records, against reference SQL and rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from lakeprep.plans import curated, reconcile, refresh
from lakeprep.plans.tables import RAW_RECORD_SCHEMA
from lakeprep.sources.jdbc import split_ranges
from tests.oracle import assert_same

CASES = [
    (reconcile.record_fate_report, reconcile.RECORD_FATE_REPORT_SQL),
    (reconcile.missing_pages, reconcile.MISSING_PAGES_SQL),
    (reconcile.jdbc_scan_check, reconcile.JDBC_SCAN_CHECK_SQL),
    (curated.sales_trend_daily, curated.SALES_TREND_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def _save(spark, folder, rows: list[dict]) -> str:
    """Transactions made up from some of their columns."""
    fixed = {"type": "sale", "amount": 5.0, "currency": "USD", "customer_id": "C1", "product_id": "P1", "region": "US-PA",
             "timestamp": "2024-01-05T00:00:00Z"}
    made = [{**dict.fromkeys(RAW_RECORD_SCHEMA.names), **fixed, "id": f"t{i}", "seq": i, **r} for i, r in enumerate(rows)]
    spark.createDataFrame(made, RAW_RECORD_SCHEMA).write.parquet(f"{folder}/raw_transactions.parquet")
    return str(folder)


def test_refunds_find_the_latest_earlier_sale(spark, tmp_path):
    refund = {"type": "refund", "amount": -5.0}
    folder = _save(spark, tmp_path, [
        {"timestamp": "2024-01-01T00:00:00Z"},
        {"timestamp": "2024-01-03T02:00:00+02:00"},
        {"timestamp": "2024-01-03 00:00:00"},
        {"timestamp": "2024-01-09T00:00:00Z"},
        {**refund, "timestamp": "2024-01-03T00:00:00Z"},
        {**refund, "timestamp": "2024-01-02T12:00:00Z"},
        {**refund, "product_id": "P2"},
        {**refund, "customer_id": None},
        {**refund, "timestamp": "N/A"},
        {"customer_id": None},
    ])
    found = {r["seq"]: (r["sale_seq"], r["days_between"]) for r in reconcile.refund_sale_match(spark, folder).collect()}
    assert found == {4: (2, 0.0), 5: (0, 1.5), 6: (None, None), 7: (None, None), 8: (None, None)}


def test_repairs_release_what_was_only_badly_written(spark, tmp_path):
    folder = _save(spark, tmp_path, [
        {},
        {"type": "\tSale ", "region": "us-pa\n"},
        {"type": "REFUND"},  # a refund must not be positive
        {"type": "chargeback"},
        {"id": "x", "timestamp": "2024-01-05T00:00:00Z"},
        {"id": " x", "timestamp": "2024-01-06T00:00:00Z"},
    ])
    found = reconcile.quarantine_repair(spark, folder, str(tmp_path / "out")).collect()
    assert {r["seq"]: (r["failed_before"], r["failed_after"], r["released"]) for r in found} == {
        1: (["type_known", "region_format"], [], True),
        2: (["type_known"], ["amount_sign"], False),
        3: (["type_known"], ["type_known"], False),
        4: (["id_unique"], ["id_unique"], False),
        5: (["id_unique"], [], True),
    }
    assert sorted(r["seq"] for r in spark.read.parquet(str(tmp_path / "out" / "status=valid")).collect()) == [0, 1, 5]


def test_ranges_cover_every_value_once():
    assert split_ranges(0, 10, 4) == [(None, 2), (2, 5), (5, 7), (7, None)]
    assert split_ranges(3, 3, 1) == [(None, None)]
    with pytest.raises(ValueError):
        split_ranges(2, 1, 3)


def test_refresh_takes_the_latest_record_of_all_feeds(spark, tmp_path):
    def record(key, day, amount, **more):
        return {"id": key, "timestamp": f"2024-01-{day:02}T00:00:00Z", "type": "sale", "amount": amount, "currency": "USD",
                "customer_id": "C1", "product_id": "P1", "region": "US-PA", **more}

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    landed = dt.datetime(2024, 1, 9)
    body = json.dumps([record("a", 2, 20), record("b", 3, 30, type="unknown")])
    dump = "id,timestamp,type,amount,currency,customer_id,product_id,region\n" + "\n".join([
        "c,2024-01-02T00:00:00Z,refund,-1.005,USD,C9,P1,US-PA", "d,2024-01-02T00:00:00Z,sale,n/a,USD,C1,P1,US-PA"])
    save("raw_envelopes", [("k", json.dumps({"data": [record("a", 1, 10), record("e", 2, 7)]}), ("api", "2024-01-09T00:00:00", 1))],
         "object_key string, data string, metadata struct<source: string, ingestion_time: string, record_count: bigint>")
    save("landed_files", [("w.json", "webhook", landed, body), ("x.json", "webhook", landed, "{"), ("u.csv", "sftp", landed, dump)],
         "file_path string, feed string, landed_at timestamp, content string")
    save("customer_profiles", [("C1", "gold", "US-PA")], "customer_id string, segment string, home_region string")
    save("product_catalog", [("P1", "Pen", "office", Decimal("1.00"))],
         "product_id string, product_name string, category string, unit_price decimal(18,2)")
    root = str(tmp_path / "lake")
    found = {tuple(r) for r in refresh.lake_refresh(spark, str(tmp_path), root).collect()}
    assert found == {
        (2024, 1, 2, "gold", "office", "USD", 2, 0, Decimal("27.00"), 1),
        (2024, 1, 2, None, "office", "USD", 1, 1, Decimal("-1.01"), 1),
    }
    assert [(r["id"], r["failed_rules"]) for r in spark.read.parquet(f"{root}/quarantine").collect()] == [("b", ["type_known"])]
    assert [r["file_path"] for r in spark.read.parquet(f"{root}/invalid_json").collect()] == ["x.json"]
    assert spark.read.parquet(f"{root}/malformed_csv").count() == 1
