"""Sales and customer reports, outages, lookups and clustering on the given tables, and streams on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeprep.plans import lookup, outages, processed, sales
from lakeprep.plans.tables import RAW_RECORD_SCHEMA
from lakeprep.streaming import  sessions
from tests.oracle import assert_same


def test_outages_are_met_without_a_cross_join(spark, sf001):
    plan = outages.source_outages(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().toString()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if "AdaptiveSparkPlan" in scan else plan
    leaves = plan.collectLeaves()
    found = [leaves.apply(i) for i in range(leaves.size())]
    return sum(x.metrics().apply("numOutputRows").value() for x in found if "FileScan" in x.toString())


def test_row_groups_without_an_id_are_skipped(spark, tmp_path):
    """Ids are dealt so that every file spans the whole range: only a filter on the values can rule it out."""
    from lakeprep.sinks.lake import write_partitioned

    rows = spark.range(20_000).select(
        F.format_string("T%08d", F.pmod(F.xxhash64("id"), F.lit(10**8))).alias("id"), F.lit(2024).alias("year"),
        F.lit(1).alias("month"), (F.col("id") % 20 + 1).cast("int").alias("day"),
    )
    wanted = rows.first().id
    for name, searched in (("plain", []), ("filtered", ["id"])):
        write_partitioned(rows, str(tmp_path / name), searched=searched)
    read = {n: scanned_rows(spark.read.parquet(str(tmp_path / n)).where(F.col("id") == wanted)) for n in ("plain", "filtered")}
    assert read["filtered"] <= read["plain"] / 4


def test_lookup_answers_for_every_id(spark, sf001, tmp_path):
    path = str(tmp_path / "processed")
    processed.run_batch(spark, sf001, path, searched=["id"])
    some = spark.read.parquet(path).where("id IS NOT NULL").first()
    found = lookup.transaction_lookup(spark, path, [some.id, some.id, None, f"{some.id} ", "absent"]).collect()
    assert {r.requested_id: r.found for r in found} == {some.id: True, f"{some.id} ": False, "absent": False}
    assert some.seq in {r.seq for r in found}
    assert lookup.transaction_lookup(spark, path, []).count() == 0


def test_clustered_files_are_narrow_in_both_columns(spark, sf01):
    rows = lookup.processed_cluster(spark, sf01).cache()
    assert rows.drop("file").exceptAll(processed.clean_records(spark, sf01)).isEmpty()
    for column in ("customer_id", "product_id"):
        ranges = rows.groupBy("file").agg(F.min(column).alias("a"), F.max(column).alias("b"), F.count("*").alias("n")).collect()
        values = [r[0] for r in rows.select(column).dropna().distinct().collect()]
        covering = sum(r.a <= v <= r.b for v in values for r in ranges)
        assert covering <= 0.5 * len(values) * len(ranges)
    sizes = [r.n for r in ranges]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1


def test_clustering_sorts_only_the_searched_columns(spark, tmp_path, monkeypatch):
    ordered, position = [], lookup._position

    def seen(rows, name, order):
        ordered.append(set(rows.columns) - {"_row", "_slab"})
        return position(rows, name, order)

    monkeypatch.setattr(lookup, "_position", seen)
    # Made-up rows: a fifth have the same values, others have nulls, and all come twice.
    n = F.col("id") % 400
    customer = F.when(n < 80, "C1").when(n % 7 > 0, F.concat(F.lit("C"), n % 50))
    product = F.when(n < 80, "P1").when(n % 5 > 0, F.concat(F.lit("P"), n % 30))
    rows = spark.range(800).select(n.alias("n"), customer.alias("customer"), product.alias("product"))
    for name, some in (("all", rows), ("few", rows.where("n < 3")), ("none", rows.limit(0))):
        lookup.write_clustered(some, str(tmp_path / name), ("customer", "product"))
        stored = spark.read.schema(rows.schema).parquet(str(tmp_path / name))
        assert stored.exceptAll(some).isEmpty() and some.exceptAll(stored).isEmpty()
    sizes = spark.read.parquet(str(tmp_path / "all")).groupBy("_metadata.file_name").count().collect()
    assert [r["count"] for r in sizes] == [50] * 16
    assert all(columns == {"customer", "product"} for columns in ordered)


def test_late_events_join_sessions(spark, tmp_path):
    schema = "event_id long, ts timestamp, user_id long, event_type string"

    def batch(number, *events):
        rows = [(i, dt.datetime(2024, 1, 1, 10, minute, second), user, kind) for i, minute, second, user, kind in events]
        sessions.apply_batch(spark.createDataFrame(rows, schema), str(tmp_path), number)

    def found():
        return sorted((r.user_id, r.session_start.minute, r.events, r.purchases) for r in sessions.read_sessions(spark, str(tmp_path)).collect())

    batch(0, (1, 0, 0, 7, "view"), (2, 45, 0, 7, "purchase"), (3, 5, 0, 8, "view"), (4, 35, 1, 8, "view"))
    assert found() == [(7, 0, 1, 0), (7, 45, 1, 1), (8, 5, 1, 0), (8, 35, 1, 0)]
    for _ in range(2):  # the batch runs again after a crash
        batch(1, (5, 20, 0, 7, "view"), (2, 45, 0, 7, "purchase"))
    assert found() == [(7, 0, 3, 1), (8, 5, 1, 0), (8, 35, 1, 0)]


def test_sessions_equal_sql(spark, sf01):
    events = spark.read.parquet(f"{sf01}/events.parquet")
    assert_same(sessions.find_sessions(sessions.session_events(events)), sf01, sessions.USER_SESSIONS_SQL)


def raw(spark, *rows):
    """Raw rows of (seq, type, timestamp, amount, ingestion_time)."""
    base = {"id": "x", "customer_id": "C1", "product_id": "P1", "source": "s", "source_file": "f"}
    names = ("seq", "type", "timestamp", "amount", "ingestion_time")
    return spark.createDataFrame([{**base, **dict(zip(names, r, strict=True))} for r in rows], RAW_RECORD_SCHEMA)


def test_each_level_of_the_cube_is_added_up_for_itself(spark, data_root):
    cube = sales.sales_cube(spark, f"{data_root}/sf0.001")
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    assert {row["level"] for row in cube.select("level").distinct().collect()} == set(sales.LEVELS)
