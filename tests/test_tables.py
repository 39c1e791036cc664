"""The processed table stays right as batch runs, upserts, backfills and file streams write to it."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lakeprep.functions.json import is_json
from lakeprep.functions.text import total_cents
from lakeprep.plans import curated, processed, tables
from lakeprep.plans.tables import RAW_RECORD_SCHEMA
from lakeprep.session import ensure_settings
from lakeprep.sinks.lake import raw_zone_write


def _rows(spark, *rows):
    """Made-up sales of 1.00 from (id, timestamp, seq)."""
    fixed = {"type": "sale", "amount": 1.0, "currency": "USD", "customer_id": "C1", "product_id": "P1",
             "region": "US-PA", "description": "d", "source": "api", "ingestion_time": "2024-01-01T00:00:00"}
    made = [{**fixed, "id": i, "timestamp": t, "seq": n, "source_file": f"f{n}"} for i, t, n in rows]
    return spark.createDataFrame(made, RAW_RECORD_SCHEMA)


def _save(spark, folder, *rows) -> str:
    _rows(spark, *rows).write.mode("overwrite").parquet(f"{folder}/raw_transactions.parquet")
    return str(folder)


def _held(spark, path) -> list[tuple]:
    rows = spark.read.parquet(str(path)).select("id", "day", "seq").collect()
    return sorted(((r["id"], r["day"], r["seq"]) for r in rows), key=str)


def _files(path, day) -> list[str]:
    return sorted(os.listdir(f"{path}/year=2024/month=1/day={day}"))


FIRST = [("a", "2024-01-05", 1), ("b", "2024-01-06", 2), ("c", "N/A", 3), (" c", "2024-01-09", 4), (None, "2024-01-09", 5)]


def test_upsert_and_backfill_of_a_table_that_the_batch_job_wrote(spark, tmp_path):
    lake, target = _save(spark, tmp_path, *FIRST), str(tmp_path / "processed")
    run = processed.run_batch(spark, lake, target)
    assert (run.rows_read, run.rows_written) == (5, 4)
    assert processed.this_run(spark, run).count() == 4
    untouched = _files(target, 9)
    # The only row of the 5th moves to the 7th.
    moved = _rows(spark, ("a", "2024-01-07", 6))
    for _ in range(2):
        after = tables.processed_upsert(spark, target, moved)
        assert {(r["id"], r["day"]) for r in after.collect()} == {("a", 7), ("b", 6), ("c", None), ("c", 9)}
        assert after.count() == 4
    assert after.where("_processed_at IS NULL").isEmpty()
    # The raw table no longer has the row of the 6th, and has a new one on the 8th.
    lake = _save(spark, tmp_path, ("a", "2024-01-07", 6), ("d", "2024-01-08", 7), ("c", "2024-01-20", 8))
    in_range = tables.processed_backfill_days(spark, lake, target, dt.date(2024, 1, 5), dt.date(2024, 1, 8))
    assert sorted((r["id"], r["day"]) for r in in_range.collect()) == [("a", 7), ("d", 8)]
    assert _held(spark, target) == [("a", 7, 6), ("c", 9, 4), ("c", None, 3), ("d", 8, 7)]
    assert _files(target, 9) == untouched


def test_curated_days_that_lost_their_rows_are_emptied(spark, tmp_path):
    lake, target = _save(spark, tmp_path, ("a", "2024-01-05", 1)), str(tmp_path / "curated")
    spark.createDataFrame([], "customer_id string, segment string, home_region string").write.parquet(
        f"{lake}/customer_profiles.parquet")
    spark.createDataFrame([], "product_id string, product_name string, category string, unit_price decimal(18,2)"
                          ).write.parquet(f"{lake}/product_catalog.parquet")
    assert [r["day"] for r in curated.processed_to_curated(spark, lake, target).collect()] == [5]
    _save(spark, tmp_path, ("a", "2024-01-05", 1), ("a", "2024-01-07", 2))
    assert [r["day"] for r in curated.processed_to_curated(spark, lake, target).collect()] == [7]


def test_counts_partition_stats_and_table_names(spark, tmp_path):
    lake, target = _save(spark, tmp_path, *FIRST), str(tmp_path / "processed")
    assert [tuple(r) for r in processed.row_counts(spark, lake).collect()] == [(5, 4, 1)]
    processed.raw_to_processed(spark, lake, target, table="named_once")
    processed.raw_to_processed(spark, lake, target, table="named_once")
    assert spark.table("named_once").count() == 8
    with pytest.raises(ValueError):
        processed.raw_to_processed(spark, lake, str(tmp_path / "other"), table="named_once")
    assert spark.table("named_once").count() == 8
    stats = {r["day"]: r for r in tables.processed_partition_stats(spark, target).collect()}
    assert {day: r["rows"] for day, r in stats.items()} == {5: 2, 6: 2, 9: 2, None: 2}
    folder = f"{target}/year=2024/month=1/day=5"
    sizes = [os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.endswith(".parquet") and f[0] not in "._"]
    assert (stats[5]["files"], stats[5]["bytes"]) == (len(sizes), sum(sizes))


def _store(spark, root, *payloads, hour="03"):
    """Made-up envelopes of the 5th of January."""
    rows = [(p, ("api", f"2024-01-05T{hour}:00:00", 1), "api", "2024", "01", "05", hour) for p in payloads]
    meta = "struct<source: string, ingestion_time: string, record_count: bigint>"
    fields = "source string, year string, month string, day string, hour string"
    raw_zone_write(spark.createDataFrame(rows, f"data string, metadata {meta}, {fields}"), root)


def test_repeated_keys_and_large_amounts(spark):
    ensure_settings(spark)
    row = spark.range(1).select(is_json(F.lit('{"a":1,"a":2}')).alias("ok")).first()
    assert row["ok"] is True
    # Two amounts that are too large for 18 digits but cancel out.
    amounts = spark.createDataFrame([(3e16,), (-3e16,), (0.125,), (None,)], "amount double")
    assert str(amounts.select(total_cents("amount")).first()[0]) == "0.13"
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        amounts.where("amount > 1").select(total_cents("amount")).collect()


def test_an_upsert_that_comes_twice_rewrites_no_file(spark, tmp_path):
    rows = tables.cleaned_dated(_rows(spark, ("A", "2024-01-01T10:00:00Z", 1), ("B", "2024-01-02T10:00:00Z", 2)), keep_raw_keys=True)
    upserted = str(tmp_path / "upserted")
    rows.write.partitionBy("year", "month", "day").parquet(upserted)
    batch = _rows(spark, ("A", "2024-01-03T10:00:00Z", 3), ("C", "2024-01-02T11:00:00Z", 4))

    def files() -> set[str]:
        return {name for _, _, names in os.walk(upserted) for name in names if name.endswith(".parquet")}

    once = {tuple(row) for row in tables.processed_upsert(spark, upserted, batch).collect()}
    before = files()
    assert {tuple(row) for row in tables.processed_upsert(spark, upserted, batch).collect()} == once
    assert {row[0] for row in once} == {"A", "B", "C"} and len(once) == 3
    assert files() == before


def test_an_upsert_of_older_versions_rewrites_no_file(spark, tmp_path):
    held = _rows(spark, ("A", "2024-01-03T10:00:00Z", 3), ("B", "2024-01-02T10:00:00Z", 2), ("C", None, 4))
    path = str(tmp_path / "upserted")
    tables.cleaned_dated(held, keep_raw_keys=True).write.partitionBy("year", "month", "day").parquet(path)
    before = sorted(spark.read.parquet(path).inputFiles())
    late = _rows(spark, ("A", "2024-01-01T10:00:00Z", 9), ("B", None, 9), ("C", None, 1), (None, "2024-01-05", 8))
    assert tables.processed_upsert(spark, path, late).count() == 3
    assert sorted(spark.read.parquet(path).inputFiles()) == before
    # A later seq decides between two versions without a time.
    tables.processed_upsert(spark, path, _rows(spark, ("C", None, 5)))
    assert _held(spark, path) == [("A", 3, 3), ("B", 2, 2), ("C", None, 5)]


def test_an_upsert_leaves_one_version_of_ids_that_appended_runs_repeat(spark, tmp_path):
    path = str(tmp_path / "appended")
    for n, day in enumerate(("2024-01-01", "2024-01-02")):
        run = _rows(spark, ("A", day, n), ("B", day, n + 2))
        tables.cleaned_dated(run, keep_raw_keys=True).write.mode("append").partitionBy("year", "month", "day").parquet(path)
    # The table holds a later version of A; ids that the batch does not name stay as they are.
    tables.processed_upsert(spark, path, _rows(spark, ("A", "2023-12-31", 9), ("C", "2024-01-01", 8)))
    assert _held(spark, path) == [("A", 2, 1), ("B", 1, 2), ("B", 2, 3), ("C", 1, 8)]
