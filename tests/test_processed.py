"""Processed-zone operators and jobs: cleaning guards, dates, quality rules,
partition pruning, raw-zone round trips and ingestion run reports."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeprep.operators import clean
from lakeprep.operators.columns import event_date_partitions
from lakeprep.plans import processed, quality as quality_jobs, tables
from lakeprep.plans.tables import RAW_RECORD_SCHEMA
from tests.oracle import assert_same

SCHEMA = "id string, timestamp string, seq long, region string"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedup_keeps_greatest_time_then_seq(spark):
    df = spark.createDataFrame(
        [
            ("a", "2024-01-01", 1, "X"),
            ("a", "2024-01-02", 2, "Y"),
            ("a", "2024-01-02", 3, "Z"),
            ("a", None, 9, "N"),
            ("b", None, 1, "P"),
            ("b", None, 2, "Q"),
            (None, "2024-01-01", 1, "M"),
            (None, "2024-01-03", 2, "O"),
        ],
        SCHEMA,
    )
    got = {(r.id, r.region) for r in clean.dedup_latest(df).collect()}
    assert got == {("a", "Z"), ("b", "Q"), (None, "O")}


def test_text_times_compare_as_text(spark):
    df = spark.createDataFrame([("a", "2024-05-01T00:00:00Z", 1, "iso"), ("a", "unknown", 2, "word")], SCHEMA)
    assert clean.dedup_latest(df).first().region == "word"


def test_dedup_is_idempotent_and_partition_independent(spark):
    rows = [(f"k{i % 7}", f"2024-01-{1 + i % 5:02d}", i, f"r{i}") for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    once = clean.dedup_latest(df)
    assert _bag(clean.dedup_latest(once)) == _bag(once)
    assert _bag(clean.dedup_latest(df.repartition(13))) == _bag(once)
    assert _bag(clean.dedup_latest(df.coalesce(1))) == _bag(once)


def test_guards_skip_missing_columns(spark):
    no_id = spark.createDataFrame([("t", 1), ("t", 1)], "timestamp string, seq long")
    assert clean.clean_records(no_id).count() == 2
    no_ts = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "id string, seq long")
    assert clean.dedup_latest(no_ts).count() == 3
    assert clean.clean_records(no_ts).count() == 2


def test_clean_dedups_before_trim_and_keeps_blank_ids(spark):
    df = spark.createDataFrame(
        [(" a", "2024-01-01", 1, " X "), ("a", "2024-01-01", 2, "Y"), ("  ", "2024-01-01", 3, "\tZ")],
        SCHEMA,
    )
    got = sorted((r.id, r.region) for r in clean.clean_records(df).collect())
    # Only U+0020 is trimmed; the tab stays.
    assert got == [("", "\tZ"), ("a", "X"), ("a", "Y")]


def test_event_dates_come_from_the_written_date(spark):
    df = spark.createDataFrame(
        [
            ("2024-03-01T23:30:00-05:00",),
            ("2024-02-30T00:00:00Z",),
            ("1706720770",),
            ("2024-03-05",),
            ("not a time",),
            (None,),
        ],
        "timestamp string",
    )
    got = [tuple(r)[1:] for r in event_date_partitions(df).collect()]
    assert got == [(2024, 3, 1), (None,) * 3, (None,) * 3, (2024, 3, 5), (None,) * 3, (None,) * 3]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (quality_jobs.quality_validate, quality_jobs.QUALITY_VALIDATE_SQL),
        (quality_jobs.quality_report, quality_jobs.QUALITY_REPORT_SQL),
        (quality_jobs.data_quality_check, quality_jobs.DATA_QUALITY_CHECK_SQL),
    ],
    ids=["quality_validate", "quality_report", "data_quality_check"],
)
def test_quality_jobs_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (processed.dedup_composite_key, processed.DEDUP_COMPOSITE_KEY_SQL),
        (processed.event_time_typing, processed.EVENT_TIME_TYPING_SQL),
        (processed.column_profile, processed.COLUMN_PROFILE_SQL),
        (processed.transaction_versions, processed.TRANSACTION_VERSIONS_SQL),
        (processed.replay_report, processed.REPLAY_REPORT_SQL),
        (processed.late_arrival_report, processed.LATE_ARRIVAL_REPORT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_reports_on_raw_rows_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_profile_of_columns_without_values(spark, tmp_path):
    rows = [{"amount": 0.0, "id": "é"}, {"amount": -0.0, "id": ""}]
    for n in (0, 2):
        spark.createDataFrame(rows[:n], RAW_RECORD_SCHEMA).write.parquet(f"{tmp_path}/{n}/raw_transactions.parquet")
        found = {r[0]: tuple(r)[1:] for r in processed.column_profile(spark, f"{tmp_path}/{n}").collect()}
        assert len(found) == len(RAW_RECORD_SCHEMA.fields)
        assert found["region"] == (n, n, 0, None, None)
    assert (found["amount"], found["id"]) == ((2, 0, 1, None, None), (2, 0, 2, 0, 1))


RUN_TIME = dt.datetime(2024, 5, 6, 23, 30, tzinfo=dt.timezone.utc)


def test_audit_columns_are_added_to_every_row(spark, odd):
    raw_rows = processed.raw_transactions(spark, odd)
    got = processed.audit_columns(spark, odd, RUN_TIME, "run 7")
    assert got.columns == [*raw_rows.columns, "_processed_at", "_source_file", "_job_run_id"]
    assert _bag(got.select(raw_rows.columns)) == _bag(raw_rows)
    stamps = got.select(F.unix_seconds("_processed_at"), "_job_run_id", F.col("_source_file").contains("raw_transactions"))
    assert set(_bag(stamps)) == {(int(RUN_TIME.timestamp()), "run 7", True)}


def test_profiles_are_dated_with_the_run_and_trimmed(spark, odd, tmp_path):
    profiles = spark.read.parquet(f"{odd}/customer_profiles.parquet")
    dated = processed.processing_date_partitions(spark, odd, RUN_TIME)
    assert _bag(dated) == Counter(tuple(r) + (2024, 5, 6) for r in profiles.collect())
    written = processed.profiles_to_processed(spark, odd, str(tmp_path / "profiles"), RUN_TIME, "run 7")
    trimmed = Counter(tuple(v.strip(" ") if isinstance(v, str) else v for v in r) for r in profiles.collect())
    assert _bag(written.select(profiles.columns)) == trimmed
    assert set(_bag(written.select("year", "month", "day", "_job_run_id"))) == {(2024, 5, 6, "run 7")}
    assert (tmp_path / "profiles" / "year=2024" / "month=5" / "day=6").is_dir()


def test_compaction_sorts_rows_into_few_files(spark, sf001, tmp_path):
    source, target = str(tmp_path / "many"), str(tmp_path / "few")
    rows = processed.raw_transactions(spark, sf001).select("id", "seq", F.lit(2024).alias("year"), F.lit(1).alias("month"))
    rows = rows.withColumn("day", (F.col("seq") % 3 + 1).cast("int")).repartition(9)
    rows.write.partitionBy("year", "month", "day").parquet(source)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "many").rglob("*.parquet")}
    assert _bag(tables.curated_compact(spark, source, target, rows_per_file=100).select(rows.columns)) == _bag(rows)
    assert before == {p: p.stat().st_mtime_ns for p in (tmp_path / "many").rglob("*.parquet")}
    for day, n in rows.groupBy("day").count().collect():
        files = [pq.read_table(p, partitioning=None)["seq"].to_pylist() for p in (tmp_path / "few").glob(f"*/*/day={day}/*.parquet")]
        assert len(files) == -(-n // 100)
        ranges = sorted(files)
        assert all(len(f) <= 100 and f == sorted(f) for f in files)
        assert all(a[-1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_missing_catalog_table_is_an_error(spark, tmp_path):
    spark.range(3).write.mode("overwrite").option("path", str(tmp_path / "t")).saveAsTable("default.three_rows")
    assert processed.catalog_scan(spark, "default", "three_rows").count() == 3
    with pytest.raises(AnalysisException):
        processed.catalog_scan(spark, "default", "no_such_table").count()


def test_pruned_query_reads_only_matching_days(spark, sf001):
    path = tempfile.mkdtemp(prefix="lakeprep-pruned-") + "/t"
    tables.parquet_partitioned_write(spark, sf001, path=path)
    start, end = dt.date(2024, 2, 10), dt.date(2024, 3, 5)
    got = tables.partition_pruned_query(spark, path, start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [", 1)[1]
    want = (
        spark.read.parquet(path)
        .where(F.make_date("year", "month", "day").between(F.lit(start), F.lit(end)))
        .groupBy("year", "month", "day")
        .count()
    )
    assert {(r.year, r.month, r.day, r.rows) for r in got.collect()} == {tuple(r) for r in want.collect()}


def test_raw_files_keep_their_lineage(spark):
    root = tempfile.mkdtemp(prefix="lakeprep-lineage-") + "/raw"
    # Made-up rows, one folder per type, so each row's file names its type.
    rows = [
        {"id": "x", "timestamp": "2024-01-02", "type": "sale", "seq": 1},
        {"id": "x", "timestamp": "2024-01-03", "type": "refund", "seq": 2},
        {"id": "y", "timestamp": "2024-01-01", "type": "sale", "seq": 3},
    ]
    df = spark.createDataFrame(rows, RAW_RECORD_SCHEMA)
    df.write.partitionBy("type").json(root)
    got = tables.source_file_lineage(spark, root)
    folders = {r.id: r._source_file.split("/")[-2] for r in got.collect()}
    assert folders == {"x": "type=refund", "y": "type=sale"}
