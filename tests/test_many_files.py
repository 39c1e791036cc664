"""Reading and writing many small files."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from lakeprep.operators.columns import event_date_partitions
from lakeprep.plans.tables import RAW_RECORD_SCHEMA, read_raw_files, source_file_lineage
from lakeprep.session import ensure_settings
from lakeprep.sinks.lake import append_rows, compact, raw_zone_write, write_partitioned


def test_a_batch_of_files_is_listed_without_a_job(spark, tmp_path):
    ensure_settings(spark)
    paths = [str(tmp_path / f"{i}.json") for i in range(60)]
    for i, path in enumerate(paths):
        with open(path, "w") as out:
            out.write(json.dumps({"n": i}))
    spark.sparkContext.setJobGroup(str(tmp_path), "listing")
    rows = spark.read.schema("n long").json(paths)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))
    assert rows.agg(F.sum("n")).first()[0] == sum(range(60))


def test_few_tasks_read_many_raw_files(spark, tmp_path):
    (tmp_path / "api").mkdir()
    for n in range(1000):
        # Made-up transactions, one in each file.
        (tmp_path / "api" / f"{n}.json").write_text(json.dumps({"id": f"T{n}", "timestamp": "2024-01-01", "seq": n}))
    tasks = read_raw_files(spark, str(tmp_path)).rdd.getNumPartitions()
    assert tasks <= spark.sparkContext.defaultParallelism + 1
    found = {r.seq: r._source_file.rsplit("/", 1)[-1] for r in source_file_lineage(spark, str(tmp_path)).collect()}
    assert found == {n: f"{n}.json" for n in range(1000)}


def test_gathered_rows_leave_one_file_a_day(spark, tmp_path):
    rows = spark.range(0, 400, numPartitions=4).selectExpr("id", "2024 year", "1 month", "cast(id % 5 as int) day")
    parts = ("year", "month", "day")
    assert append_rows(rows, str(tmp_path / "t"), ["id"], parts, gather=True) == 400
    assert len(list((tmp_path / "t").glob("year=*/month=*/day=*/*.parquet"))) == 5
    assert append_rows(rows, str(tmp_path / "t"), ["id"], parts, gather=True) == 0


def test_several_tasks_make_the_folders_of_a_small_raw_zone(spark, tmp_path):
    text = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)), 512) for i in range(20)])
    envelopes = spark.range(400).select(
        F.to_json(F.struct(text.alias("text"))).alias("data"),
        F.struct(F.lit("a").alias("source"), F.lit("t").alias("ingestion_time"), F.lit(1).alias("record_count")).alias("metadata"),
        F.concat(F.lit("s"), F.col("id") % 40).alias("source"),
        *[F.lit("01").alias(part) for part in ("year", "month", "day", "hour")],
    )
    raw_zone_write(envelopes, str(tmp_path))
    files = [path.name for path in tmp_path.glob("source=*/**/*.json")]
    assert len(files) == 40
    assert len({name.split("-")[1] for name in files}) > 1
    assert not list(tmp_path.glob("source=*/**/.*.crc"))


def test_small_files_are_written_alone_and_compacted_whole(spark, tmp_path):
    days = spark.range(0, 300, numPartitions=3).selectExpr("id seq", "2024 year", "1 month", "int(id % 3) day")
    rows = days.selectExpr("seq", "year", "month", "nullif(day, 0) day")
    small, merged = str(tmp_path / "small"), str(tmp_path / "merged")
    write_partitioned(rows, small, max_records_per_file=5)
    assert len(list((tmp_path / "small").glob("year=*/**/*.parquet"))) >= 60
    assert not list((tmp_path / "small").glob("year=*/**/.*.crc"))
    got = compact(spark, small, merged, rows_per_file=40)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert len(list((tmp_path / "merged").glob("year=*/**/*.parquet"))) == 9


def _made_up_sales(spark, n):
    """Batch ``n`` of made-up transactions: new versions of old ids, refunds and late days."""
    made = [
        (
            f"T{(n * 7 + i) % 30}", f"2024-01-{(n * 5 + i) % 28 + 1:02d}T00:00:00Z", "refund" if i == 2 else "sale", float(n + i),
            "USD", f"C{i % 2}", "P", "US", "", n * 4 + i, "s", "2024-02-01T00:00:00", "f",
        )
        for i in range(4)
    ]
    return spark.createDataFrame(made, RAW_RECORD_SCHEMA)
