"""Ingestion, raw-zone and landing jobs on responses and files made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from lakeprep.plans import landing

RUN = dt.datetime(2024, 3, 5, 7, 8, 9)
KEY = "year=2024/month=03/day=05/hour=07"


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> str:
    """A folder of small tables; names, keys and bodies are invented."""
    folder = tmp_path_factory.mktemp("lake")

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    later = RUN.replace(microsecond=5)
    save("fetch_log", [
        (1, 1, RUN, "a", 200, '[{"id": "x"}, 2]', None),
        (2, 1, RUN, "b", 201, ' {"data": [1, 2, 3]} ', None),
        (3, 1, RUN, "b", 404, "<html>", None),
        (4, 1, RUN, "c", None, None, "GET http://h/p?key=made-up timed out"),
        (5, 1, RUN, "c", 200, "{", None),
        (6, 2, later, None, 200, "[]", None),
        (7, 2, later, "a", 200, "null", None),
        (8, 3, later, "a", 200, "[]", None),
        (9, 3, later, "a", None, None, "refused"),
        (10, 3, later, "a", 503, None, None),
    ], "fetch_id long, run_id long, run_time timestamp, source_name string, http_status int, body string, error string")
    save("api_sources", [
        ("a", "http://h/x", "secret-name", {"q": "a b&c", "p": "é"}),
        ("a", "ftp://h", "", None),
        ("Bad name", "HTTPS://h", None, {}),
        (None, None, None, None),
        ("fine_1", "https://h", None, None),
    ], "source_name string, url string, credential_ref string, params map<string,string>")
    record = {"id": "r1", "timestamp": "2024-03-01T23:30:00-05:00", "type": "sale", "amount": "1.005", "region": 7}
    payloads = [{"data": [record, None]}, [{"ID": "x", "id": "r2", "amount": 3}], [], {"id": "r3"}, 5]
    stored = [(f"k{i}", json.dumps(p), ("s", "2024-03-05T07:08:09", 1)) for i, p in enumerate(payloads)]
    stored += [("k3", '{ "id":"r3" }', ("s", "2024-03-05T09:08:09", 1)), ("k4", "6", ("t", "2024-03-05T07:08:09", 1))]
    save("raw_envelopes", stored,
         "object_key string, data string, metadata struct<source: string, ingestion_time: string, record_count: bigint>")
    dump = '﻿id,amount,description\r\n"q,1",2.5,"two\nlines"\r\n\r\nr,n/a,\r\ns,1\r\nt,,'
    save("landed_files", [
        ("w1.json", "webhook", RUN, json.dumps({"data": [record]})),
        ("w2.json", "webhook", RUN, '{"id": "cut'),
        ("u.csv", "upload", RUN, dump),
        ("none.csv", "upload", RUN, None),
    ], "file_path string, feed string, landed_at timestamp, content string")
    return str(folder)


def by(df, key: str, *columns: str) -> dict:
    return {r[key]: tuple(r[c] for c in columns) for r in df.collect()}


TYPED = ("id", "timestamp", "type", "amount", "region")
FIRST = ("r1", dt.datetime(2024, 3, 2, 4, 30), "sale", Decimal("1.01"), None)


def test_landed_files_are_parsed(spark, lake, tmp_path):
    rows = landing.webhook_body_unnest(spark, lake).collect()
    assert [(r["file_path"], *(r[c] for c in TYPED)) for r in rows] == [("w1.json", *FIRST)]
    assert [r["file_path"] for r in landing.invalid_webhook_files(spark, lake).collect()] == ["w2.json"]
    rows = landing.csv_scan(spark, lake).collect()
    assert [(r["id"], r["amount"], r["description"], r["corrupt_record"]) for r in rows] == [
        ("q,1", 2.5, "two\nlines", None), (None, None, None, "r,n/a,"), (None, None, None, "s,1"), ("t", None, None, None)]
    target, apart = str(tmp_path / "feed"), str(tmp_path / "apart")
    assert sorted(r["id"] for r in landing.csv_feed_to_processed(spark, lake, target, apart).collect()) == ["q,1", "t"]
    assert spark.read.parquet(apart).count() == 2
