"""JSON and date checks on texts that only look right at their start; all made up for the test."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from lakeprep.functions.json import is_json
from lakeprep.functions.time import _DATE_PREFIX


def test_trailing_text_is_not_json(spark):
    texts = {'{"a":1}': True, "null": True, '"x"': True, '{"a":1}] x': False, "1} x": False, "1, 2": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json("t").alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts


def test_a_date_ends_before_a_line_feed(spark):
    texts = {"2024-03-01": True, "2024-03-01T1": True, "2024-03-01\n": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.col("t").rlike(_DATE_PREFIX).alias("ok"))
    assert {r["t"]: r["ok"] for r in rows.collect()} == texts
