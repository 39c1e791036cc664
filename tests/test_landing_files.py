"""CSV files with stray quotes and JSON with repeated keys; all made up for the test."""

from __future__ import annotations

import json
from lakeprep.sources.landing import csv_records, parse_csv, parse_csv_file

HEADER = "id,timestamp,type,amount,currency,customer_id,product_id,region"


def ids(content: str) -> list[tuple]:
    """Id or raw text of each record."""
    return [(row[2], row[-1]) for row in parse_csv_file("f.csv", f"{HEADER}\n{content}")]


def test_stray_quotes_join_no_records():
    good = "{},t,sale,1,USD,c,p,r"
    stray = 'a,t,sale,1,5" pipe,c,p,r'
    unclosed = 'b,t,sale,1,"USD,c,p,r'
    found = ids("\n".join([stray, good.format("x"), unclosed, good.format("y"), good.format("z")]))
    assert found == [("a", None), ("x", None), ("b", None), ("y", None), ("z", None)]


def test_quoted_fields_hold_commas_quotes_and_line_ends():
    text = '1,"a, ""b""\r\nc",\r\n2,x\ry,"z"\n\n"3"'
    fields = [fields for _, fields in csv_records(text)]
    assert fields == [["1", 'a, "b"\r\nc', ""], ["2", "x\ry", "z"], [""], ["3"]]


def test_wrong_records_are_kept_as_written():
    assert ids('q"x,y"z,t\r\n"1,2",t,sale,n/a,,,,\n\n') == [(None, 'q"x,y"z,t'), (None, '"1,2",t,sale,n/a,,,,')]


def test_very_long_field(spark):
    long = "x" * 200_000
    file = ("f.csv", f'{HEADER},description\na,t,sale,1,USD,c,p,r,"{long}\n"\nb,t,sale,2,USD,c,p,r,\n')
    rows = parse_csv(spark.createDataFrame([file], "file_path string, content string")).collect()
    assert [(r.id, len(r.description or "")) for r in rows] == [("a", len(long) + 1), ("b", 0)]
