"""Files dropped in the landing area: webhook JSON bodies and CSV dumps.

A landed file is a row ``file_path, feed, landed_at, content`` (the whole
file). JSON bodies are parsed with Spark's JSON functions. CSV dumps are split
into records by a small per-file helper inside ``mapInPandas``: files are
spread over tasks by Spark, and one file is the unit of work, so no file is
ever gathered with others on one machine.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.json import parse_strict
from lakeprep.operators.envelope import explode_records, typed_record

# Columns a CSV dump may carry; any other header field is ignored.
CSV_COLUMNS = (
    "id", "timestamp", "type", "amount", "currency", "customer_id", "product_id", "region", "description",
)
_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
# A field in quotes, if the closing one ends the field; else all up to the next comma or line end.
_FIELD = re.compile(r'"((?:[^"]++|"")*+)"(?=,|\r?\n|\r?\Z)|((?:[^,\r\n]++|\r(?!\n|\Z))*+)')
_LINE_END = re.compile(r"\r?\n|\r?\Z")

PARSED_CSV_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("record_no", T.IntegerType())]
    + [
        T.StructField(c, T.DoubleType() if c == "amount" else T.StringType())
        for c in CSV_COLUMNS
    ]
    + [T.StructField("corrupt_record", T.StringType())]
)


def json_files(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("file_path").endswith(".json"))


def csv_files(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("file_path").endswith(".csv"))


def webhook_records(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed transaction records of landed JSON bodies; empty or invalid bodies give none.

    ``keep`` columns of the file row are carried onto each of its records.
    """
    bodies = json_files(landed).select("file_path", parse_strict("content").alias("payload"), *keep)
    recs = explode_records(bodies, "payload", ["file_path", *keep])
    return recs.select("file_path", F.col("pos").cast("int").alias("pos"), *typed_record("record"), *keep)


def invalid_json_files(landed: DataFrame) -> DataFrame:
    """Landed JSON files whose content is empty or not one valid JSON value."""
    return json_files(landed).where(parse_strict("content").isNull()).select("file_path", "feed", "landed_at")


def csv_records(text: str) -> Iterator[tuple[str, list[str]]]:
    """The records of a CSV text, each as written and as its fields.

    Lines end in LF or CRLF. A double quote opens a quoted field only as its first character
    and if another one closes it right before a comma or line end; such a field may hold
    commas and line ends. Any other quote, and a lone carriage return, is part of the text,
    so a stray one can't join records.
    """
    at = start = 0
    fields: list[str] = []
    while True:
        field = _FIELD.match(text, at)
        fields.append(field[2] if field[1] is None else field[1].replace('""', '"'))
        at = field.end()
        if text.startswith(",", at):
            at += 1
            continue
        yield text[start:at], fields
        at = start = _LINE_END.match(text, at).end()
        fields = []
        if at == len(text):
            return


def parse_csv_file(path: str, content: str) -> list[tuple]:
    """Rows of one CSV file in ``PARSED_CSV_SCHEMA`` order.

    A leading byte-order mark is dropped, blank records are skipped, the first
    record is the header. A record whose field count differs from the header's,
    or whose amount is present but not a number, is returned with all parsed
    fields null and its raw text in ``corrupt_record``.
    """
    if content.startswith("\ufeff"):
        content = content[1:]
    records = [(raw, fields) for raw, fields in csv_records(content) if raw.strip()]
    if not records:
        return []
    header = [h.strip() for h in records[0][1]]
    where = {name: i for i, name in enumerate(header)}
    out = []
    blank = (None,) * len(CSV_COLUMNS)
    for n, (rec, fields) in enumerate(records[1:], start=1):
        if len(fields) != len(header):
            out.append((path, n, *blank, rec))
            continue
        values = {}
        for name in CSV_COLUMNS:
            i = where.get(name)
            v = fields[i] if i is not None else None
            values[name] = v if v != "" else None
        amount = values["amount"]
        if amount is not None:
            if not _NUMBER.fullmatch(amount.strip()):
                out.append((path, n, *blank, rec))
                continue
            values["amount"] = float(amount)
        out.append((path, n, *[values[c] for c in CSV_COLUMNS], None))
    return out


def _parser(schema: T.StructType, keep: tuple[str, ...]):
    cols = [f.name for f in schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_row in pdf.itertuples(index=False):
                if file_row.content is None:
                    continue
                carried = tuple(getattr(file_row, k) for k in keep)
                # Many small files make small frames; only one file's records are held at a time.
                rows = [r + carried for r in parse_csv_file(file_row.file_path, file_row.content)]
                if rows:
                    yield pd.DataFrame.from_records(rows, columns=cols).astype(
                        {"record_no": "int32", "amount": "float64"}
                    )

    return parse


def parse_csv(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of the landed CSV files, with ``record_no`` (1-based after the header).

    ``keep`` columns of the file row (such as ``landed_at``) are carried onto
    each of its records inside the same task, so no join is needed.
    """
    files = csv_files(landed).select("file_path", "content", *keep)
    schema = T.StructType(PARSED_CSV_SCHEMA.fields + [files.schema[k] for k in keep])
    return files.mapInPandas(_parser(schema, tuple(keep)), schema)


# The parser runs inside tasks; ship this module's helpers with the task by value
# so executors can run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
