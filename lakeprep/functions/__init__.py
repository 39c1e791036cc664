"""Column expressions used across the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so the
work stays inside the JVM and whole-stage code generation.
"""

from lakeprep.functions.time import (
    event_time,
    iso_utc_text,
    written_date,
)
from lakeprep.functions.json import (
    is_json,
    json_type,
    parse_strict,
    record_count,
    records_of,
    variant_decimal,
    variant_string,
)
from lakeprep.functions.text import (
    cents,
    percent_encode,
    query_string,
    raw_object_key,
    strip_query_strings,
)

__all__ = [
    "cents",
    "event_time",
    "is_json",
    "iso_utc_text",
    "json_type",
    "parse_strict",
    "percent_encode",
    "query_string",
    "record_count",
    "records_of",
    "strip_query_strings",
    "variant_decimal",
    "variant_string",
    "written_date",
]
