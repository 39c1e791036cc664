"""JSON payload checks and record extraction over ``VARIANT``.

Payloads are parsed once with ``try_parse_json`` and then read with
``try_variant_get``; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text: Column | str) -> Column:
    """True when the whole text is one JSON value (surrounding white space allowed).

    ``try_parse_json`` stops after the first value and ignores what follows, so
    the text is also parsed inside brackets, where trailing content turns into
    a second element or a syntax error, and inside braces, where a bracket in it
    can't close the value early. An object may repeat a key: the last value counts
    (see ``lakeprep.session.ensure_settings``). Null text gives null.
    """
    text = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    n = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>"))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(text.isNull(), F.lit(None)).otherwise(
        F.coalesce(n == 1, F.lit(False)) & member.isNotNull() & F.try_parse_json(text).isNotNull()
    )


def parse_strict(text: Column | str) -> Column:
    """The text as a ``VARIANT`` when it is valid JSON, else SQL null.

    A JSON ``null`` parses to a variant null, which is not SQL null.
    """
    text = _col(text)
    return F.when(is_json(text), F.try_parse_json(text))


def record_count(payload: Column | str) -> Column:
    """The envelope's record count: element count for an array, else 1."""
    payload = _col(payload)
    n = F.array_size(F.try_variant_get(payload, "$", "array<variant>"))
    return F.when(payload.isNotNull(), F.coalesce(n.cast("bigint"), F.lit(1).cast("bigint")))


def records_of(payload: Column | str, path: str = "$.data") -> Column:
    """Records of a payload: its elements if it is an array, else the array at
    ``path``, else the payload itself as one record (array of variants)."""
    payload = _col(payload)
    return F.coalesce(
        F.try_variant_get(payload, "$", "array<variant>"),
        F.try_variant_get(payload, path, "array<variant>"),
        F.array(payload),
    )


def json_type(v: Column | str) -> Column:
    """JSON type name of a variant: string, number, boolean, null, object or array."""
    s = F.schema_of_variant(_col(v))
    return (
        F.when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s.isNotNull(), "number")
    )


def _field(record: Column, key: str) -> Column:
    # Top-level key, exact and case-sensitive; '$["k"]' also copes with dots.
    return F.try_variant_get(record, f'$["{key}"]', "variant")


def variant_string(record: Column | str, key: str) -> Column:
    """Field as text when its JSON value is a string, else null."""
    v = _field(_col(record), key)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_decimal(record: Column | str, key: str, precision: int = 18, scale: int = 2) -> Column:
    """Field as a decimal, rounded half-up, from a JSON number or numeric string."""
    v = _field(_col(record), key)
    kind = json_type(v)
    return F.when(
        kind.isin("number", "string"),
        F.try_variant_get(v, "$", f"decimal({precision},{scale})"),
    )
