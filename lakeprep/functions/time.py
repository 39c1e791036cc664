"""Event-time parsing and UTC time formatting.

Raw event times arrive as text in many shapes. Two readings are offered:

* ``written_date`` -- the calendar date as written at the start of the text,
  offsets not applied (the processed zone's partition date).
* ``event_time`` -- the UTC instant of an ISO-8601 text, offsets applied.

Neither ever raises: anything that is not of the accepted shape, or names an
impossible date or time, becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that starts with a date: YYYY-MM-DD followed by end of text, 'T' or a space.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|\z)"

# Accepted ISO-8601 instant: date, 'T' or one space, time, optional 1-6 digit
# fraction, optional 'Z' or +HH:MM / -HH:MM offset.
_ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def written_date(c: Column | str) -> Column:
    """Date written at the start of the text, or null.

    ``'2024-03-01T23:30:00-05:00'`` gives 2024-03-01 (the offset is ignored);
    epoch digits, words, empty text and impossible dates give null.
    """
    c = _col(c)
    return F.when(
        c.rlike(_DATE_PREFIX),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def event_time(c: Column | str) -> Column:
    """UTC instant of an ISO-8601 text (after trimming spaces), or null.

    Text without a zone is UTC; offsets are applied, so
    ``'2024-03-01T23:30:00-05:00'`` becomes 2024-03-02 04:30:00 UTC.
    """
    t = F.trim(_col(c))
    normal = F.regexp_replace(t, " ", "T")
    zoned = F.when(normal.rlike(_ZONE_SUFFIX), normal).otherwise(
        F.concat(normal, F.lit("Z"))
    )
    return F.when(
        t.rlike(_ISO_INSTANT), F.try_to_timestamp(zoned, F.lit(_INSTANT_PATTERN))
    )


def iso_utc_text(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` in UTC, without the fraction when it is zero.

    Needs a UTC session time zone (see ``lakeprep.session.ensure_settings``).
    """
    ts = _col(ts)
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", base).otherwise(
        F.concat(base, F.lit("."), micros)
    )


def event_time_sql(column: str) -> str:
    """``event_time`` as an expression of DuckDB SQL, for reference queries."""
    text = f"trim({column}, ' ')"
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
