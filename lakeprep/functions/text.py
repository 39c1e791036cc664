"""Text helpers: money rounding, raw-zone object keys, URL query strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """Amount rounded half-up to cents as ``decimal(18,2)``; null if it does not fit."""
    return _col(amount).try_cast("decimal(18,2)")


def total_cents(amount: Column | str) -> Column:
    """Sum of amounts, each rounded half-up to cents, as ``decimal(18,2)``; a sum too large for it is an error."""
    return F.sum(_col(amount).try_cast("decimal(28,2)")).cast("decimal(18,2)")


def raw_object_key(source: Column | str, ts: Column | str) -> Column:
    """``<src>/year=YYYY/month=MM/day=DD/hour=HH/<src>_YYYYMMDD_HHMMSS.json``.

    Date and time parts are the UTC clock of ``ts`` (UTC session), zero-padded,
    with seconds truncated. The name is used exactly as given.
    """
    source, ts = _col(source), _col(ts)
    return F.concat(
        source,
        F.date_format(ts, "'/year='yyyy'/month='MM'/day='dd'/hour='HH'/'"),
        source,
        F.date_format(ts, "'_'yyyyMMdd'_'HHmmss'.json'"),
    )


def percent_encode(text: Column | str) -> Column:
    """RFC 3986 percent-encoding of UTF-8 text; letters, digits and ``-._~`` stay.

    ``url_encode`` follows HTML form encoding, so its ``+`` (a space), kept
    ``*`` and encoded ``~`` are put right afterwards.
    """
    enc = F.url_encode(_col(text))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def query_string(params: Column | str) -> Column:
    """``k=v&k2=v2`` of a ``MAP<STRING,STRING>`` in its stored order, encoded.

    Null or empty maps give null. A null value is sent as an empty one.
    """
    params = _col(params)
    pairs = F.transform(
        F.map_entries(params),
        lambda e: F.concat(
            percent_encode(e["key"]),
            F.lit("="),
            F.coalesce(percent_encode(e["value"]), F.lit("")),
        ),
    )
    return F.when(F.size(params) > 0, F.array_join(pairs, "&"))


def strip_query_strings(message: Column | str) -> Column:
    """Remove every URL query string: ``?`` up to white space, a quote or a parenthesis."""
    return F.regexp_replace(_col(message), r"\?[^\s'\"()]*", "")
