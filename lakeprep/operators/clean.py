"""Cleaning operators of the batch job: latest version per key, trimming, null keys.

All of them are ``DataFrame -> DataFrame`` and compose with ``DataFrame.transform``.
Guards test exact, case-sensitive column names, so an input without an ``id``
column is neither deduplicated nor filtered, and one without ``timestamp`` is
not deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RANK = "__lakeprep_rank"

# Lineage columns holding the key and time exactly as delivered, for merges that
# must apply the latest-version rule across runs after trimming.
RAW_ID = "_raw_id"
RAW_TIMESTAMP = "_raw_timestamp"


def _present(df: DataFrame, names: Iterable[str]) -> list[str]:
    cols = set(df.columns)
    return [n for n in names if n in cols]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep one row per key: the first by ``order`` (give descending columns).

    ``row_number() ... = 1`` is planned as a partial ``WindowGroupLimit`` before
    the shuffle and a final one after it, so a hot key is cut down to one row
    per map task before it crosses the network.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def dedup_latest(
    df: DataFrame,
    key: str = "id",
    ts: str = "timestamp",
    tiebreak: Sequence[str] = ("seq",),
) -> DataFrame:
    """One row per exact key value: greatest ``ts`` (nulls last), ties to the
    greatest tiebreak columns. Null keys form one group.

    The time column is compared as stored: text compares by code point, so
    ``'unknown'`` outranks any ISO time. Skipped when ``key`` or ``ts`` is absent.
    """
    if key not in df.columns or ts not in df.columns:
        return df
    order = [F.col(ts).desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in _present(df, tiebreak)
    ]
    return latest_per_key(df, [key], order)


def dedup_composite_key(
    df: DataFrame,
    keys: Sequence[str] = ("id", "timestamp"),
    tiebreak: Sequence[str] = ("seq",),
) -> DataFrame:
    """Remove replays but keep every version: one row per exact key tuple,
    the greatest tiebreak winning. Nulls group with nulls."""
    order = [F.col(c).desc_nulls_last() for c in _present(df, tiebreak)]
    if not order:
        return df.dropDuplicates(list(keys))
    return latest_per_key(df, list(keys), order)


def trim_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Remove leading and trailing U+0020 spaces from every top-level string column.

    Tabs, newlines and no-break spaces stay; nested strings are left alone.
    One ``withColumns`` keeps the plan a single projection.
    """
    skip = set(exclude)
    names = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in skip
    ]
    if not names:
        return df
    return df.withColumns({n: F.trim(F.col(n)) for n in names})


def drop_null_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop rows whose key is null (and NaN for floating keys); skipped without the column."""
    if key not in df.columns:
        return df
    cond = F.col(key).isNotNull()
    if isinstance(df.schema[key].dataType, (T.FloatType, T.DoubleType)):
        cond = cond & ~F.isnan(F.col(key))
    return df.where(cond)


def clean_records(
    df: DataFrame,
    key: str = "id",
    ts: str = "timestamp",
    tiebreak: Sequence[str] = ("seq",),
    keep_raw_keys: bool = False,
    no_trim: Iterable[str] = ("_source_file",),
) -> DataFrame:
    """The batch job's cleaning: latest row per exact key, then trim, then drop null keys.

    Deduplication comes before trimming, so ``' a'`` and ``'a'`` both survive
    and then share a key. With ``keep_raw_keys`` the key and time as delivered
    are kept in ``_raw_id`` and ``_raw_timestamp`` so later merges can apply
    the same rule exactly.
    """
    out = dedup_latest(df, key, ts, tiebreak)
    if keep_raw_keys:
        out = out.withColumns(
            {
                RAW_ID: F.col(key) if key in df.columns else F.lit(None).cast("string"),
                RAW_TIMESTAMP: F.col(ts) if ts in df.columns else F.lit(None).cast("string"),
            }
        )
    out = trim_strings(out, exclude=set(no_trim) | {RAW_ID, RAW_TIMESTAMP})
    return drop_null_keys(out, key)


def latest_raw_version(df: DataFrame, tiebreak: Sequence[str] = ("seq",)) -> DataFrame:
    """Latest row per delivered key across runs of ``clean_records(keep_raw_keys=True)``."""
    order = [F.col(RAW_TIMESTAMP).desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in _present(df, tiebreak)
    ]
    return latest_per_key(df, [RAW_ID], order)
