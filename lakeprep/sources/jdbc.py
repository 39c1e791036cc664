"""Relational tables read in parallel ranges over a numeric column.

``[lower, upper]`` of ``column`` is split into ``num_partitions`` ranges, and each
task queries one, so no task reads the whole table. The first and last range are
open, so rows outside the bounds are still read; the bounds only shape the split. When they are not given, one pushed-down
``min``/``max`` query asks the database for them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def split_ranges(lower: int, upper: int, n: int) -> list[tuple[int | None, int | None]]:
    """``n`` ranges of about equal width, as (start, end) without the end; None is open."""
    if lower > upper or n < 1:
        raise ValueError("a split needs lower <= upper and at least one range")
    cuts = [lower + i * (upper - lower) // n for i in range(1, n)]
    return list(zip([None, *cuts], [*cuts, None], strict=True))


def range_predicate(column: str, start: int | None, end: int | None) -> str:
    """SQL condition for a range; the one with an open start also takes nulls."""
    if start is None:
        return "1 = 1" if end is None else f"({column} < {end} OR {column} IS NULL)"
    return f"{column} >= {start}" if end is None else f"({column} >= {start} AND {column} < {end})"


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]
) -> tuple[int, int] | None:
    """``(min, max)`` of ``column`` computed by the database, or None for an empty table."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    if row is None or row.lo is None:
        return None
    return int(row.lo), int(row.hi)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    lower: int | None = None,
    upper: int | None = None,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range queries over ``column``."""
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    if lower is None or upper is None:
        bounds = column_bounds(spark, url, table, column, props)
        if bounds is None:
            return spark.read.jdbc(url, table, properties=props)
        lower = bounds[0] if lower is None else lower
        upper = bounds[1] if upper is None else upper
    ranges = split_ranges(lower, upper, max(1, num_partitions))
    return spark.read.jdbc(
        url, table, predicates=[range_predicate(column, *ends) for ends in ranges], properties=props
    )
