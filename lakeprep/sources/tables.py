"""Readers for the lake's tables stored as one Parquet folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.operators.columns import with_source_file
from lakeprep.session import ensure_settings, table_path


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    with_file: bool = False,
) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``).

    With ``with_file`` the row's input file is captured at the scan as
    ``_source_file``, so it survives later shuffles.
    """
    ensure_settings(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return with_source_file(df) if with_file else df
