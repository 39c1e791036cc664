"""Make this package importable in the Python workers of a cluster."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

import lakeprep


@lru_cache(maxsize=4)
def _ship(spark: SparkSession, application: str) -> None:
    package = Path(lakeprep.__file__).parent
    folder = tempfile.mkdtemp(prefix=f"{package.name}-code-")
    spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))


def ship_code(spark: SparkSession) -> None:
    """Send the package's code to the executors, once for each application.

    Functions that run in tasks can then import its modules, and what these keep
    in memory lasts as long as the worker process.
    """
    _ship(spark, spark.sparkContext.applicationId)
