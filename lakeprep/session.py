"""Session helpers shared by the jobs: settings, UTC clock and a shared work folder."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


#: All times in the lake are UTC. An object that repeats a JSON key has its last value, as most parsers read it.
#: Up to 100 folders or files are listed without a job, more by at most 100 tasks. By default, Spark starts a job
#: for more than 32, as many streams read in each batch, with a task for each path, up to 10,000.
#: A small file takes about as long to open as 256 kB to read. By default, Spark takes it for 4 MB and gives a task 32
#: files or fewer; with hundreds of thousands of files, the shuffles of so many tasks take longer than the reading.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    "spark.sql.files.openCostInBytes": "256k",
}


def ensure_settings(spark: SparkSession) -> None:
    """Give the session the SQL settings that all jobs rely on."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark keep all cores busy with little data, for writes that make many folders or files.

    Making a file takes longer than writing a few rows to it, but Spark joins partitions of
    less than 1 MB into one task.
    """
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "16k")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def run_clock() -> _dt.datetime:
    """One clock read per run, as a timezone-aware UTC instant."""
    return _dt.datetime.now(_dt.timezone.utc)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the one set with
    ``setCheckpointDir``). Only a local-mode session with no such folder gets
    a fresh temporary folder, which is then also set as its checkpoint folder;
    a cluster session without the setting is an error, because a machine-local
    folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="lakeprep-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakeprep-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared root that is removed, with all written to it, at the end."""
    path = work_path(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
