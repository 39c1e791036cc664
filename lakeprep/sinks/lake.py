"""Writers of the lake: raw-zone JSON, processed Parquet, catalog tables, compaction."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.session import scratch_folder, small_tasks

DATE_PARTS = ("year", "month", "day")
RAW_PARTS = ("source", "year", "month", "day", "hour")

#: For writers of many files. On a local disk, Hadoop by default adds a checksum file to each file, which takes as
#: long as a small file itself. Parquet files hold checksums of their own. Other stores ignore these options.
ONE_FILE_EACH = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str = "append",
    parts: Sequence[str] = DATE_PARTS,
    dynamic: bool = False,
    compression: str = "snappy",
    max_records_per_file: int | None = None,
    searched: Sequence[str] = (),
) -> None:
    """Write Parquet partitioned by ``parts`` (default year/month/day).

    Rows are rebalanced on the partition columns first, so each task writes a
    few folders instead of every task writing every day; adaptive execution
    splits an oversized day into several tasks. Null partition values go to
    the default partition folder. With ``dynamic`` an overwrite replaces only
    the partitions present in ``df``. Columns in ``searched`` get a Bloom filter in
    every file, sized by their values, so that a search for one skips files without it.
    """
    writer = (
        df.hint("rebalance", *parts)
        .write.mode(mode)
        .partitionBy(*parts)
        .option("compression", compression)
        .options(**ONE_FILE_EACH)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if searched:
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in searched:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def day_number() -> Column:
    """The partition date as the number YYYYMMDD, 0 for undated rows; filters on it prune partitions."""
    year, month, day = (F.col(p).cast("int") for p in DATE_PARTS)
    return F.coalesce(year * 10000 + month * 100 + day, F.lit(0))


def _files_by_day(spark: SparkSession, schema: T.StructType, path: str, in_scope: Column | None) -> dict[tuple, str]:
    """A file name for each day that holds rows; one row for each calendar day, so it fits on the driver."""
    held = spark.read.schema(schema).parquet(path)
    held = held if in_scope is None else held.where(in_scope)
    files = held.groupBy(*DATE_PARTS).agg(F.max("_metadata.file_name").alias("file"))
    return {tuple(row[p] for p in DATE_PARTS): row["file"] for row in files.collect()}


def replace_days(rows: DataFrame, path: str, in_scope: Column | None = None) -> None:
    """Make ``rows`` all that the table at ``path`` holds of the days in scope (by default, of all days).

    ``in_scope`` is a predicate on the partition columns that holds for every day
    of ``rows``. These may be read from the table itself: a dynamic partition overwrite
    writes all new files to a staging folder before it swaps them in. It leaves days without
    new rows alone, so those in scope, which still have their old files, are
    overwritten with a file that has no rows. All other partitions keep their files.
    """
    spark, schema = rows.sparkSession, rows.schema
    # Makes the folder if it is new.
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*DATE_PARTS).parquet(path)
    before = _files_by_day(spark, schema, path, in_scope)
    write_partitioned(rows, path, mode="overwrite", dynamic=True)
    after = _files_by_day(spark, schema, path, in_scope) if before else {}
    nothing = spark.createDataFrame([], T.StructType([f for f in schema if f.name not in DATE_PARTS]))
    for day in [day for day, file in after.items() if before.get(day) == file]:
        names = ["__HIVE_DEFAULT_PARTITION__" if value is None else value for value in day]
        folder = "/".join(f"{part}={name}" for part, name in zip(DATE_PARTS, names, strict=True))
        nothing.coalesce(1).write.mode("overwrite").parquet(f"{path}/{folder}")


def append_rows(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    parts: Sequence[str] = (),
    fmt: str = "parquet",
    replay: bool = True,
    gather: bool = False,
) -> int:
    """Append ``rows`` to ``path`` and return how many were written.

    With ``replay``, rows whose ``keys`` the folder already holds are left out, so
    a write that was cut short can be done again. Only the days of ``rows`` are
    searched. With ``gather``, rows of one folder meet first, so that a small batch
    does not leave a file of every task in every folder.
    """
    if replay:
        spark = rows.sparkSession
        # Makes the folder if it is new.
        spark.createDataFrame([], rows.schema).write.mode("append").partitionBy(*parts).format(fmt).save(path)
        schema = T.StructType([rows.schema[c] for c in dict.fromkeys((*keys, *parts))])
        written = spark.read.schema(schema).format(fmt).load(path)
        if parts:
            day = F.concat_ws("-", *DATE_PARTS)
            written = written.where(day.isin([row[0] for row in rows.select(day).distinct().collect()]))
        written = written.select(*[F.col(c).alias(f"__{i}") for i, c in enumerate(keys)])
        same = [rows[c].eqNullSafe(written[f"__{i}"]) for i, c in enumerate(keys)]
        rows = rows.join(written, same, "left_anti")
    count = Observation()
    if gather:
        rows = rows.hint("rebalance", *parts)
    with small_tasks(rows.sparkSession):
        writer = rows.observe(count, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy(*parts)
        writer.options(**ONE_FILE_EACH).format(fmt).save(path)
    return int(count.get.get("n", 0))


def append_batches(
    path: str, keys: Sequence[str], parts: Sequence[str] = (), fmt: str = "parquet", gather: bool = False
) -> Callable[[DataFrame, int], int]:
    """A function for ``foreachBatch`` that appends every row once, across crashes and restarts.

    Unlike Spark's file sinks it keeps no log in the folder, so readers see batch
    rows and streamed rows alike. Only the first batch after a start can be one
    that was written before but not committed.
    """
    started = False

    def write(batch: DataFrame, batch_id: int) -> int:
        nonlocal started
        written = append_rows(batch, path, keys, parts, fmt, replay=not started, gather=gather)
        started = True
        return written

    return write


def raw_zone_write(envelopes: DataFrame, root: str, mode: str = "append") -> None:
    """Append envelopes as single-line JSON under
    ``root/source=<src>/year=YYYY/month=MM/day=DD/hour=HH/``.

    ``envelopes`` has ``data`` (a ``VARIANT`` or JSON text), ``metadata``
    (source, ingestion_time, record_count) and the zero-padded text parts
    ``source, year, month, day, hour``. Each row is one line; no row is merged.
    A task writes whole months of a source: making folders takes most of the time, and
    so their parent folders are made, and moved into place, once instead of by every task.
    """
    data = F.col("data")
    if isinstance(envelopes.schema["data"].dataType, T.StringType):
        data = F.parse_json(data)
    out = envelopes.select(data.alias("data"), "metadata", *RAW_PARTS)
    with small_tasks(out.sparkSession):
        (
            out.hint("rebalance", "source", "year", "month")
            .write.mode(mode)
            .partitionBy(*RAW_PARTS)
            .options(**ONE_FILE_EACH)
            .json(root)
        )


def raw_key_parts(object_key: str = "object_key") -> dict:
    """Zero-padded date-part text taken from a raw object key."""
    k = F.col(object_key)
    return {
        "year": F.regexp_extract(k, r"/year=([0-9]+)/", 1),
        "month": F.regexp_extract(k, r"/month=([0-9]+)/", 1),
        "day": F.regexp_extract(k, r"/day=([0-9]+)/", 1),
        "hour": F.regexp_extract(k, r"/hour=([0-9]+)/", 1),
    }


def catalog_register(
    spark: SparkSession,
    table: str,
    path: str,
    schema: T.StructType,
    parts: Sequence[str] = DATE_PARTS,
) -> DataFrame:
    """Register a partitioned Parquet folder as a table and pick up new partitions.

    Creates the table over ``path`` if it is absent, then recovers partitions
    written since the last run; running it again is harmless. A name that stands
    for another folder is an error. Returns the table.
    """
    part_set = set(parts)
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}"
        for f in schema.fields
        if f.name not in part_set
    ) + ", " + ", ".join(f"`{p}` {schema[p].dataType.simpleString()}" for p in parts)
    if spark.catalog.tableExists(table) and not _same_place(_location(spark, table), path):
        raise ValueError(f"{table} is the name of a table at {_location(spark, table)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {r["col_name"]: r["data_type"] for r in rows}.get("Location", "")


def _same_place(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p

    return norm(a) == norm(b)


def compact(
    spark: SparkSession,
    source: str,
    destination: str,
    sort_by: Sequence[str] = ("seq",),
    rows_per_file: int = 100_000,
    parts: Sequence[str] = DATE_PARTS,
) -> DataFrame:
    """Rewrite a partitioned folder into fewer files sorted by ``sort_by``.

    Every file holds at most ``rows_per_file`` rows in ascending sort order and
    a partition gets ``ceil(rows / rows_per_file)`` files. Rows are numbered
    within their partition without gathering a partition in one task: the data
    is range-partitioned on (partition, sort columns), saved to the shared
    checkpoint folder so the ranges stay fixed, and each range's offset in its
    partition comes from a small per-range count table. Rows are then grouped
    into whole files, ``(partition, file number)``, which tasks write in order.
    The source folder is only read, and only once: finding the ranges takes a second
    look at the rows, so they are first saved in few files.
    """
    df = spark.read.parquet(source)
    data_cols = df.columns
    key = [F.col(p).asc_nulls_first() for p in parts] + [F.col(c).asc_nulls_first() for c in sort_by]
    with scratch_folder(spark, "small_files") as saved:
        df.hint("rebalance").write.parquet(saved)
        ranged = (
            spark.read.schema(df.schema)
            .parquet(saved)
            .repartitionByRange(*key)
            .sortWithinPartitions(*key)
            .withColumn("__pid", F.spark_partition_id())
            .withColumn("__mid", F.monotonically_increasing_id())
            .checkpoint()
        )
    # Ids are consecutive within a range, so a row's position in its
    # (range, partition) run is its id minus the run's first id.
    counts = ranged.groupBy("__pid", *parts).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    before = Window.partitionBy(*parts).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__n").over(before), F.lit(0))
    ).drop("__n")
    # One row per (range, partition) pair: bounded by ranges plus partitions.
    off = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in ("__pid", *parts)], "__first", "__off")
    same = [ranged[c].eqNullSafe(off[f"__o_{c}"]) for c in ("__pid", *parts)]
    numbered = ranged.join(off, same, "left")
    numbered = numbered.withColumn("__pos", F.col("__mid") - F.col("__first"))
    numbered = numbered.withColumn(
        "__file", F.floor((F.col("__off") + F.col("__pos")) / F.lit(rows_per_file))
    )
    out = (
        numbered.repartition(*[F.col(p) for p in parts], F.col("__file"))
        .sortWithinPartitions(
            *[F.col(p).asc_nulls_first() for p in parts],
            F.col("__file"),
            *[F.col(c).asc_nulls_first() for c in sort_by],
        )
        .select(*data_cols)
    )
    (
        out.write.mode("overwrite")
        .partitionBy(*parts)
        .option("compression", "snappy")
        .option("maxRecordsPerFile", int(rows_per_file))
        .parquet(destination)
    )
    return spark.read.parquet(destination)
