"""Find transactions by id in the processed table, and store rows so that searches read few files."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.operators.clean import clean_records
from lakeprep.session import ensure_settings, scratch_folder, work_path
from lakeprep.sources.tables import read_table

FOUND = (
    "seq long, timestamp string, type string, amount double, currency string, customer_id string, product_id string, "
    "region string, source_file string, year int, month int, day int"
)
#: Files for each of the two columns; a copy has this many squared, or more if it is large.
SIDE = 4
ROWS_PER_FILE = 2_000_000


def transaction_lookup(spark: SparkSession, path: str, ids: Sequence[str | None]) -> DataFrame:
    """Every stored row with one of the ``ids``, and a row with ``found`` false for an id that isn't stored.

    The ids reach the Parquet scan as a filter. It skips row groups by their smallest and greatest id and, if
    the table was written with a filter on ``id`` (see ``lakeprep.sinks.lake.write_partitioned``), by that.
    """
    ensure_settings(spark)
    wanted = sorted({x for x in ids if x is not None})
    asked = spark.createDataFrame([(x,) for x in wanted], "requested_id string")
    stored = spark.read.schema(f"id string, {FOUND}").parquet(path).where(F.col("id").isin(wanted))
    rows = stored.withColumnRenamed("id", "requested_id").withColumn("found", F.lit(True))
    return asked.join(rows, "requested_id", "left").select(
        "requested_id", F.coalesce("found", F.lit(False)).alias("found"), *[c.split()[0] for c in FOUND.split(", ")]
    )


def _position(rows: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Add ``name``, the place of each row in the whole table by ``order``, from 0.

    Sorted ranges are numbered by the tasks that hold them and moved up by the rows of the ranges before.
    """
    ranged = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at"))
        .checkpoint()
    )
    # One row for each range.
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    starts = sizes.select("_range", (before - F.col("_first")).alias("_start"))
    return ranged.join(F.broadcast(starts), "_range").withColumn(name, F.col("_at") + F.col("_start")).drop(
        "_range", "_at", "_start"
    )


def _firsts(placed: DataFrame, parts: int, n: int) -> DataFrame:
    """The first row of each of ``parts`` equal parts of the ``n`` rows, with the ``_part`` that it starts."""
    place = F.col("_place") * parts
    return placed.where(place % max(n, 1) < parts).withColumn("_part", F.floor(place / max(n, 1)).cast("int"))


def write_clustered(rows: DataFrame, path: str, columns: tuple[str, str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write files of equal size, each with a narrow range of both ``columns``.

    The rows are cut into slabs by the first column and each slab into files by the second, so a value of
    either column lies in about one of ``side`` files, where ``side`` squared is their number. Only the two
    columns are sorted to find where slabs and files start; whole rows move once, to their file.
    """
    first, second = columns
    spark = rows.sparkSession
    with scratch_folder(spark, "unclustered") as saved:
        # Numbered rows can be told apart, so that many rows with the same values still fill files evenly.
        numbered = rows.withColumn("_row", F.monotonically_increasing_id())
        numbered.write.parquet(saved)
        stored = spark.read.schema(numbered.schema).parquet(saved)
        n = stored.count()
        side = max(SIDE, ceil(sqrt(n / rows_per_file)))
        by_first, by_second = [first, second, "_row"], [second, first, "_row"]

        placed = _position(stored.select(*by_first), "_place", by_first)
        # One row for each slab.
        slabs = _firsts(placed, side, n).select(F.col("_part").alias("_slab"), F.struct(*by_first).alias("_slab_from"))
        slabs = slabs.withColumn("_slab_to", F.lead("_slab_from").over(Window.orderBy("_slab")))

        slab = F.floor(F.col("_place") * side / max(n, 1)).cast("int")
        placed = _position(placed.withColumn("_slab", slab).drop("_place"), "_place", ["_slab", *by_second])
        # One row for each file.
        files = _firsts(placed, side * side, n).select(
            F.col("_part").alias("_file"), F.col("_slab").alias("_of_slab"), F.struct(*by_second).alias("_file_from")
        )
        files = files.withColumn("_file_to", F.lead("_file_from").over(Window.partitionBy("_of_slab").orderBy("_file")))

        keyed = stored.withColumns({"_by_first": F.struct(*by_first), "_by_second": F.struct(*by_second)})
        in_slab = F.expr("_by_first >= _slab_from AND (_slab_to IS NULL OR _by_first < _slab_to)")
        in_file = F.expr("_slab = _of_slab AND _by_second >= _file_from AND (_file_to IS NULL OR _by_second < _file_to)")
        found = keyed.join(F.broadcast(slabs), in_slab).join(F.broadcast(files), in_file)
        found.repartitionById(side * side, F.col("_file")).select(*rows.columns).write.parquet(path)


def processed_cluster(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """A copy of the cleaned transactions that is quick to search by customer and by product, with each row's file."""
    path = path or work_path(spark, "clustered")
    rows = clean_records(read_table(spark, tables_dir, "raw_transactions"))
    write_clustered(rows, path, ("customer_id", "product_id"))
    return spark.read.schema(rows.schema).parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
