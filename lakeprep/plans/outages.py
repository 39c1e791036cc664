"""Outages of sources, and the transactions that arose or came in meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.time import event_time, event_time_sql
from lakeprep.operators.ingest import with_outcomes
from lakeprep.sources.tables import read_table


def find_outages(fetches: DataFrame) -> DataFrame:
    """``source, first_fetch_id, failed_fetches, started_at, ended_at``: failed fetches in a row, per source.

    ``ended_at`` is the time of the next fetch that succeeded, null while none has.
    """
    order = Window.partitionBy("source_name").orderBy("run_time", "fetch_id")
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    failed = F.col("status") == "error"
    return (
        with_outcomes(fetches)
        .where("source_name IS NOT NULL")
        # All failures between two successes see the same number of successes before them.
        .withColumn("successes", F.count_if(~failed).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("back_at", F.first(F.when(~failed, F.col("run_time")), ignorenulls=True).over(ahead))
        .where(failed)
        .groupBy(F.col("source_name").alias("source"), "successes")
        .agg(
            F.min_by("fetch_id", F.struct("run_time", "fetch_id")).alias("first_fetch_id"),
            F.count("*").alias("failed_fetches"),
            F.min("run_time").alias("started_at"),
            F.first("back_at").alias("ended_at"),
        )
        .drop("successes")
    )


def in_outages(times: DataFrame, outages: DataFrame) -> DataFrame:
    """``times`` (with ``source`` and ``time``) joined with the outage that covers the time, if there is one.

    An outage that has ended is met in the days that it covers. One that hasn't is the last of
    its source, so the source alone leads to it.
    """
    day = F.to_date("time")
    ended = outages.where("ended_at IS NOT NULL").withColumn(
        "day", F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at")))
    )
    covered = (F.col("time") >= F.col("started_at")) & (F.col("time") < F.coalesce("ended_at", F.col("time") + F.expr("INTERVAL 1 DAY")))
    columns = [*times.columns, *[c for c in outages.columns if c != "source"]]
    past = times.withColumn("day", day).join(ended, ["source", "day"]).where(covered)
    lasting = times.join(outages.where("ended_at IS NULL"), "source").where(covered)
    return past.select(columns).union(lasting.select(columns))


def source_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage with the transactions that arose in it, were caught up on later, or came in during it."""
    outages = find_outages(read_table(spark, tables_dir, "fetch_log"))
    raw = read_table(spark, tables_dir, "raw_transactions").dropDuplicates(["seq"])
    ingested = event_time("ingestion_time")
    times = F.array(
        F.struct(F.lit(True).alias("arose"), event_time("timestamp").alias("time"), ingested.alias("ingested")),
        F.struct(F.lit(False).alias("arose"), ingested.alias("time"), ingested.alias("ingested")),
    )
    met = in_outages(raw.select("source", F.inline(times)).where("time IS NOT NULL"), outages)
    counts = met.groupBy("first_fetch_id").agg(
        F.count_if("arose").alias("arose"),
        F.count_if(F.col("arose") & (F.col("ingested") >= F.col("ended_at"))).alias("caught_up"),
        F.count_if(~F.col("arose")).alias("ingested"),
    )
    return outages.join(counts, "first_fetch_id", "left").select(
        "source", "first_fetch_id", "failed_fetches", "started_at", "ended_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("arose", "caught_up", "ingested")],
    )


SOURCE_OUTAGES_SQL = f"""
WITH fetches AS (
  SELECT *, coalesce(http_status BETWEEN 200 AND 299 AND error IS NULL AND json_valid(body), false) AS ok
  FROM fetch_log WHERE source_name IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (ok) OVER w AS successes,
         min(CASE WHEN ok THEN run_time END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS back_at
  FROM fetches WINDOW w AS (PARTITION BY source_name ORDER BY run_time, fetch_id)
), outages AS (
  SELECT source_name AS source, arg_min(fetch_id, (run_time, fetch_id)) AS first_fetch_id, count(*) AS failed_fetches,
         min(run_time) AS started_at, min(back_at) AS ended_at
  FROM numbered WHERE NOT ok GROUP BY source_name, successes
), once AS (
  SELECT DISTINCT seq, source, {event_time_sql('"timestamp"')} AS happened, {event_time_sql("ingestion_time")} AS ingested
  FROM raw_transactions
)
SELECT o.*, count(*) FILTER (happened >= started_at AND (ended_at IS NULL OR happened < ended_at)) AS arose,
       count(*) FILTER (happened >= started_at AND happened < ended_at AND ingested >= ended_at) AS caught_up,
       count(*) FILTER (ingested >= started_at AND (ended_at IS NULL OR ingested < ended_at)) AS ingested
FROM outages o LEFT JOIN once t ON t.source = o.source
GROUP BY ALL
"""
