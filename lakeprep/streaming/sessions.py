"""User sessions over a stream of events, late events included.

A session ends where a user does nothing for longer than the gap. Time is cut into cells
as long as the gap, so all events of a user in one cell belong to one session. Sessions are
therefore found among cells, of which a user has few, however many events they hold.

Each micro-batch stores its events and the sessions of all users in it, found anew from all
their events so far. ``read_sessions`` takes each user's sessions from the last batch that has
any. A late event can so join two sessions, and a batch that runs again after a crash
overwrites what it had stored. Every batch reads the stored events of its users once: prefer
a few large batches to many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_SCHEMA = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"
EVENTS = "user_id long, event_id long, ts timestamp, purchase boolean"
SESSIONS = "user_id long, session_start timestamp, session_end timestamp, events long, purchases long"
GAP_MINUTES = 30


def session_events(events: DataFrame) -> DataFrame:
    """Distinct ``user_id, event_id, ts, purchase``; events without a user or time are left out."""
    purchase = F.col("event_type").eqNullSafe("purchase").alias("purchase")
    time = F.col("ts").cast("timestamp").alias("ts")
    return events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "event_id", time, purchase).distinct()


def find_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``user_id, session_start, session_end, events, purchases`` from the rows of ``session_events``.

    An event exactly the gap after the one before it still belongs to its session.
    """
    gap = gap_minutes * 60_000_000
    events = events.withColumn("cell", F.floor(F.unix_micros("ts") / gap))
    cells = events.groupBy("user_id", "cell").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    before = Window.partitionBy("user_id").orderBy("cell")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(before))
    start = F.when(F.coalesce(apart > gap, F.lit(True)), F.col("first"))
    spans = cells.withColumn("start", start).select(
        "user_id", "cell", F.last("start", ignorenulls=True).over(before).alias("session_start")
    )
    once = (
        events.join(spans, ["user_id", "cell"])
        .groupBy("user_id", "session_start", "event_id")
        .agg(F.max("ts").alias("ts"), F.max("purchase").alias("purchase"))
    )
    return once.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count("event_id").alias("events"),
        F.count_if(F.col("purchase") & F.col("event_id").isNotNull()).alias("purchases"),
    ).select("user_id", "session_start", "session_end", "events", "purchases")


def apply_batch(batch: DataFrame, target: str, batch_id: int, gap_minutes: int = GAP_MINUTES) -> None:
    """Store a batch of events and the sessions of its users."""
    spark = batch.sparkSession
    session_events(batch).write.mode("overwrite").parquet(f"{target}/events/batch={batch_id}")
    stored = spark.read.schema(f"{EVENTS}, batch long").parquet(f"{target}/events").where(F.col("batch") <= batch_id)
    users = stored.where(F.col("batch") == batch_id).select("user_id").distinct()
    known = stored.drop("batch").join(users, "user_id", "left_semi").distinct()
    find_sessions(known, gap_minutes).write.mode("overwrite").parquet(f"{target}/sessions/batch={batch_id}")


def start_user_sessions(
    events: DataFrame, target: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the sessions of the event stream ``events`` at ``target``."""
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: apply_batch(batch, target, batch_id, gap_minutes)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The sessions of all events so far."""
    stored = spark.read.schema(f"{SESSIONS}, batch long").parquet(f"{target}/sessions")
    latest = stored.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return stored.join(latest, ["user_id", "batch"], "left_semi").drop("batch")


USER_SESSIONS_SQL = """
WITH once AS (
  SELECT DISTINCT user_id, event_id, ts, coalesce(event_type = 'purchase', false) AS purchase
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM once WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (purchase) AS purchases
FROM numbered GROUP BY user_id, session
"""
