"""Visits of a live click stream: a user's clicks with no pause of more than 30 minutes between them.

Clicks may come in any order and however late, so no watermark closes a visit: a late click can extend
one or join two. Each micro-batch stores its clicks and then works out anew the visits of the users it
brought, from all of their clicks; other users' visits are carried over. Clicks and visits are
written to folders named by batch, so a micro-batch that runs again gives the same table.

Time is cut into spans as long as the pause. Clicks of one user within a span always belong together, so
visits are found among spans, of which a user has at most 48 a day however many clicks there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlog.streaming.runner import batch_folder, write_batch
from trendlog.streaming.trending import stored_batches

PAUSE_MICROS = 30 * 60 * 1_000_000
CLICK_SCHEMA = "user_id long, span long, event_id long, first long, last long, purchased boolean, batch_id long"
VISIT_COLUMNS = ["user_id", "started_at", "ended_at", "n_events", "purchased"]


def clicks_of(events: DataFrame) -> DataFrame:
    """The clicks of known users and times, copies within a span merged; times in microseconds."""
    at = F.unix_micros("ts")
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    spans = known.select("user_id", F.floor(at / F.lit(PAUSE_MICROS)).alias("span"), "event_id", at.alias("at"), "event_type")
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return spans.groupBy("user_id", "span", "event_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.bool_or(bought).alias("purchased")
    )


def visits_of(clicks: DataFrame) -> DataFrame:
    """One row per visit: user, start, end, distinct events and whether anything was bought."""
    spans = clicks.groupBy("user_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("span")
    pause = F.col("first") - F.lag("last").over(by_time)
    opening = F.when(pause.isNull() | (pause > PAUSE_MICROS), F.col("first"))
    opened = spans.withColumn("opening", opening).select("user_id", "span", F.last("opening", ignorenulls=True).over(by_time).alias("start"))
    once = clicks.join(opened, ["user_id", "span"]).groupBy("user_id", "start", "event_id").agg(
        F.max("last").alias("last"), F.bool_or("purchased").alias("purchased")
    )
    return once.groupBy("user_id", "start").agg(
        F.max("last").alias("last"), F.count(F.lit(1)).alias("n_events"), F.bool_or("purchased").alias("purchased")
    ).select("user_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "n_events", "purchased")


class VisitTable:
    """``foreachBatch`` handler that keeps a stored table of all visits right after each micro-batch."""

    def __init__(self, root: str):
        self.clicks, self.visits = f"{root}/clicks", f"{root}/visits"

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        write_batch(clicks_of(events), self.clicks, batch_id)
        stored = spark.read.schema(CLICK_SCHEMA).parquet(self.clicks)
        users = stored.where(F.col("batch_id") == batch_id).select("user_id").distinct()
        known = stored.where(F.col("batch_id") <= batch_id).drop("batch_id")
        visits = visits_of(known.join(users, "user_id", "left_semi"))
        earlier = [b for b in stored_batches(spark, self.visits) if b < batch_id]
        if earlier:
            old = spark.read.parquet(batch_folder(self.visits, earlier[-1]))
            visits = visits.unionByName(old.join(users, "user_id", "left_anti"))
        write_batch(visits, self.visits, batch_id)


def current_visits(spark: SparkSession, root: str) -> DataFrame:
    """All visits as of the last micro-batch."""
    batches = stored_batches(spark, f"{root}/visits")
    if not batches:
        raise FileNotFoundError(f"no visits stored under {root}")
    return spark.read.parquet(batch_folder(f"{root}/visits", batches[-1])).select(*VISIT_COLUMNS)
