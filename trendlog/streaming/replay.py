"""Replay a stored feed in arrival order, and keep the leaderboard of every hour.

The feed's files may be in any order. They are laid out once in folders of a few hours of
arrival each. A clock stream then ticks once per folder: its offsets are steps in arrival time, and its
checkpoint tells a restarted replay which step comes next. Each micro-batch reads its folder
only, adds the counts to the stored totals, and ranks the hashtags at the end of each of its hours.

A step writes its totals and leaderboards to folders of its own, so a step that is repeated after a stop gives the
same result. Old totals can be dropped by the owner of the folder once a later step is done.
"""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlog.functions.tokens import hashtags
from trendlog.operators.delivery import bucket_start
from trendlog.operators.ranking import top_k, top_k_per_group
from trendlog.operators.text import by_count
from trendlog.streaming.runner import batch_folder, start, write_batch
from trendlog.streaming.upsert import completed

HOUR_SECONDS = 3600
FEED_SCHEMA = "arrived_at timestamp, text string, hour_start timestamp, step long"
BOARD_SCHEMA = "hour_start timestamp, hashtag string, count long, rank int, batch_id int"


def lay_out_by_arrival(posts: DataFrame, path: str, hours: int) -> None:
    """Store ``posts`` in one folder per ``hours`` hours of ``arrived_at``, with their ``hour_start``.

    Rows are dealt by time of arrival, so a busy hour is written by several tasks.
    """
    step = F.floor(F.unix_seconds("arrived_at") / F.lit(hours * HOUR_SECONDS))
    arrived = posts.where(F.col("arrived_at").isNotNull()).withColumn("hour_start", bucket_start("arrived_at", HOUR_SECONDS))
    arrived.withColumn("step", step).repartitionByRange("arrived_at").write.mode("overwrite").partitionBy("step").parquet(path)


class HourlyLeaderboards:
    """``foreachBatch`` handler of the clock: one step of the replay per tick."""

    def __init__(self, spark: SparkSession, root: str, threshold: int, k: int):
        self.spark, self.root, self.threshold, self.k = spark, root, threshold, k
        self.posts = spark.read.schema(FEED_SCHEMA).parquet(f"{root}/feed")
        self.steps = sorted(r["step"] for r in self.posts.select("step").distinct().collect())
        self.finished = Event()

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        tick = ticks.first()["value"]
        if tick < len(self.steps):
            self._replay(tick)
        if tick >= len(self.steps) - 1:
            self.finished.set()

    def _replay(self, tick: int) -> None:
        posts = self.posts.where(F.col("step") == self.steps[tick])
        tags = posts.select("hour_start", F.explode(hashtags("text")).alias("hashtag"))
        news = tags.groupBy("hashtag", "hour_start").agg(F.count(F.lit(1)).alias("n"))
        changes = news.select("hashtag", F.lit(0).cast("long").alias("before"), F.struct("hour_start", "n").alias("change"))
        if tick:
            old = self.spark.read.parquet(batch_folder(f"{self.root}/totals", tick - 1))
            changes = changes.unionByName(old.select("hashtag", F.col("count").alias("before")), allowMissingColumns=True)
        # A hashtag has one change an hour at most, so its list is short.
        totals = changes.groupBy("hashtag").agg(
            F.sum("before").alias("before"), F.collect_list("change").alias("changes"),
            (F.sum("before") + F.coalesce(F.sum("change.n"), F.lit(0))).alias("count"),
        )
        write_batch(totals, f"{self.root}/totals", tick)
        totals = self.spark.read.schema(totals.schema).parquet(batch_folder(f"{self.root}/totals", tick)).where(F.col("count") > self.threshold)

        # Hashtags without new posts keep their order, so only the first of them can rank.
        idle = top_k(totals.where(F.size("changes") == 0), by_count("hashtag"), self.k).drop("rank")
        seconds = posts.select(F.unix_seconds("hour_start").alias("hour")).distinct().collect()
        hours = [F.timestamp_seconds(F.lit(r["hour"])) for r in seconds]
        at_hours = totals.where(F.size("changes") > 0).unionByName(idle).withColumn("hour_start", F.explode(F.array(*hours)))
        counted = F.filter("changes", lambda c: c["hour_start"] <= F.col("hour_start"))
        then = F.col("before") + F.aggregate(counted, F.lit(0).cast("long"), lambda total, c: total + c["n"])
        boards = at_hours.select("hour_start", "hashtag", then.alias("count")).where(F.col("count") > self.threshold)
        write_batch(top_k_per_group(boards, ["hour_start"], by_count("hashtag"), self.k), f"{self.root}/boards", tick)


def start_replay(posts: DataFrame, root: str, hours: int = 72, threshold: int = 10, k: int = 10) -> tuple[StreamingQuery, Event]:
    """Start or resume replaying ``posts`` (``arrived_at, text``) under ``root``, ``hours`` hours a micro-batch.

    Returns the stream and an event that is set once the last post was replayed. A resumed
    replay goes on with the feed as it was laid out at its first start.
    """
    spark = posts.sparkSession
    if not completed(spark, f"{root}/feed"):
        lay_out_by_arrival(posts, f"{root}/feed", hours)
    handler = HourlyLeaderboards(spark, root, threshold, k)
    if not handler.steps:
        write_batch(spark.createDataFrame([], BOARD_SCHEMA).drop("batch_id"), f"{root}/boards", 0)
        handler.finished.set()
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return start(clock.writeStream.foreachBatch(handler), f"{root}/checkpoint", "0 seconds"), handler.finished


def run_replay(replay: tuple[StreamingQuery, Event]) -> None:
    """Wait until the whole feed is replayed, then stop the clock."""
    query, finished = replay
    while not finished.wait(0.1):
        query.awaitTermination(0.1)
    query.stop()


def hourly_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    """``hour_start, hashtag, count, rank`` of the hours replayed so far."""
    return spark.read.schema(BOARD_SCHEMA).parquet(f"{root}/boards").drop("batch_id")
