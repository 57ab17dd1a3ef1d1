"""Trending hashtags on a live post feed, and the same pattern for other keys.

The flagship keeps a running total per hashtag since the start of the
stream (state is never evicted, so a quiet hashtag keeps its total) and, after
every micro-batch with new input, publishes the 10 largest totals above 10:
printed to the console, posted to a dashboard as a JSON array of
``{"Hashtag", "Count"}`` objects, and stored as that batch's snapshot.

Totals are a streaming aggregation in update mode: a micro-batch hands over
only the keys whose totals changed. Because totals never decrease, the new
top 10 is always among the previous top 10 and the changed keys (a key that
did not change keeps its total, and the keys that ranked above it still do),
so each batch ranks at most ``10 + changed`` rows instead of all state. The
previous leaderboard is the stored snapshot of the latest earlier batch, so
a restarted or retried batch finds the same one. Only the 10 rows reach the
driver, for printing and posting.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlog.functions.tokens import hashtags
from trendlog.operators.heavy_hitters import frequent_items
from trendlog.operators.text import leaderboard
from trendlog.sinks import http
from trendlog.sources.tables import FEED_POSTS, required
from trendlog.streaming.runner import batch_folder, start

POST_COLUMNS = ["post_id", "ts", "arrived_at", "lang", "text"]
DASHBOARD_URL = "http://localhost:8080/update"


def post_columns(posts: DataFrame) -> DataFrame:
    """The columns the jobs use; a row without an id, time or text fails the query."""
    return posts.select(*(F.col(c) if c == "lang" else required(c) for c in POST_COLUMNS))


def read_post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """The post feed as an unbounded stream with the declared feed schema.

    Nothing is filtered or deduplicated: repeated deliveries and late posts
    are all part of the stream. Files that do not fit the schema fail the
    query.
    """
    reader = spark.readStream.schema(FEED_POSTS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return post_columns(reader.load(path))


def hashtag_rows(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hashtag occurrence of a stream (or a table) of posts."""
    return posts.select(*(keep or []), F.explode(hashtags(F.col("text"))).alias("hashtag"))


def hashtag_totals(posts: DataFrame) -> DataFrame:
    """Running ``hashtag, count`` totals over a stream (or a table) of posts."""
    return key_totals(hashtag_rows(posts), "hashtag")


def key_totals(rows: DataFrame, key: str) -> DataFrame:
    """Running ``key, count`` totals: one row per distinct value of ``key``."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def payload_json(rows, key_field: str = "Hashtag", key: str = "hashtag") -> str:
    """The dashboard body: a JSON array of ``{key_field, Count}`` in rank order."""
    items = [{key_field: r[key], "Count": int(r["count"])} for r in rows]
    return json.dumps(items, ensure_ascii=False, separators=(",", ":"))


def payload_frame(top: DataFrame, key: str = "hashtag", key_field: str = "Hashtag") -> DataFrame:
    """The dashboard body of a ranked leaderboard as a one-row DataFrame."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(key).alias("k"), F.col("count"))))
    items = F.transform(ordered, lambda r: F.struct(r["k"].alias(key_field), r["count"].alias("Count")))
    return top.agg(F.to_json(items).alias("payload"), F.size(ordered).cast("int").alias("n_items"))


class LeaderboardPublisher:
    """``foreachBatch`` handler: rank the totals, print, post and store the snapshot.

    With ``changes_only``, a batch brings the totals that changed, and the last
    leaderboard is ranked with them. Otherwise it brings every total that could rank.
    """

    def __init__(self, snapshots: str, transport=http.accept_all, url: str = DASHBOARD_URL,
                 key: str = "hashtag", key_field: str = "Hashtag", threshold: int = 10, k: int = 10,
                 show: bool = True, changes_only: bool = True):
        self.snapshots = snapshots
        self.transport = transport
        self.url = url
        self.key = key
        self.key_field = key_field
        self.threshold = threshold
        self.k = k
        self.show = show
        self.changes_only = changes_only

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        earlier = [b for b in stored_batches(spark, self.snapshots) if b < batch_id]
        if not earlier:
            return None
        return spark.read.parquet(batch_folder(self.snapshots, earlier[-1])).select(self.key, "count")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        candidates = changed.select(self.key, "count")
        previous = self._previous(spark, batch_id) if self.changes_only else None
        if previous is not None:
            candidates = candidates.unionByName(previous).groupBy(self.key).agg(F.max("count").alias("count"))
        top = leaderboard(candidates, self.key, self.threshold, self.k)
        rows = top.collect()
        if self.show:
            print(f"-------- batch {batch_id}: top {self.k} {self.key} above {self.threshold} --------")
            for r in rows:
                print(f"{r['rank']:>3}  {r['count']:>10}  {r[self.key]}")
        body = payload_json(rows, self.key_field, self.key)
        http.post_body(self.transport, self.url, body,
                       {"Content-Type": "application/json; charset=utf-8", http.BATCH_KEY_HEADER: str(batch_id)})
        schema = T.StructType([
            T.StructField(self.key, T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("rank", T.IntegerType()),
        ])
        snap = spark.createDataFrame([(r[self.key], r["count"], r["rank"]) for r in rows], schema)
        snap.write.mode("overwrite").parquet(batch_folder(self.snapshots, batch_id))


def start_leaderboard(rows: DataFrame, key: str, checkpoint: str, publisher: LeaderboardPublisher,
                      interval: str = "10 seconds", available_now: bool = False):
    """Start the running-totals stream of ``key`` feeding ``publisher`` after each batch."""
    totals = key_totals(rows, key)
    writer = totals.writeStream.outputMode("update").foreachBatch(publisher)
    return start(writer, checkpoint, interval, available_now)


def start_bounded_leaderboard(rows: DataFrame, key: str, checkpoint: str, publisher: LeaderboardPublisher,
                              interval: str = "10 seconds", available_now: bool = False):
    """As ``start_leaderboard``, with state of a fixed size and counts that may be too high.

    The stream's only state is one summary of frequent items, which Spark keeps in the
    checkpoint like any running aggregate. A count is never too low and exceeds the true total by at
    most 0.035% of all rows read. ``publisher`` must take whole lists (``changes_only=False``).
    """
    totals = frequent_items(rows, key).select(F.col("item").alias(key), F.col("estimate").alias("count"))
    return start(totals.writeStream.outputMode("complete").foreachBatch(publisher), checkpoint, interval, available_now)


def stored_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete snapshot folders under ``root``, ascending."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """The rows of the newest stored snapshot."""
    batches = stored_batches(spark, snapshots)
    if not batches:
        raise FileNotFoundError(f"no snapshot stored under {snapshots}")
    return spark.read.parquet(batch_folder(snapshots, batches[-1]))

