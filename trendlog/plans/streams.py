"""Streaming jobs over the post feed and the log tables.

Each job reads its table as a file stream with the declared schema, runs the
streaming query to the end of the available input (``availableNow``) with a
checkpoint under the session's work root, and returns what the query's sink
stored. The same functions run continuously with a processing-time trigger
through the command-line entry points in ``trendlog.cli``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlog.operators import export
from trendlog.operators.heavy_hitters import frequent_items
from trendlog.operators.text import by_count, extract_hashtags
from trendlog.operators.ranking import top_k
from trendlog.session import new_work_dir
from trendlog.sinks import http
from trendlog.sinks.log_files import archive_listing
from trendlog.sources.tables import read_table, require_columns, stream_table, table_path
from trendlog.streaming import logs, replay, trending, upsert, visits, windows
from trendlog.streaming.runner import DROPPED, ProgressTotals, batch_folder, run_to_end, start
from trendlog.plans import text

ROUTES = [("archive", "Information"), ("server", "Warning"), ("alerts", "Error")]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    require_columns(spark, table_path(data_dir, "feed_posts"), trending.POST_COLUMNS)
    return trending.post_columns(stream_table(spark, data_dir, "feed_posts"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "log_events")


def read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post of the feed as read by the stream, stored by the file sink."""
    root = new_work_dir(spark, "post-stream")
    writer = _feed(spark, data_dir).writeStream.format("parquet").option("path", f"{root}/posts")
    run_to_end(start(writer, f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/posts").select(*trending.POST_COLUMNS)


def _run_hashtag_leaderboard(spark: SparkSession, data_dir: str, root: str, transport, restarts: int = 0):
    publisher = trending.LeaderboardPublisher(f"{root}/snapshots", transport)
    for _ in range(restarts + 1):
        rows = trending.hashtag_rows(_feed(spark, data_dir))
        run_to_end(trending.start_leaderboard(rows, "hashtag", f"{root}/checkpoint", publisher, available_now=True))
    return trending.latest_snapshot(spark, f"{root}/snapshots")


def trending_hashtags(spark: SparkSession, data_dir: str, transport=http.accept_all) -> DataFrame:
    """The flagship stream: running hashtag totals, top 10 above 10 after every batch."""
    root = new_work_dir(spark, "trending")
    return _run_hashtag_leaderboard(spark, data_dir, root, transport).select("hashtag", "count", "rank")


def push_leaderboard(spark: SparkSession, data_dir: str, transport=http.accept_all) -> DataFrame:
    """The dashboard payload of the final leaderboard, posted after each batch."""
    root = new_work_dir(spark, "dashboard")
    top = _run_hashtag_leaderboard(spark, data_dir, root, transport)
    return trending.payload_frame(top)


class _ChangedTotals:
    """``foreachBatch`` handler storing the totals that changed in each batch.

    The stream runs in update mode, so a batch writes only its changed keys;
    a retried batch rewrites its own folder.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(batch_folder(self.root, batch_id))


def current_totals(spark: SparkSession, root: str, key: str = "hashtag") -> DataFrame:
    """Totals as of the last stored batch: per key, its largest stored total.

    Totals never decrease, so the largest value a key was ever stored with
    is its latest one.
    """
    return spark.read.parquet(root).groupBy(key).agg(F.max("count").alias("count"))


def running_totals(spark: SparkSession, data_dir: str, root: str, runs: int) -> DataFrame:
    """Totals of every hashtag after ``runs`` runs of the stream that keeps its state under ``root``."""
    for _ in range(runs):
        totals = trending.hashtag_totals(_feed(spark, data_dir))
        writer = totals.writeStream.outputMode("update").foreachBatch(_ChangedTotals(f"{root}/totals"))
        run_to_end(start(writer, f"{root}/checkpoint", available_now=True))
    return current_totals(spark, f"{root}/totals")


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of every hashtag since the start of the stream."""
    return running_totals(spark, data_dir, new_work_dir(spark, "running-counts"), 1)


def run_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals, stopped and restarted from the same checkpoint."""
    return running_totals(spark, data_dir, new_work_dir(spark, "checkpointed"), 3)


def hashtag_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each micro-batch's hashtag counts merged into a stored totals table."""
    root = new_work_dir(spark, "totals-upsert")
    writer = _feed(spark, data_dir).writeStream.foreachBatch(upsert.TotalsUpsert(f"{root}/totals"))
    run_to_end(start(writer, f"{root}/checkpoint", available_now=True))
    return upsert.current_totals(spark, f"{root}/totals").select(
        "hashtag", "count", "first_arrived_at", "last_arrived_at"
    )


def approx_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hashtags from a bounded-memory summary, estimates within 0.1% of all tags."""
    posts = read_table(spark, data_dir, "feed_posts").select("text")
    tags = extract_hashtags(posts).select("hashtag")
    estimates = frequent_items(tags, "hashtag").select(
        F.col("item").alias("hashtag"), F.col("estimate").alias("count")
    )
    return top_k(estimates.where(F.col("count") > F.lit(10)), by_count("hashtag"), 10)


def bounded_live_leaderboard(spark: SparkSession, data_dir: str, transport=http.accept_all) -> DataFrame:
    """The live top 10 hashtags with state of a fixed size; counts are at most 0.1% of all tags too high."""
    root = new_work_dir(spark, "bounded-leaderboard")
    publisher = trending.LeaderboardPublisher(f"{root}/snapshots", transport, changes_only=False)
    rows = trending.hashtag_rows(_feed(spark, data_dir))
    run_to_end(trending.start_bounded_leaderboard(rows, "hashtag", f"{root}/checkpoint", publisher, available_now=True))
    return trending.latest_snapshot(spark, f"{root}/snapshots").select("hashtag", "count", "rank")


def replay_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 10 hashtags as they stood at the end of every hour, from the feed replayed in arrival order."""
    root = new_work_dir(spark, "replay")
    posts = read_table(spark, data_dir, "feed_posts").select("arrived_at", "text")
    replay.run_replay(replay.start_replay(posts, root))
    return replay.hourly_leaderboards(spark, root)


def live_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user of a click stream: how long people stay and whether they buy."""
    root = new_work_dir(spark, "visits")
    clicks = stream_table(spark, data_dir, "events")
    run_to_end(start(clicks.writeStream.foreachBatch(visits.VisitTable(root)), f"{root}/checkpoint", available_now=True))
    return visits.current_visits(spark, root)


def _final_watermark(query) -> datetime.datetime:
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return datetime.datetime.fromisoformat(mark.replace("Z", "+00:00"))


def _windowed(spark: SparkSession, data_dir: str, slide: str | None) -> DataFrame:
    root = new_work_dir(spark, "windows")
    with ProgressTotals(spark) as progress:
        query = run_to_end(windows.start_windowed(_feed(spark, data_dir), f"{root}/closed", f"{root}/checkpoint",
                                                  "1 hour", slide, "2 hours", 10, available_now=True))
        totals = progress.of(query)
    if totals[DROPPED]:
        raise RuntimeError(f"{totals[DROPPED]} hashtag rows came behind the watermark: the feed's files are not in arrival order")
    late, seen = (totals[f"{windows.LATE_METRICS}.{name}"] for name in ("late", "seen"))
    print(f"windowed trending: {late} late posts excluded of {seen}")
    # At the end of a finite input, the windows ending after the final
    # watermark are still open. They are closed here from the posts that can
    # fall in them (created at most one window length before the watermark),
    # with the same operators; every earlier window was emitted by the stream.
    mark = _final_watermark(query)
    recent = read_table(spark, data_dir, "feed_posts").where(
        F.col("ts") >= F.lit(mark - datetime.timedelta(hours=1))
    )
    counts = windows.window_counts(windows.on_time(recent), "1 hour", slide, "2 hours")
    tail = windows.rank_windows(counts.where(F.col("window_end") > F.lit(mark)))
    if _exists(spark, f"{root}/closed"):
        return spark.read.parquet(f"{root}/closed").drop("batch_id").unionByName(tail)
    return tail


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def windowed_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hashtags per sliding one-hour window (every 30 minutes) of creation time."""
    return _windowed(spark, data_dir, "30 minutes").select(
        "window_start", "window_end", "hashtag", "count", "rank"
    )


def tumbling_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hashtags per whole UTC hour of creation time."""
    return _windowed(spark, data_dir, None).select("window_start", "hashtag", "count", "rank")


def trending_log_templates(spark: SparkSession, data_dir: str, transport=http.accept_all) -> DataFrame:
    """Running top 10 message templates by event count, above 10."""
    root = new_work_dir(spark, "trending-templates")
    publisher = trending.LeaderboardPublisher(f"{root}/snapshots", transport, key="message_template",
                                              key_field="MessageTemplate", show=False)
    rows = _events(spark, data_dir).select("message_template")
    run_to_end(trending.start_leaderboard(rows, "message_template", f"{root}/checkpoint", publisher,
                                          available_now=True))
    return trending.latest_snapshot(spark, f"{root}/snapshots").select("message_template", "count", "rank")


def stream_bind_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw calls bound into events as they arrive."""
    root = new_work_dir(spark, "stream-bind")
    calls = stream_table(spark, data_dir, "log_calls")
    run_to_end(logs.start_binding(calls, f"{root}/events", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/events")


def stream_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed events appended once to their UTC day folders."""
    root = new_work_dir(spark, "stream-archive")
    lines = logs.with_archive_date(export.to_json_events(_events(spark, data_dir), out="line"))
    run_to_end(logs.start_archive(lines, f"{root}/archive", f"{root}/checkpoint", available_now=True))
    return archive_listing(spark, f"{root}/archive").select("log_date", "n_lines")


def stream_log_delivery(spark: SparkSession, data_dir: str, transport=http.accept_all) -> DataFrame:
    """Streamed events posted in bounded batches; the ids that were delivered."""
    root = new_work_dir(spark, "stream-delivery")
    handler = logs.LogServerBatches(root, http.DEFAULT_LOG_SERVER_URL, transport)
    run_to_end(start(_events(spark, data_dir).writeStream.foreachBatch(handler), f"{root}/checkpoint",
                     available_now=True))
    return spark.read.parquet(f"{root}/delivered").select("event_id").distinct()


def stream_route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed events sent once to each route they qualify for."""
    root = new_work_dir(spark, "stream-routes")
    handler = logs.RouteBatches(f"{root}/routes", ROUTES, lambda df: df.select("event_id"))
    run_to_end(start(_events(spark, data_dir).writeStream.foreachBatch(handler), f"{root}/checkpoint",
                     available_now=True))
    return spark.read.parquet(f"{root}/routes").select("route", "event_id")



# Every post of the feed, unchanged; what the post stream stores.
POSTS_SQL = "SELECT post_id, ts, arrived_at, lang, text FROM feed_posts"
# The total of every hashtag over the whole feed; what the running totals reach.
HASHTAG_TOTALS_SQL = (
    f"SELECT hashtag, CAST(count(*) AS BIGINT) AS count FROM ({text.HASHTAG_OCCURRENCES_SQL}) GROUP BY hashtag"
)
# The stored totals table after every micro-batch is merged.
HASHTAG_TOTALS_TABLE_SQL = (
    "SELECT hashtag, CAST(count(*) AS BIGINT) AS count, min(arrived_at) AS first_arrived_at, "
    f"max(arrived_at) AS last_arrived_at FROM ({text.HASHTAG_OCCURRENCES_SQL}) GROUP BY hashtag"
)
_ON_TIME_TAGS_SQL = r"""SELECT ts, token AS hashtag FROM (
  SELECT ts, unnest(CASE WHEN text = '' THEN [''::VARCHAR]
    WHEN regexp_replace(text, '[ \t\n\x0B\f\r]+\z', '') = '' THEN []::VARCHAR[]
    ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+\z', ''), '[ \t\n\x0B\f\r]+') END) AS token
  FROM feed_posts WHERE arrived_at <= ts + INTERVAL 2 HOUR)
WHERE starts_with(token, '#')"""
# The leaderboard at the end of every hour in which posts arrived.
REPLAYED_LEADERBOARDS_SQL = f"""WITH h AS (SELECT DISTINCT date_trunc('hour', arrived_at) AS hour_start FROM feed_posts),
c AS (SELECT date_trunc('hour', arrived_at) AS hour, hashtag, count(*) AS n FROM ({text.HASHTAG_OCCURRENCES_SQL}) GROUP BY ALL),
t AS (SELECT hour_start, hashtag, CAST(sum(n) AS BIGINT) AS count FROM h JOIN c ON hour <= hour_start GROUP BY ALL HAVING sum(n) > 10)
SELECT hour_start, hashtag, count, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, hashtag) AS INTEGER) AS rank
FROM t QUALIFY rank <= 10"""
# Clicks of a user with no pause of more than 30 minutes between them.
VISITS_SQL = """WITH e AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS pause
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT *, count_if(coalesce(pause, false)) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM e)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS n_events,
  coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM v GROUP BY user_id, visit"""
HOURLY_TOP_HASHTAGS_SQL = f"""SELECT window_start, hashtag, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT window_start, hashtag, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rank
  FROM (SELECT date_trunc('hour', ts) AS window_start, hashtag, CAST(count(*) AS BIGINT) AS count
        FROM ({_ON_TIME_TAGS_SQL}) GROUP BY 1, 2))
WHERE rank <= 10"""
SLIDING_HOUR_TOP_HASHTAGS_SQL = f"""WITH t AS ({_ON_TIME_TAGS_SQL}),
w AS (
  SELECT time_bucket(INTERVAL 30 MINUTE, ts) AS window_start, hashtag FROM t
  UNION ALL
  SELECT time_bucket(INTERVAL 30 MINUTE, ts) - INTERVAL 30 MINUTE, hashtag FROM t),
c AS (SELECT window_start, hashtag, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, hashtag, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rank FROM c)
WHERE rank <= 10"""
TEMPLATE_LEADERBOARD_SQL = """SELECT message_template, count, CAST(row_number() OVER (ORDER BY count DESC, message_template) AS INTEGER) AS rank
FROM (SELECT message_template, CAST(count(*) AS BIGINT) AS count FROM log_events GROUP BY 1 HAVING count(*) > 10)
ORDER BY count DESC, message_template LIMIT 10"""


def stream_live_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events kept by the level in force, as a stream re-reading the change table per batch."""
    root = new_work_dir(spark, "stream-live-level")
    handler = logs.LiveLevelFilter(table_path(data_dir, "level_changes"), f"{root}/kept")
    run_to_end(start(_events(spark, data_dir).writeStream.foreachBatch(handler), f"{root}/checkpoint",
                     available_now=True))
    return spark.read.parquet(f"{root}/kept").select("event_id", "ts", "level", "min_level")


def dedupe_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with re-deliveries dropped across micro-batches, stored by the file sink."""
    root = new_work_dir(spark, "stream-dedupe")
    unique = logs.dedupe_stream(_events(spark, data_dir))
    writer = unique.writeStream.format("parquet").option("path", f"{root}/events")
    run_to_end(start(writer, f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/events")
