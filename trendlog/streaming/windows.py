"""Top hashtags per event-time window of a post stream.

Windows are over the posts' creation time ``ts``. A post counts only when it
arrived at most the allowed lateness (2 hours) after it was created; later
posts are excluded and counted apart. A stored feed is read in one
micro-batch and a live one in arrival order, so a watermark of the same 2 hours
drops no post that the lateness rule keeps, and a window is emitted once, in
append mode, when the watermark has passed its end. Ranking happens per micro-batch on the closed windows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlog.operators.ranking import top_k_per_group
from trendlog.streaming.runner import start, write_batch
from trendlog.streaming.trending import hashtag_rows

LATE_METRICS = "late_posts"


def on_time(posts: DataFrame, allowed: str = "2 hours") -> DataFrame:
    """Posts that arrived at most ``allowed`` after creation; late ones are counted in metrics."""
    late = F.col("arrived_at") > F.col("ts") + F.expr(f"INTERVAL {allowed}")
    observed = posts.observe(
        LATE_METRICS, F.count(F.when(late, F.lit(1))).alias("late"), F.count(F.lit(1)).alias("seen")
    )
    return observed.where(~late)


def window_counts(posts: DataFrame, length: str = "1 hour", slide: str | None = None,
                  watermark: str = "2 hours") -> DataFrame:
    """``window_start, window_end, hashtag, count`` per window of ``ts``."""
    tags = hashtag_rows(posts.withWatermark("ts", watermark), keep=["ts"])
    win = F.window("ts", length, slide) if slide else F.window("ts", length)
    grouped = tags.groupBy(win.alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("count"))
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "count"
    )


def rank_windows(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest counts of each window, ties by hashtag, ranked."""
    order = [F.col("count").desc(), F.col("hashtag").asc()]
    return top_k_per_group(counts, ["window_start", "window_end"], order, k)


def start_windowed(posts: DataFrame, output: str, checkpoint: str, length: str = "1 hour",
                   slide: str | None = "30 minutes", allowed: str = "2 hours", k: int = 10,
                   interval: str = "10 seconds", available_now: bool = False):
    """Start the windowed leaderboard: closed windows ranked and stored per batch."""
    counts = window_counts(on_time(posts, allowed), length, slide, allowed)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(rank_windows(batch, k), output, batch_id)

    writer = counts.writeStream.outputMode("append").foreachBatch(publish)
    return start(writer, checkpoint, interval, available_now)
