"""How hashtags relate to each other and when they surge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlog.functions.tokens import hashtags
from trendlog.operators.delivery import bucket_start
from trendlog.operators.ranking import top_k_per_group

HOUR_SECONDS = 3600


def related_hashtags(posts: DataFrame, min_posts: int = 10, k: int = 10) -> DataFrame:
    """For each hashtag in more than ``min_posts`` posts, the ``k`` others most often posted with it.

    A post holds each of its hashtags once, over all rows with its ``post_id``.
    Pairs are made within one post only and counted in every task before the
    shuffle, by both hashtags, so a hashtag in a third of all posts spreads over many
    tasks. Each hashtag is also paired with itself: that pair counts its posts, and
    comes first in its own ranking, so no join is needed to tell which are in wide use.
    """
    own_tags = posts.select("post_id", F.explode(hashtags(F.col("text"))).alias("tag"))
    tags = own_tags.groupBy("post_id").agg(F.collect_set("tag").alias("tags"))
    pairs = tags.select("tags", F.explode("tags").alias("hashtag")).select("hashtag", F.explode("tags").alias("related"))
    counted = pairs.groupBy("hashtag", "related").agg(F.count(F.lit(1)).alias("n_shared"))
    itself = F.col("hashtag") == F.col("related")
    order = [F.desc("n_shared"), itself.desc(), F.asc("related")]
    best = top_k_per_group(counted, ["hashtag"], order, k + 1)
    known = best.withColumn("n_posts", F.max("n_shared").over(Window.partitionBy("hashtag")))
    return known.where((F.col("rank") > 1) & (F.col("n_posts") > min_posts)).select(
        "hashtag", "related", "n_shared", "n_posts", (F.col("rank") - 1).alias("rank")
    )


def hashtag_bursts(posts: DataFrame, factor: int = 10, min_count: int = 10) -> DataFrame:
    """Hours in which a hashtag is used more than ``factor`` times as often as usual.

    The usual rate is its total over the number of hours from the first post
    to the last. An hour also needs more than ``min_count`` uses. Counts per
    hashtag and hour are made first, so the window over a hashtag holds one row an hour.
    """
    hour = F.floor(F.unix_seconds("ts") / F.lit(HOUR_SECONDS))
    first, last = posts.agg(F.min(hour), F.max(hour)).first()
    hours = F.lit(1 if first is None else last - first + 1)
    used = posts.select(bucket_start("ts", HOUR_SECONDS).alias("hour_start"), F.explode(hashtags(F.col("text"))).alias("hashtag"))
    counted = used.groupBy("hour_start", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("hashtag"))
    rated = counted.where(F.col("hour_start").isNotNull()).withColumn("_total", total)
    return rated.where((F.col("count") > min_count) & (F.col("count") * hours > factor * F.col("_total"))).select(
        "hour_start", "hashtag", "count", (F.col("_total") / hours).alias("usual_rate")
    )
