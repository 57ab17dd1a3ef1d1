"""Jobs over the stored post feeds: related hashtags, sudden topics and influential people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlog.operators import hashtags as ops
from trendlog.operators import influence
from trendlog.sources.tables import read_table


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hashtags most often posted together with each hashtag in more than ten posts."""
    return ops.related_hashtags(read_table(spark, data_dir, "feed_posts").select("post_id", "text"))


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a hashtag is used more than ten times as often as usual."""
    return ops.hashtag_bursts(read_table(spark, data_dir, "surge_posts").select("ts", "text"))

def influential_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone in the feed with their influence: those count most whom influential people mention."""
    return influence.influential_authors(read_table(spark, data_dir, "feed_posts").select("author", "text"))


_TAGS = r"list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda t: starts_with(t, '#'))"
RELATED_HASHTAGS_SQL = f"""WITH t AS (SELECT DISTINCT post_id, unnest({_TAGS}) AS tag FROM feed_posts),
n AS (SELECT tag, count(*) AS n_posts FROM t GROUP BY tag HAVING count(*) > 10),
p AS (SELECT a.tag AS hashtag, b.tag AS related, count(*) AS n_shared
  FROM t a JOIN n ON a.tag = n.tag JOIN t b ON a.post_id = b.post_id AND a.tag <> b.tag GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY n_shared DESC, related) AS rank FROM p)
SELECT hashtag, related, n_shared, n_posts, CAST(rank AS INTEGER) AS rank FROM r JOIN n ON hashtag = tag WHERE rank <= 10"""
HASHTAG_BURSTS_SQL = f"""WITH h AS (SELECT date_diff('hour', date_trunc('hour', min(ts)), date_trunc('hour', max(ts))) + 1 AS hours FROM surge_posts),
t AS (SELECT date_trunc('hour', ts) AS hour_start, unnest({_TAGS}) AS hashtag FROM surge_posts),
c AS (SELECT hour_start, hashtag, count(*) AS n FROM t GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY hashtag) AS total FROM c)
SELECT hour_start, hashtag, n AS count, total / hours AS usual_rate FROM s, h WHERE n > 10 AND n * hours > 10 * total"""
