"""Merge each micro-batch's hashtag counts into a stored totals table.

The table is kept as versions named by batch id: merging batch ``n`` reads
the newest version below ``n``, combines it with the batch's own counts by a
full outer join on the hashtag, and writes version ``n``. A batch that was
already merged (its version exists, as after a restart) is skipped, so
re-running a micro-batch leaves the table unchanged. Readers take the newest
version. Old versions can be dropped by the owner of the folder once newer
ones exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlog.streaming.trending import hashtag_rows

VERSION_PREFIX = "version="


def completed(spark: SparkSession, path: str) -> bool:
    """True if a Spark job has written ``path`` to the end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if name.startswith(VERSION_PREFIX) and done:
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def batch_hashtag_stats(posts: DataFrame) -> DataFrame:
    """Per hashtag of a batch of posts: occurrences and first and last arrival."""
    tags = hashtag_rows(posts, keep=["arrived_at"])
    return tags.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def merge_totals(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Combine stored totals with a batch's counts, keyed by hashtag."""
    if old is None:
        return new
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, "hashtag", "full_outer")
    return joined.select(
        "hashtag",
        (F.coalesce(F.col("o.count"), F.lit(0)) + F.coalesce(F.col("n.count"), F.lit(0))).alias("count"),
        F.least(F.col("o.first_arrived_at"), F.col("n.first_arrived_at")).alias("first_arrived_at"),
        F.greatest(F.col("o.last_arrived_at"), F.col("n.last_arrived_at")).alias("last_arrived_at"),
    )


class TotalsUpsert:
    """``foreachBatch`` handler merging a micro-batch of posts into the totals table."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, posts: DataFrame, batch_id: int) -> None:
        spark = posts.sparkSession
        versions = _versions(spark, self.root)
        if batch_id in versions:
            return
        earlier = [v for v in versions if v < batch_id]
        old = spark.read.parquet(f"{self.root}/{VERSION_PREFIX}{earlier[-1]}") if earlier else None
        merged = merge_totals(old, batch_hashtag_stats(posts))
        merged.write.mode("overwrite").parquet(f"{self.root}/{VERSION_PREFIX}{batch_id}")


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the totals table."""
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no totals stored under {root}")
    return spark.read.parquet(f"{root}/{VERSION_PREFIX}{versions[-1]}")
