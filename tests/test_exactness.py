"""Names, numbers and feeds that once came back altered."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of_spark
from trendlog.functions.json import export_json
from trendlog.plans import streams


def test_long_numbers_and_broken_json_are_exported_as_written(spark):
    texts = ['{"a":12345678901234567890.12345678901234567891}', '{"a":1', '{"b":[1,2.50]}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(export_json("t")).collect()] == texts


def test_windows_of_a_feed_in_shuffled_files(spark, small_dir, tmp_path):
    posts = spark.read.parquet(f"{small_dir}/feed_posts.parquet")
    posts.repartition(4, F.xxhash64("post_id")).write.parquet(str(tmp_path / "feed_posts.parquet"))
    want = rows_of_spark(streams.windowed_trending(spark, small_dir))
    assert_same_rows(rows_of_spark(streams.windowed_trending(spark, str(tmp_path))), want)
