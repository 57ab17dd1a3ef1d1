"""Log files: appending formatted lines and daily archive folders.

Daily archives partition by the UTC date of the event time (``log_date``),
so queries on a day prune to its folder, and cap rows per file with
``maxRecordsPerFile``. Writes append: days already written are never
overwritten, and Spark's commit protocol makes each write all or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlog.functions.times import utc_date

DEFAULT_MAX_ROWS_PER_FILE = 100_000


def write_log_files(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Append text lines to the folder ``path``, creating it when missing."""
    lines.select(F.col(line_col).alias("value")).write.mode("append").text(path)


def with_log_date(events: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``log_date``, the UTC calendar date of ``ts``."""
    return events.withColumn("log_date", utc_date(F.col(ts_col)))


def write_daily_archive(lines: DataFrame, path: str, line_col: str = "line",
                        max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> None:
    """Append lines under ``path/log_date=YYYY-MM-DD/``, at most ``max_rows_per_file`` per file.

    ``lines`` needs ``log_date`` and ``line_col``. Rows are not shuffled by
    day: a busy day would then land in one task. Each task sorts its own
    rows by day and writes its part of every day it holds.
    """
    out = lines.select("log_date", F.col(line_col).alias("value"))
    out.write.mode("append").partitionBy("log_date").option("maxRecordsPerFile", max_rows_per_file).text(path)


def archive_listing(spark, path: str) -> DataFrame:
    """Per day folder of an archive: the lines and files it holds."""
    stored = spark.read.text(path).select("log_date", F.col("_metadata.file_path").alias("_file"))
    return stored.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("_file").cast("int").alias("n_files")
    )
