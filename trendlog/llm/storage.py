"""Intermediate tables in the session's shared work folder.

A stored table survives the loss of the executors that wrote it, cuts the lineage behind it, and has
a known size, so that Spark broadcasts it in a join only where it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendlog.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new work folder and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """The tables of an iteration: storing the next one deletes the one before it."""

    def __init__(self, name: str):
        self.name, self.path = name, ""

    def store(self, df: DataFrame) -> DataFrame:
        spark, old = df.sparkSession, self.path
        self.path = new_work_dir(spark, self.name)
        df.write.parquet(self.path)
        if old:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.schema(df.schema).parquet(self.path)
