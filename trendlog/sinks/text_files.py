"""Text outputs: tab-separated counts and printing to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counts_as_tsv_lines(counts: DataFrame, key: str = "word", count_col: str = "count") -> DataFrame:
    """``line`` = key TAB count, with no quoting or escaping."""
    return counts.select(F.concat(F.col(key), F.lit("\t"), F.col(count_col).cast("string")).alias("line"))


def write_counts_tsv(counts: DataFrame, path: str, key: str = "word", count_col: str = "count") -> None:
    """Write ``key<TAB>count`` lines, sorted by key within each file.

    The counts arrive hash-partitioned by key from their aggregation, so
    sorting within partitions adds no shuffle. Fails, writing nothing, when
    ``path`` already exists.
    """
    lines = counts.sortWithinPartitions(F.col(key)).transform(lambda d: counts_as_tsv_lines(d, key, count_col))
    lines.write.mode("errorifexists").text(path)


def console_sink(df: DataFrame, n: int = 10) -> DataFrame:
    """Print the first ``n`` rows of ``df`` and return them as a DataFrame."""
    head = df.limit(n)
    head.show(n, truncate=False)
    return head


def console_stream(df: DataFrame, n: int = 10, output_mode: str = "complete"):
    """A stream writer printing the first ``n`` rows of every micro-batch."""
    return df.writeStream.format("console").outputMode(output_mode).option("numRows", n).option("truncate", False)


def print_on_executors(df: DataFrame) -> None:
    """Print every row where it lives, one task per partition.

    For results too large to bring to one process; each task writes its rows
    to its own standard output (the executor log on a cluster).
    """

    def show(rows):
        for row in rows:
            print("\t".join("" if v is None else str(v) for v in row))

    df.foreachPartition(show)
