"""Frequent items with bounded memory, in one pass.

Every task keeps a sketch of at most ``tracked`` items; sketches merge into one of the same size.
An estimate is never below the true count of its item and exceeds it by at most ``3.5 / tracked`` of
all items (0.035% at the default size). Items rarer than that may be missing from the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, col: str, k: int = 1000, tracked: int = 10_000) -> DataFrame:
    """``item, estimate`` of the ``k`` most frequent values of ``col``; nulls are left out."""
    known = items.where(F.col(col).isNotNull()).select(F.col(col).alias("item"))
    top = known.agg(F.expr(f"approx_top_k(item, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select("item", F.col("count").alias("estimate"))
