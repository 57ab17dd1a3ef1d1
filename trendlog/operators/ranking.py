"""Ordering operators: row numbers, top-k and threshold filters.

``row_numbers`` numbers rows within groups (or over the whole table) without
a window that puts a whole group into one task. Rows are range-partitioned
on (group, order), so a group that holds a third of the table spreads over
many consecutive ranges, and each task numbers only its own rows. Because
ranges are contiguous in sort order, only the first group of a range can
continue from earlier ranges; a table with one row per range carries that
offset. It has at most as many rows as there are partitions, which is what
makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlog.session import cut_lineage


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with ``rank`` 1..k.

    Planned as a per-partition top-k followed by a merge of at most ``k``
    rows per partition (TakeOrderedAndProject); the window that numbers the
    result only ever sees ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _by_range(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged ranges stay contiguous and in order.
    if partitions is None:
        return df.repartitionByRange(*order)
    return df.repartitionByRange(partitions, *order)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    Spark cuts every task's rows to the first ``k`` of each group before it
    shuffles them (``WindowGroupLimit``), so a large group costs one task at
    most ``k`` rows from each of the others.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank_col) <= F.lit(k))


def row_numbers(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    out: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` in ``order``, distributed.

    ``order`` must break every tie within a group. With an empty ``group``
    the numbers run over the whole table.
    """
    gkey = F.struct(*[F.col(g) for g in group]) if group else F.lit(0)
    ranged = (
        _by_range(df.withColumn("_g", gkey), [F.col("_g"), *order], partitions)
        .withColumn("_range", F.spark_partition_id())
    )
    # Range boundaries come from sampling; one materialisation keeps the
    # per-range counts and the local numbers consistent with each other.
    ranged = cut_lineage(ranged)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range", "_g").orderBy(*order)))

    pairs = ranged.groupBy("_range", "_g").agg(F.count(F.lit(1)).alias("_n"))
    bounds = pairs.groupBy("_range").agg(
        F.min("_g").alias("_first"),
        F.max(F.struct(F.col("_g"), F.col("_n"))).alias("_last"),
    )
    by_range = Window.orderBy("_range")
    running = Window.partitionBy("_last._g").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (
        bounds.withColumn("_run", F.sum("_last._n").over(running))
        .withColumn("_prev_last", F.lag("_last._g").over(by_range))
        .withColumn("_prev_run", F.lag("_run").over(by_range))
        .select(
            "_range",
            "_first",
            F.when(F.col("_prev_last") == F.col("_first"), F.col("_prev_run")).otherwise(F.lit(0)).alias("_offset"),
        )
    )
    numbered = local.join(F.broadcast(offsets), "_range").withColumn(
        out,
        (F.col("_local") + F.when(F.col("_g") == F.col("_first"), F.col("_offset")).otherwise(F.lit(0))).cast("long"),
    )
    return numbered.drop("_g", "_range", "_local", "_first", "_offset")


def fill_forward(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    value: Column,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` at or before each row of its group.

    Distributed like ``row_numbers``: each range task carries values forward
    within its own rows, and a one-row-per-range table brings in the value a
    group carried out of the ranges before it.
    """
    gkey = F.struct(*[F.col(g) for g in group]) if group else F.lit(0)
    staged = df.withColumn("_g", gkey).withColumn("_v", value).withColumn("_o", F.struct(*order))
    ranged = _by_range(staged, [F.col("_g"), *order], partitions).withColumn("_range", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    upto = Window.partitionBy("_range", "_g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last("_v", ignorenulls=True).over(upto))

    bounds = ranged.groupBy("_range").agg(F.min("_g").alias("_first"), F.max("_g").alias("_last_g"))
    last_values = (
        ranged.where(F.col("_v").isNotNull())
        .groupBy("_range", "_g")
        .agg(F.max_by("_v", "_o").alias("_last_v"))
    )
    ends = bounds.join(
        last_values.withColumnRenamed("_g", "_last_g"), ["_range", "_last_g"], "left"
    )
    by_range = Window.orderBy("_range")
    running = Window.partitionBy("_last_g").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    carry = (
        ends.withColumn("_run", F.last("_last_v", ignorenulls=True).over(running))
        .withColumn("_prev_last", F.lag("_last_g").over(by_range))
        .withColumn("_prev_run", F.lag("_run").over(by_range))
        .select("_range", "_first",
                F.when(F.col("_prev_last") == F.col("_first"), F.col("_prev_run")).alias("_carry"))
    )
    filled = local.join(F.broadcast(carry), "_range").withColumn(
        out, F.coalesce(F.col("_local"), F.when(F.col("_g") == F.col("_first"), F.col("_carry")))
    )
    return filled.drop("_g", "_v", "_o", "_range", "_local", "_first", "_carry")


def neighbour_values(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: Column,
    out: str,
    ahead: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the row before (``ahead``: after) each row in its group.

    Rows are ordered by the columns ``order``, ascending; the first (last) row
    of a group gets null. Distributed like ``row_numbers``: a range task sees
    its own rows only, and a table with one row per range brings the last
    (first) row of one range over the border to the next.
    """
    gkey = F.struct(*[F.col(g) for g in group]) if group else F.lit(0)
    staged = df.withColumn("_g", gkey).withColumn("_row", F.struct(F.col("_g").alias("g"), value.alias("v")))
    ranged = _by_range(staged, [F.col("_g"), *map(F.col, order)], partitions).withColumn("_range", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    step, pick = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    local = ranged.withColumn("_near", step("_row").over(Window.partitionBy("_range").orderBy("_g", *order)))
    borders = ranged.groupBy("_range").agg(pick("_row", F.struct("_g", *order)).alias("_edge")).select(
        "_range", step("_edge").over(Window.orderBy("_range")).alias("_border")
    )
    joined = local.join(F.broadcast(borders), "_range").withColumn("_near", F.coalesce("_near", "_border"))
    same_group = F.col("_near.g").eqNullSafe(F.col("_g"))
    return joined.withColumn(out, F.when(same_group, F.col("_near.v"))).drop("_g", "_row", "_range", "_near", "_border")


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` (a total order), distributed."""
    return row_numbers(df, [], order, rank_col)


def above_threshold(df: DataFrame, threshold: int = 10, count_col: str = "count") -> DataFrame:
    """Rows whose count is strictly greater than ``threshold``."""
    return df.where(F.col(count_col) > F.lit(threshold))
