"""Batching log events for delivery: size checks, time buckets, bodies.

Events are packed by event time: each falls in the fixed period (2 seconds
by default) of its timestamp, aligned to the Unix epoch; within a period
they are ordered by time, then id, and cut into batches of at most 1,000.
Events are numbered instant by instant, and those of one instant in slices of
their ids where these are numbers, so an error storm that crowds one period, or even one
instant, spreads over many tasks. Only counts are needed to number across
instants and slices, so the events themselves are shuffled once. A batch holds
at most 1,000 rows, so building its body is a bounded aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlog.operators.export import to_json_events

DEFAULT_BODY_LIMIT = 8192
DEFAULT_BATCH_SIZE = 1000
DEFAULT_PERIOD_SECONDS = 2
# A period is cut into this many slices of time, and the range of all ids into this many slices.
SLICES = 1000


def with_json_size(events: DataFrame, json_col: str = "json") -> DataFrame:
    """Add each event's JSON line and its length in UTF-8 bytes."""
    return to_json_events(events, out=json_col).withColumn("json_bytes", F.octet_length(F.col(json_col)).cast("long"))


def split_oversize(events: DataFrame, limit: int = DEFAULT_BODY_LIMIT, json_col: str = "json"):
    """``(flagged, kept, rejected)``: events whose JSON fits ``limit`` bytes and those above it.

    ``flagged`` carries every event with ``json_bytes`` and ``kept``; an
    event of exactly ``limit`` bytes passes.
    """
    flagged = with_json_size(events, json_col).withColumn("kept", F.col("json_bytes") <= F.lit(limit))
    return flagged, flagged.where(F.col("kept")), flagged.where(~F.col("kept"))


def bucket_start(ts_col: str = "ts", period_seconds: int = DEFAULT_PERIOD_SECONDS):
    """Start of the epoch-aligned period holding ``ts``."""
    period = period_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(period)) * F.lit(period))


def _id_slice(events: DataFrame) -> Column:
    """The slice of each event's id in the range of all ids, ascending; one slice for ids that are no numbers."""
    if not isinstance(events.schema["event_id"].dataType, T.NumericType):
        return F.lit(0)
    low, high = events.agg(F.min("event_id"), F.max("event_id")).first()
    if low is None:
        return F.lit(0)
    ids = F.col("event_id").cast("double")
    return F.coalesce(F.width_bucket(ids, F.lit(float(low)), F.lit(float(high) + 1), F.lit(SLICES)), F.lit(0))


def assign_batches(events: DataFrame, size: int = DEFAULT_BATCH_SIZE,
                   period_seconds: int = DEFAULT_PERIOD_SECONDS) -> DataFrame:
    """Add ``bucket_start``, ``row_no`` (1-based within the bucket) and ``batch_no``."""
    if size < 1:
        raise ValueError("batch size must be at least 1")
    micros, slice_micros = F.unix_micros("ts"), period_seconds * 1_000_000 // SLICES
    sliced = events.select(
        "*", bucket_start("ts", period_seconds).alias("bucket_start"),
        F.coalesce(F.floor(micros / F.lit(slice_micros)), F.lit(-1)).alias("_slice"),
        F.coalesce(micros, F.lit(-1)).alias("_at"), _id_slice(events).cast("long").alias("_id"),
    )
    # A slice has at most 2,000 instants of 1,000 id slices, and a period 1,000 slices: both windows are bounded.
    counts = sliced.groupBy("bucket_start", "_slice", "_at", "_id").agg(F.count(F.lit(1)).alias("_n"))
    slices = counts.groupBy("bucket_start", "_slice").agg(F.sum("_n").alias("_n"))
    before = [Window.unboundedPreceding, -1]
    slices = slices.select("_slice", F.sum("_n").over(Window.partitionBy("bucket_start").orderBy("_slice").rowsBetween(*before)).alias("_earlier"))
    inside = F.sum("_n").over(Window.partitionBy("_slice").orderBy("_at", "_id").rowsBetween(*before))
    offsets = counts.select("_slice", "_at", "_id", inside.alias("_inside")).join(slices, "_slice").select(
        "_at", "_id", (F.coalesce("_inside", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy("_at", "_id").orderBy("event_id"))
    numbered = sliced.join(offsets, ["_at", "_id"]).withColumn("row_no", within + F.col("_offset")).drop("_slice", "_at", "_id", "_offset")
    return numbered.withColumn("batch_no", F.floor((F.col("row_no") - 1) / F.lit(size)).cast("int"))


def batch_summaries(assigned: DataFrame) -> DataFrame:
    """One row per batch: its size and first and last event ids."""
    return assigned.groupBy("bucket_start", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_events"),
        F.min_by("event_id", "row_no").alias("first_event_id"),
        F.max_by("event_id", "row_no").alias("last_event_id"),
    )


def batch_bodies(assigned: DataFrame, json_col: str = "json", ids_col: str | None = None) -> DataFrame:
    """One row per batch with its body ``{"Events":[...]}`` in batch order.

    With ``ids_col`` the batch also lists its event ids, in the same order.
    """
    cols = ["row_no", json_col] + (["event_id"] if ids_col else [])
    grouped = assigned.groupBy("bucket_start", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_events"),
        F.min_by("event_id", "row_no").alias("first_event_id"),
        F.max_by("event_id", "row_no").alias("last_event_id"),
        F.array_sort(F.collect_list(F.struct(*cols))).alias("_rows"),
    )
    body = F.concat(F.lit('{"Events":['), F.array_join(F.transform("_rows", lambda r: r[json_col]), ","), F.lit("]}"))
    if ids_col:
        grouped = grouped.withColumn(ids_col, F.col("_rows.event_id"))
    return grouped.withColumn("body", body).withColumn(
        "batch_key", F.concat(F.unix_micros("bucket_start").cast("string"), F.lit("-"), F.col("batch_no").cast("string"))
    ).drop("_rows")
