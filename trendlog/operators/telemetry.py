"""Reduce-task telemetry: how long each task attempt took and what it reduced.

The input has one row per key a reduce task attempt finished, with the time
it finished. Everything here is one grouping on the attempt (node, task id,
attempt number), planned as a partial aggregation per map task followed by a
single shuffle; per-node summaries then group a table that has one row per
attempt.
"""

from __future__ import annotations

import socket
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlog.operators.ranking import neighbour_values

ATTEMPT = ["node", "task_id", "attempt"]


def _span_ms(latest: Column, earliest: Column) -> Column:
    # Whole milliseconds between two instants, rounded down.
    return F.floor((F.unix_micros(latest) - F.unix_micros(earliest)) / F.lit(1000)).cast("long")


def task_spans(keys: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per attempt: ``duration_ms`` from first to last finished key, ``n_keys``.

    Rows without a time are ignored; an attempt with no timed row gives no
    row. Repeated rows change nothing (min, max and distinct count).
    """
    group = group or ATTEMPT
    timed = keys.where(F.col("ts").isNotNull())
    return timed.groupBy(*group).agg(
        _span_ms(F.max("ts"), F.min("ts")).alias("duration_ms"),
        F.countDistinct("key").cast("long").alias("n_keys"),
    )


def key_list(keys: Column) -> Column:
    """Distinct keys in code-point order, each followed by a comma."""
    return F.concat(F.array_join(keys, ","), F.when(F.size(keys) > 0, F.lit(",")).otherwise(F.lit("")))


def task_keys(keys: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per attempt: its distinct keys as ``a,b,`` and their number.

    The distinct set is built inside each map task first, so repeated rows
    never reach the shuffle. The list is the whole key set of one reduce
    task, which is bounded by what that task itself held in memory.
    """
    group = group or ATTEMPT
    grouped = keys.groupBy(*group).agg(F.array_sort(F.collect_set("key")).alias("_keys"))
    return grouped.select(*group, key_list(F.col("_keys")).alias("keys"), F.size("_keys").cast("long").alias("n_keys"))


def slowest_nodes(spans: DataFrame) -> DataFrame:
    """Per node: number of spans, mean and largest ``duration_ms``, ranked slowest first.

    The ranking window sees one row per node, so its single partition holds
    at most the cluster's node count.
    """
    per_node = spans.groupBy("node").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.avg("duration_ms").alias("avg_ms"),
        F.max("duration_ms").alias("max_ms"),
    )
    order = Window.orderBy(F.col("avg_ms").desc(), F.col("node").asc())
    return per_node.withColumn("rank", F.row_number().over(order).cast("int"))


def slow_tasks(spans: DataFrame, min_ms: int = 60_000) -> DataFrame:
    """Attempts whose span is strictly above ``min_ms``."""
    return spans.where(F.col("duration_ms") > F.lit(min_ms)).select(*ATTEMPT, "duration_ms")


def duration_quantiles(spans: DataFrame, quantiles=(0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Per node: exact span count and approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable quantile sketch per node whose
    size depends on ``accuracy`` only (rank error at most n / accuracy), so a
    node that ran a third of all tasks costs the same memory as any other.
    """
    qs = F.percentile_approx("duration_ms", list(quantiles), accuracy)
    out = spans.groupBy("node").agg(F.count(F.lit(1)).alias("n_tasks"), qs.alias("_q"))
    return out.select(
        "node",
        "n_tasks",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p95_ms"),
    )


def time_reduce_tasks(counts: DataFrame) -> DataFrame:
    """``word, count`` rows as keys of the tasks that reduce them, with the time each key was ready.

    Every task with keys adds one row without a key for the time it began, so
    its span covers all of its work. Times are read from the clock while the
    task runs: store the result before using it twice.
    """

    def stamp(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, began = TaskContext.get(), datetime.now(timezone.utc)
        for batch in batches:
            if not batch.num_rows:
                continue
            word, count = batch.column("word"), batch.column("count")
            times = [datetime.now(timezone.utc)] * len(word)
            if began:
                word = pa.concat_arrays([pa.nulls(1, word.type), word])
                count = pa.concat_arrays([pa.nulls(1, count.type), count])
                times, began = [began, *times], None
            n = len(word)
            yield pa.RecordBatch.from_arrays(
                [pa.array([socket.gethostname()] * n), pa.array([task.partitionId()] * n, pa.int64()),
                 pa.array([task.attemptNumber()] * n, pa.int32()), word, count, pa.array(times, pa.timestamp("us", "UTC"))],
                [*ATTEMPT, "key", "count", "ts"],
            )

    return counts.select("word", "count").mapInArrow(
        stamp, "node string, task_id long, attempt int, key string, count long, ts timestamp"
    )


SPAN_TEMPLATE = "Reduced : {duration} in milliseconds"
KEYS_TEMPLATE = "Reduced : {keys}"


def reducer_report_events(keys: DataFrame) -> DataFrame:
    """Two Information events per attempt: its key span and its key list.

    Both come from one grouping. ``ts`` is the attempt's latest key time;
    attempts without any timed key give no events, while their untimed keys
    still appear in the key list.
    """
    per_attempt = keys.groupBy(*ATTEMPT).agg(
        F.max("ts").alias("_last"),
        F.min("ts").alias("_first"),
        F.array_sort(F.collect_set("key")).alias("_keys"),
    ).where(F.col("_last").isNotNull())
    duration = _span_ms(F.col("_last"), F.col("_first"))
    listed = key_list(F.col("_keys"))
    events = F.array(
        F.struct(
            F.lit(SPAN_TEMPLATE).alias("message_template"),
            F.concat(F.lit("Reduced : "), duration.cast("string"), F.lit(" in milliseconds")).alias("message"),
            F.to_json(F.create_map(F.lit("duration"), duration)).alias("properties_json"),
        ),
        F.struct(
            F.lit(KEYS_TEMPLATE).alias("message_template"),
            F.concat(F.lit('Reduced : "'), listed, F.lit('"')).alias("message"),
            F.to_json(F.create_map(F.lit("keys"), listed)).alias("properties_json"),
        ),
    )
    return per_attempt.select(*ATTEMPT, F.col("_last").alias("ts"), F.explode(events).alias("e")).select(
        *ATTEMPT,
        "ts",
        F.lit("Information").alias("level"),
        "e.message_template",
        "e.message",
        "e.properties_json",
    )


def stalled_keys(keys: DataFrame) -> DataFrame:
    """Per attempt: its longest pause between two keys, and the key that ended it.

    Keys are ordered by time, then code points; of equally long pauses the
    earliest counts. Rows without a time are ignored, repeated rows count
    once, and an attempt with fewer than two rows gives no row. ``pause_share``
    is the pause's part of the whole span, null where that is 0. An attempt
    with very many keys is spread over tasks.
    """
    timed = keys.where(F.col("ts").isNotNull()).select(*ATTEMPT, "key", "ts").distinct()
    paused = neighbour_values(timed, ATTEMPT, ["ts", "key"], F.col("ts"), "_before")
    pause = F.unix_micros("ts") - F.unix_micros("_before")
    longest = F.min(F.when(pause.isNotNull(), F.struct((-pause).alias("minus"), "ts", "key")))
    per_attempt = paused.groupBy(*ATTEMPT).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), longest.alias("_longest"))
    micros, span = -F.col("_longest.minus"), F.unix_micros("_last") - F.unix_micros("_first")
    return per_attempt.where(F.col("_longest").isNotNull()).select(
        *ATTEMPT,
        _span_ms(F.col("_last"), F.col("_first")).alias("duration_ms"),
        F.floor(micros / F.lit(1000)).cast("long").alias("longest_pause_ms"),
        F.col("_longest.key").alias("stalled_key"),
        F.when(span > 0, micros / span).alias("pause_share"),
    )
