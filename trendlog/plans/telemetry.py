"""Jobs over reduce-task telemetry (one row per key a reduce task finished)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlog.operators import telemetry as ops
from trendlog.operators.export import to_json_events
from trendlog.plans.delivery import post_in_batches
from trendlog.session import new_work_dir
from trendlog.sinks import http
from trendlog.sources.tables import read_table


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reducer_keys").select("node", "task_id", "attempt", "key", "ts")


def task_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span in milliseconds and distinct key count of every task attempt."""
    return ops.task_spans(_keys(spark, data_dir))


def task_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted, comma-terminated key list of every task attempt."""
    return ops.task_keys(_keys(spark, data_dir))


def slowest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes ranked by mean task-attempt span, slowest first."""
    return ops.slowest_nodes(ops.task_spans(_keys(spark, data_dir)))


def slow_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task attempts that took more than 60 seconds."""
    return ops.slow_tasks(ops.task_spans(_keys(spark, data_dir)), 60_000)


def task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, approximate median and 95th-percentile attempt span."""
    return ops.duration_quantiles(ops.task_spans(_keys(spark, data_dir)))


def reducer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key on which each task attempt waited longest, to tell a slow node from a heavy key."""
    return ops.stalled_keys(_keys(spark, data_dir))


def reducer_telemetry_report(spark: SparkSession, data_dir: str, transport=http.accept_all) -> DataFrame:
    """The two report events of every task attempt, shipped to the log server in batches.

    The events are stored before they are sent, so what is returned is what was shipped.
    """
    root = new_work_dir(spark, "reducer-report")
    ops.reducer_report_events(_keys(spark, data_dir)).write.parquet(f"{root}/events")
    events = spark.read.parquet(f"{root}/events")
    event_id = F.to_json(F.array(*(F.col(c).cast("string") for c in [*ops.ATTEMPT, "message_template"])))
    sent = to_json_events(events.withColumn("event_id", event_id).withColumn("exception", F.lit(None).cast("string")))
    post_in_batches(sent.select("event_id", "ts", "json"), root, transport)
    return events.select("node", "task_id", "attempt", "ts", "level", "message_template", "message")


_SPANS_SQL = """SELECT node, task_id, attempt,
  CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000) AS BIGINT) AS duration_ms,
  CAST(count(DISTINCT key) AS BIGINT) AS n_keys
FROM reducer_keys WHERE ts IS NOT NULL GROUP BY node, task_id, attempt"""

TASK_SPANS_SQL = _SPANS_SQL
TASK_KEY_LISTS_SQL = """SELECT node, task_id, attempt,
  array_to_string(list_sort(list(DISTINCT key)), ',') || ',' AS keys,
  CAST(count(DISTINCT key) AS BIGINT) AS n_keys
FROM reducer_keys GROUP BY node, task_id, attempt"""
SLOWEST_NODES_SQL = f"""SELECT node, CAST(count(*) AS BIGINT) AS n_tasks, avg(duration_ms) AS avg_ms,
  max(duration_ms) AS max_ms,
  CAST(row_number() OVER (ORDER BY avg(duration_ms) DESC, node) AS INTEGER) AS rank
FROM ({_SPANS_SQL}) GROUP BY node"""
SLOW_TASK_ATTEMPTS_SQL = f"SELECT node, task_id, attempt, duration_ms FROM ({_SPANS_SQL}) WHERE duration_ms > 60000"
REDUCER_REPORT_EVENTS_SQL = """WITH a AS (
  SELECT node, task_id, attempt, max(ts) AS last_ts, min(ts) AS first_ts,
         array_to_string(list_sort(list(DISTINCT key)), ',') || ',' AS keys
  FROM reducer_keys GROUP BY node, task_id, attempt HAVING max(ts) IS NOT NULL)
SELECT node, task_id, attempt, last_ts AS ts, 'Information' AS level,
  'Reduced : {duration} in milliseconds' AS message_template,
  'Reduced : ' || CAST(CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 1000) AS BIGINT) AS VARCHAR)
    || ' in milliseconds' AS message
FROM a
UNION ALL
SELECT node, task_id, attempt, last_ts, 'Information', 'Reduced : {keys}', 'Reduced : "' || keys || '"' FROM a"""
REDUCER_STALLS_SQL = """WITH k AS (SELECT DISTINCT node, task_id, attempt, key, epoch_us(ts) AS us FROM reducer_keys WHERE ts IS NOT NULL),
p AS (SELECT *, us - lag(us) OVER (PARTITION BY node, task_id, attempt ORDER BY us, key) AS pause FROM k),
r AS (SELECT *, row_number() OVER (PARTITION BY node, task_id, attempt ORDER BY pause DESC NULLS LAST, us, key) AS n,
  max(us) OVER (PARTITION BY node, task_id, attempt) - min(us) OVER (PARTITION BY node, task_id, attempt) AS span FROM p)
SELECT node, task_id, attempt, span // 1000 AS duration_ms, pause // 1000 AS longest_pause_ms, key AS stalled_key,
  CASE WHEN span > 0 THEN pause / span END AS pause_share
FROM r WHERE n = 1 AND pause IS NOT NULL"""
