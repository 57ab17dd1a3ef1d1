"""Operational reports over the telemetry and log tables.

These go one step past the reducer report: where the slow tasks run (rack
and zone), what retries cost, and when and where errors cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlog.functions import templates as TM
from trendlog.functions.json import json_kind, props_or_empty
from trendlog.functions.times import utc_wall_clock
from trendlog.operators.joins import broadcast_if_small
from trendlog.operators import telemetry
from trendlog.operators.ranking import row_numbers
from trendlog.sources.tables import read_table


def _spans(spark: SparkSession, data_dir: str, group: list[str]) -> DataFrame:
    keys = read_table(spark, data_dir, "reducer_keys").select("job_id", "node", "task_id", "attempt", "key", "ts")
    return telemetry.task_spans(keys, group)


def node_slowness_by_rack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task-attempt spans per rack and zone of the node registry.

    Nodes missing from the registry are reported under rack and zone
    ``unknown``. The registry has one row per worker, so it is broadcast
    after a size check.
    """
    spans = _spans(spark, data_dir, ["node", "task_id", "attempt"])
    nodes = read_table(spark, data_dir, "cluster_nodes").select(
        "node", "rack", "zone", F.col("retired_at").isNotNull().alias("retired")
    )
    nodes = broadcast_if_small(nodes)
    placed = spans.join(nodes, "node", "left").select(
        F.coalesce("rack", F.lit("unknown")).alias("rack"),
        F.coalesce("zone", F.lit("unknown")).alias("zone"),
        "node",
        F.coalesce("retired", F.lit(False)).alias("retired"),
        "duration_ms",
    )
    return placed.groupBy("rack", "zone").agg(
        F.countDistinct("node").cast("long").alias("n_nodes"),
        F.countDistinct(F.when(F.col("retired"), F.col("node"))).cast("long").alias("n_retired"),
        F.count(F.lit(1)).alias("n_tasks"),
        F.avg("duration_ms").alias("avg_ms"),
        F.percentile_approx("duration_ms", 0.95, 10_000).cast("long").alias("p95_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def retry_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks with retries: how many, the first and last nodes, and the time all retries added.

    ``moved`` tells whether any attempt ran on another node than the first.
    """
    spans = _spans(spark, data_dir, ["job_id", "task_id", "attempt", "node"])
    retry = F.col("attempt") > 0
    per_task = spans.groupBy("job_id", "task_id").agg(
        F.countDistinct(F.when(retry, F.col("attempt"))).alias("n_retries"),
        F.min_by("node", F.struct("attempt", "node")).alias("first_node"),
        F.max_by("node", F.struct("attempt", "node")).alias("last_node"),
        F.sum(F.when(~retry, F.col("duration_ms"))).alias("first_ms"),
        F.sum(F.when(retry, F.col("duration_ms"))).alias("extra_ms"),
        (F.min("node") != F.max("node")).alias("moved"),
    )
    return per_task.where(F.col("n_retries") > 0)


def hourly_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and UTC hour: events, errors (Error or Fatal) and the error share."""
    events = read_table(spark, data_dir, "log_events").select("ts", "level", "properties_json")
    node_v = F.try_element_at(props_or_empty(F.col("properties_json")), F.lit("node"))
    node = F.when(json_kind(node_v) == F.lit("string"), F.try_variant_get(node_v, "$", "string"))
    hourly = events.select(
        F.coalesce(node, F.lit("unknown")).alias("node"),
        F.date_trunc("hour", utc_wall_clock(F.col("ts"))).alias("hour"),
        F.col("level").isin("Error", "Fatal").alias("is_error"),
    )
    counted = hourly.groupBy("node", "hour").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("is_error"), F.lit(1))).alias("n_errors"),
    )
    return counted.withColumn("error_share", F.col("n_errors") / F.col("n_events"))


NODE_SLOWNESS_BY_RACK_SQL = """WITH s AS (
  SELECT node, task_id, attempt,
    CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000) AS BIGINT) AS duration_ms
  FROM reducer_keys WHERE ts IS NOT NULL GROUP BY node, task_id, attempt),
p AS (SELECT coalesce(c.rack, 'unknown') AS rack, coalesce(c.zone, 'unknown') AS zone, s.node,
    coalesce(c.retired_at IS NOT NULL, false) AS retired, duration_ms
  FROM s LEFT JOIN cluster_nodes c USING (node))
SELECT rack, zone, CAST(count(DISTINCT node) AS BIGINT) AS n_nodes,
  CAST(count(DISTINCT CASE WHEN retired THEN node END) AS BIGINT) AS n_retired,
  CAST(count(*) AS BIGINT) AS n_tasks, avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms
FROM p GROUP BY rack, zone"""
RETRY_OVERHEAD_SQL = """WITH s AS (
  SELECT job_id, task_id, attempt, node,
    CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000) AS BIGINT) AS duration_ms
  FROM reducer_keys WHERE ts IS NOT NULL GROUP BY job_id, task_id, attempt, node),
t AS (SELECT job_id, task_id, count(DISTINCT attempt) FILTER (WHERE attempt > 0) AS n_retries,
    first(node ORDER BY attempt, node) AS first_node, last(node ORDER BY attempt, node) AS last_node,
    CAST(sum(duration_ms) FILTER (WHERE attempt = 0) AS BIGINT) AS first_ms, CAST(sum(duration_ms) FILTER (WHERE attempt > 0) AS BIGINT) AS extra_ms,
    min(node) <> max(node) AS moved
  FROM s GROUP BY job_id, task_id)
SELECT * FROM t WHERE n_retries > 0"""
HOURLY_ERROR_RATES_SQL = """WITH e AS (
  SELECT coalesce(CASE WHEN json_type(properties_json, '$."node"') = 'VARCHAR'
                       THEN properties_json ->> '$."node"' END, 'unknown') AS node,
    date_trunc('hour', ts) AS hour, level IN ('Error', 'Fatal') AS is_error
  FROM log_events)
SELECT node, hour, CAST(count(*) AS BIGINT) AS n_events,
  CAST(count(*) FILTER (WHERE is_error) AS BIGINT) AS n_errors,
  count(*) FILTER (WHERE is_error) / count(*) AS error_share
FROM e GROUP BY node, hour"""


def late_post_report(spark: SparkSession, data_dir: str, allowed_hours: int = 2) -> DataFrame:
    """Per UTC hour of creation: posts, posts later than the allowed lateness, and how late.

    Lateness is arrival minus creation. The quantiles of the late posts'
    lateness come from a mergeable sketch, so a crowded hour costs no more
    memory than a quiet one.
    """
    posts = read_table(spark, data_dir, "feed_posts").select("ts", "arrived_at")
    lateness = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000)
    late = lateness > F.lit(allowed_hours * 3600)
    hourly = posts.select(
        F.date_trunc("hour", utc_wall_clock(F.col("ts"))).alias("hour"),
        late.alias("is_late"),
        F.when(late, lateness).alias("late_seconds"),
    )
    return hourly.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("is_late"), F.lit(1))).alias("n_late"),
        F.percentile_approx("late_seconds", 0.5, 10_000).alias("p50_late_s"),
        F.max("late_seconds").alias("max_late_s"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_posts"))


def template_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and template: calls, and calls whose argument count differs from the holes.

    Only calls with holes and at least one argument are judged, as in the
    template audit; a day where a template's mismatch share jumps points at a
    producer that changed its call.
    """
    calls = read_table(spark, data_dir, "log_calls").where(F.col("message_template").isNotNull()).select(
        "ts", "message_template", "args_json"
    )
    staged = calls.withColumn("_names", TM.hole_names(TM.tokens(F.col("message_template")))).withColumn(
        "_n_args", F.coalesce(F.json_array_length(F.col("args_json")), F.lit(0))
    )
    judged = (F.size("_names") > 0) & (F.col("_n_args") > 0)
    mismatch = judged & (F.col("_n_args") != F.size("_names"))
    daily = staged.select(
        F.to_date(utc_wall_clock(F.col("ts"))).alias("day"),
        "message_template",
        judged.alias("_judged"),
        mismatch.alias("_mismatch"),
    )
    return daily.groupBy("day", "message_template").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("_judged"), F.lit(1))).alias("n_judged"),
        F.count(F.when(F.col("_mismatch"), F.lit(1))).alias("n_mismatch"),
    )


LATE_POSTS_PER_HOUR_SQL = """SELECT date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS n_posts,
  CAST(count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(ts) > 7200000000) AS BIGINT) AS n_late,
  max(CASE WHEN epoch_us(arrived_at) - epoch_us(ts) > 7200000000
      THEN (epoch_us(arrived_at) - epoch_us(ts)) / 1000000 END) AS max_late_s,
  count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(ts) > 7200000000) / count(*) AS late_share
FROM feed_posts GROUP BY 1"""
TEMPLATE_DRIFT_SQL = r"""WITH c AS (
  SELECT CAST(ts AS DATE) AS day, message_template,
    len(list_filter(regexp_extract_all(message_template, '\{[\p{L}\p{Nd}_@$,.!?:; -]*\}|\}\}|[^{}]+|[{}]'),
        lambda x: regexp_full_match(x, '\{([@$]?)([\p{L}\p{Nd}_]+)(?:,(-?0*[1-9][0-9]*))?(?::([\p{L}\p{Nd},.!?:; -]*))?\}'))) AS n_holes,
    coalesce(json_array_length(args_json), 0) AS n_args
  FROM log_calls WHERE message_template IS NOT NULL)
SELECT day, message_template, CAST(count(*) AS BIGINT) AS n_calls,
  CAST(count(*) FILTER (WHERE n_holes > 0 AND n_args > 0) AS BIGINT) AS n_judged,
  CAST(count(*) FILTER (WHERE n_holes > 0 AND n_args > 0 AND n_args <> n_holes) AS BIGINT) AS n_mismatch
FROM c GROUP BY day, message_template"""


ERROR_LEVELS = ["Error", "Fatal"]


def error_storms(spark: SparkSession, data_dir: str, factor: float = 100.0, min_errors: int = 5) -> DataFrame:
    """Runs of consecutive seconds in which one template's errors spike.

    A template's usual rate is its Error and Fatal events per second over the
    whole period the table covers (first to last event). A storm second has
    at least ``min_errors`` such events of the template and more than
    ``factor`` times its usual rate; consecutive storm seconds of a template
    form one storm, reported with its start, its end (exclusive), its length
    in seconds, its errors, its busiest second and the usual rate.

    Errors are counted per template and second before any shuffle of the
    events, and storm seconds are numbered with the distributed row numbers,
    so a template that logs a third of all errors never lands in one task.
    """
    events = read_table(spark, data_dir, "log_events").select("ts", "level", "message_template")
    return storm_runs(events, factor, min_errors)


def storm_runs(events: DataFrame, factor: float = 100.0, min_errors: int = 5) -> DataFrame:
    """The error storms of ``events`` (``ts``, ``level``, ``message_template``); see ``error_storms``."""
    stamped = events.where(F.col("ts").isNotNull()).withColumn("_sec", F.unix_seconds("ts"))
    # The covered period is one row of two numbers.
    span = stamped.agg(F.min("_sec").alias("lo"), F.max("_sec").alias("hi")).first()
    period = (span["hi"] - span["lo"] + 1) if span["lo"] is not None else 1
    per_sec = (
        stamped.where(F.col("level").isin(ERROR_LEVELS))
        .groupBy("message_template", "_sec")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # One row per template, the output of a shuffle: adaptive execution sees
    # its real size and broadcasts it only when small, without a second pass
    # over the events.
    usual = per_sec.groupBy("message_template").agg(F.sum("_n").alias("_total"))
    rated = per_sec.join(usual, per_sec["message_template"].eqNullSafe(usual["message_template"])).drop(
        usual["message_template"]
    )
    spiking = rated.where(
        (F.col("_n") >= F.lit(min_errors))
        & (F.col("_n").cast("double") * F.lit(float(period)) > F.lit(float(factor)) * F.col("_total").cast("double"))
    )
    numbered = row_numbers(spiking, ["message_template"], [F.col("_sec")], "_rn")
    runs = numbered.withColumn("_run", F.col("_sec") - F.col("_rn"))
    storms = runs.groupBy("message_template", "_run").agg(
        F.min("_sec").alias("_first"),
        F.max("_sec").alias("_last"),
        F.count(F.lit(1)).alias("seconds"),
        F.sum("_n").alias("n_errors"),
        F.max("_n").alias("peak_per_second"),
        F.first("_total").alias("_total"),
    )
    return storms.select(
        "message_template",
        F.timestamp_seconds("_first").alias("started_at"),
        F.timestamp_seconds(F.col("_last") + F.lit(1)).alias("ended_at"),
        "seconds",
        "n_errors",
        "peak_per_second",
        (F.col("_total") / F.lit(float(period))).alias("usual_per_second"),
    )


ERROR_STORMS_SQL = """WITH e AS (
  SELECT message_template, level, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS sec FROM log_events WHERE ts IS NOT NULL),
p AS (SELECT max(sec) - min(sec) + 1 AS period FROM e),
s AS (SELECT message_template, sec, count(*) AS n FROM e WHERE level IN ('Error', 'Fatal') GROUP BY ALL),
t AS (SELECT message_template, sum(n) AS total FROM s GROUP BY ALL),
h AS (SELECT s.message_template, s.sec, s.n, t.total FROM s JOIN t ON s.message_template IS NOT DISTINCT FROM t.message_template, p
      WHERE s.n >= 5 AND s.n * p.period > 100 * t.total),
r AS (SELECT *, sec - row_number() OVER (PARTITION BY message_template ORDER BY sec) AS run FROM h)
SELECT message_template, to_timestamp(min(sec)) AS started_at, to_timestamp(max(sec) + 1) AS ended_at,
  CAST(count(*) AS BIGINT) AS seconds, CAST(sum(n) AS BIGINT) AS n_errors, CAST(max(n) AS BIGINT) AS peak_per_second,
  any_value(total) / any_value(p.period) AS usual_per_second
FROM r, p GROUP BY message_template, run"""
