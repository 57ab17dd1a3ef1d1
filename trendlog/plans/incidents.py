"""Jobs that follow requests and faults through the log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlog.operators import incidents as ops
from trendlog.sources.tables import read_table


def request_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each request began and ended, which nodes it touched and how badly it went."""
    return ops.request_timelines(read_table(spark, data_dir, "log_events"))


def failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct faults among the stack traces, with their volume and first and last sighting."""
    return ops.failure_groups(read_table(spark, data_dir, "log_events"))


def failure_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that a failure on the same node follows more often than usual."""
    return ops.failure_precursors(read_table(spark, data_dir, "log_events"))


REQUEST_TIMELINES_SQL = """WITH v AS (SELECT event_id, ts, level,
    coalesce(json_extract(properties_json, '$.RequestId'), list_extract(json_extract(scopes_json, '$[*].RequestId'), -1)) AS r,
    coalesce(json_extract(properties_json, '$.node'), list_extract(json_extract(scopes_json, '$[*].node'), -1)) AS n
  FROM log_events),
e AS (SELECT event_id, ts, r ->> '$' AS request_id, CASE WHEN json_type(n) = 'VARCHAR' THEN n ->> '$' END AS node,
    list_position(['Verbose', 'Debug', 'Information', 'Warning', 'Error', 'Fatal'], level) AS ordinal
  FROM v WHERE json_type(r) = 'VARCHAR')
SELECT request_id, count(DISTINCT event_id) AS n_events, min(ts) AS started_at, max(ts) AS ended_at,
  (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS duration_ms,
  coalesce(list_sort(list(DISTINCT node) FILTER (WHERE node IS NOT NULL)), []) AS nodes,
  ['Verbose', 'Debug', 'Information', 'Warning', 'Error', 'Fatal'][max(nullif(ordinal, 0))] AS worst_level
FROM e GROUP BY request_id"""
FAILURE_GROUPS_SQL = r"""WITH x AS (SELECT event_id, ts, message_template, string_split(exception, chr(10)) AS lines
  FROM log_events WHERE exception IS NOT NULL),
s AS (SELECT event_id, ts, message_template, string_split(lines[1], ':')[1] AS error_type,
    list_filter(lines, lambda l: starts_with(l, 'Caused by: '))[-1] AS cause,
    list_filter(lines, lambda l: starts_with(l, chr(9) || 'at '))[1] AS frame FROM x)
SELECT error_type, coalesce(string_split(substr(cause, 12), ':')[1], error_type) AS root_type, substr(frame, 5) AS top_frame,
  count(DISTINCT event_id) AS n_events, count(DISTINCT message_template) AS n_templates, min(ts) AS first_ts, max(ts) AS last_ts
FROM s GROUP BY ALL"""
FAILURE_PRECURSORS_SQL = """WITH e AS (SELECT DISTINCT event_id, ts, level, message_template, properties_json ->> '$.node' AS node
  FROM log_events WHERE json_type(properties_json, '$.node') = 'VARCHAR'),
f AS (SELECT DISTINCT node, ts AS failed_at FROM e WHERE level IN ('Error', 'Fatal')),
n AS (SELECT e.*, coalesce(failed_at <= ts + INTERVAL 10 MINUTE, false) AS followed
  FROM e ASOF LEFT JOIN f ON e.node = f.node AND e.ts < f.failed_at),
t AS (SELECT message_template, count(*) AS n_events, count_if(followed) AS n_followed FROM n GROUP BY 1)
SELECT message_template, n_events, CAST(n_followed AS BIGINT), n_followed / n_events AS followed_share,
  n_followed / n_events / nullif((SELECT sum(n_followed) / sum(n_events) FROM t), 0) AS lift
FROM t WHERE n_events > 10"""
