"""Jobs over message templates and raw logging calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlog.operators import templates as ops
from trendlog.sources.tables import read_table

BOUND_COLUMNS = ["event_id", "ts", "level", "message_template", "exception", "properties_json"]


def template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct template of the event table with its volume and holes."""
    events = read_table(spark, data_dir, "log_events").select("message_template")
    return ops.template_catalog(events)


def bind_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw logging calls bound into events."""
    calls = read_table(spark, data_dir, "log_calls").withColumnRenamed("call_id", "event_id")
    return ops.bind_events(calls).select(*BOUND_COLUMNS)


def audit_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty logging calls per template and issue."""
    calls = read_table(spark, data_dir, "log_calls").select("message_template", "args_json")
    return ops.audit_templates(calls)


def render_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its rendered message."""
    events = read_table(spark, data_dir, "log_events").select(
        "event_id", "ts", "level", "message_template", "properties_json"
    )
    return ops.render_messages(events)


def unstructured_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patterns of messages whose values are baked into the text: calls that should use a template."""
    return ops.unstructured_messages(read_table(spark, data_dir, "log_events"))


def log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures of every number that a message template carries."""
    return ops.log_metrics(read_table(spark, data_dir, "log_events").select("event_id", "ts", "message_template", "properties_json"))


# A DuckDB statement of the catalog, with the same token and hole patterns.
TEMPLATE_CATALOG_SQL = r"""WITH t AS (
  SELECT message_template, CAST(count(*) AS BIGINT) AS n_events FROM log_events GROUP BY message_template),
h AS (
  SELECT message_template, n_events,
    list_transform(
      list_filter(regexp_extract_all(message_template, '\{[\p{L}\p{Nd}_@$,.!?:; -]*\}|\}\}|[^{}]+|[{}]'),
        lambda x: regexp_full_match(x, '\{([@$]?)([\p{L}\p{Nd}_]+)(?:,(-?0*[1-9][0-9]*))?(?::([\p{L}\p{Nd},.!?:; -]*))?\}')),
      lambda x: regexp_extract(x, '\{([@$]?)([\p{L}\p{Nd}_]+)', 2)) AS names
  FROM t)
SELECT message_template, n_events, names, CAST(len(names) AS INTEGER) AS n_holes,
  len(names) > 0 AND len(list_filter(names, lambda n: NOT regexp_full_match(n, '[0-9]+'))) = 0 AS positional
FROM h"""
UNSTRUCTURED_MESSAGES_SQL = r"""WITH t AS (
  SELECT message_template, count(DISTINCT event_id) AS n FROM log_events GROUP BY 1),
h AS (SELECT * FROM t WHERE len(list_filter(
  regexp_extract_all(message_template, '\{[\p{L}\p{Nd}_@$,.!?:; -]*\}|\}\}|[^{}]+|[{}]'),
  lambda x: regexp_full_match(x, '\{([@$]?)([\p{L}\p{Nd}_]+)(?:,(-?0*[1-9][0-9]*))?(?::([\p{L}\p{Nd},.!?:; -]*))?\}'))) = 0),
m AS (SELECT *, array_to_string(list_transform(string_split(message_template, ' '),
  lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '<*>' ELSE w END), ' ') AS pattern FROM h)
SELECT pattern, CAST(sum(n) AS BIGINT) AS n_events, count(*) AS n_messages, min(message_template) AS example
FROM m WHERE regexp_matches(message_template, '[0-9]') GROUP BY pattern HAVING count(*) >= 2"""
# Daily figures but for the percentile, which the job estimates.
LOG_METRICS_SQL = r"""WITH e AS (SELECT DISTINCT event_id, ts, message_template, properties_json AS p FROM log_events WHERE json_type(properties_json) = 'OBJECT'),
h AS (SELECT message_template, unnest(list_distinct(list_transform(
      list_filter(regexp_extract_all(message_template, '\{[\p{L}\p{Nd}_@$,.!?:; -]*\}|\}\}|[^{}]+|[{}]'),
        lambda x: regexp_full_match(x, '\{([@$]?)([\p{L}\p{Nd}_]+)(?:,(-?0*[1-9][0-9]*))?(?::([\p{L}\p{Nd},.!?:; -]*))?\}')),
      lambda x: regexp_extract(x, '\{([@$]?)([\p{L}\p{Nd}_]+)', 2)))) AS name
  FROM (SELECT DISTINCT message_template FROM e)),
v AS (SELECT message_template, name, CAST(ts AS DATE) AS day, json_extract(p, '$."' || name || '"') AS value FROM e JOIN h USING (message_template))
SELECT message_template, name, day, count(*) AS n_values, min(CAST(value AS DOUBLE)) AS min_value, max(CAST(value AS DOUBLE)) AS max_value,
  avg(CAST(value AS DOUBLE)) AS mean_value
FROM v WHERE json_type(value) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') GROUP BY ALL"""
