"""Jobs over stored log events: filtering, enrichment, validation and catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlog.functions.levels import levels_at_or_above
from trendlog.operators import events as ops
from trendlog.session import new_work_dir
from trendlog.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "ts", "level", "message_template", "exception", "properties_json", "scopes_json"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events")


def filter_min_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events at Information or above, unchanged."""
    return ops.filter_min_level(_events(spark, data_dir), "Information").select(*EVENT_COLUMNS)


def live_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events at or above the minimum level in force when they happened."""
    events = _events(spark, data_dir).select("event_id", "ts", "level")
    changes = read_table(spark, data_dir, "level_changes")
    return ops.live_level_filter(events, changes).select("event_id", "ts", "level", "min_level")


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning-or-worse events of node wrk-017."""
    events = _events(spark, data_dir)
    kept = ops.filter_events(
        events,
        ops.level_in(levels_at_or_above("Warning")),
        ops.property_is_string("node", "wrk-017"),
    )
    return kept.select("event_id", "ts", "level", "message_template")


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with Environment and SourceContext added where absent."""
    events = _events(spark, data_dir).select("event_id", "properties_json")
    return ops.enrich_events(events, {"Environment": "prod", "SourceContext": "unknown"})


def enrich_node_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their node's rack and zone added where absent."""
    events = _events(spark, data_dir).select("event_id", "properties_json")
    nodes = read_table(spark, data_dir, "cluster_nodes")
    return ops.enrich_node_context(events, nodes).select("event_id", "properties_json")


def enrich_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their context scopes merged into their properties."""
    events = _events(spark, data_dir).select("event_id", "properties_json", "scopes_json")
    return ops.enrich_scoped(events).select("event_id", "properties_json")


def edit_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with Environment set to prod and ThreadId removed."""
    events = _events(spark, data_dir).select("event_id", "properties_json")
    return ops.edit_properties(events, {"Environment": "prod"}, ["ThreadId"])


def dedupe_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id."""
    return ops.dedupe_events(_events(spark, data_dir)).select(*EVENT_COLUMNS)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per level with the level's severity ordinal."""
    return ops.level_counts(_events(spark, data_dir).select("level"))


def level_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width labels of every level name in use."""
    return ops.level_abbreviations(_events(spark, data_dir).select("level"))


def property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property name with its volume, null count and JSON kinds."""
    return ops.property_catalog(_events(spark, data_dir).select("properties_json"))


def expand_event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property of every event as a name and a readable value."""
    return ops.expand_properties(_events(spark, data_dir), ["event_id"])


def limit_property_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with property values nested deeper than 10 nulled."""
    events = _events(spark, data_dir).select("event_id", "properties_json")
    return ops.limit_property_depth(events, 10)


def ingest_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw events, store valid ones and quarantine the rest.

    One pass over the events writes both tables under a new folder of the
    work root: valid rows to ``table=events``, invalid ones with their reason
    to ``table=quarantine``. The returned verdicts are read back from there.
    """
    checked = ops.validate_events(_events(spark, data_dir))
    root = new_work_dir(spark, "ingest")
    table = F.when(F.col("valid"), F.lit("events")).otherwise(F.lit("quarantine")).alias("table")
    checked.select(*EVENT_COLUMNS, "reason", table).write.partitionBy("table").parquet(root)
    schema = "event_id long, reason string, table string"
    stored = spark.read.schema(schema).parquet(root)
    return stored.select("event_id", (F.col("table") == F.lit("events")).alias("valid"), "reason")


_LEVEL_ORDINAL_SQL = """CASE level WHEN 'Verbose' THEN 0 WHEN 'Debug' THEN 1 WHEN 'Information' THEN 2
  WHEN 'Warning' THEN 3 WHEN 'Error' THEN 4 WHEN 'Fatal' THEN 5 END"""

EVENTS_AT_INFORMATION_OR_ABOVE_SQL = (
    "SELECT event_id, ts, level, message_template, exception, properties_json, scopes_json FROM log_events "
    "WHERE level IN ('Information', 'Warning', 'Error', 'Fatal')"
)
EVENTS_PER_LEVEL_SQL = (
    f"SELECT level, CAST({_LEVEL_ORDINAL_SQL} AS INTEGER) AS ordinal, CAST(count(*) AS BIGINT) AS n_events "
    "FROM log_events GROUP BY level"
)
WRK017_WARNINGS_SQL = """SELECT event_id, ts, level, message_template FROM log_events
WHERE level IN ('Warning', 'Error', 'Fatal')
  AND json_valid(properties_json) AND json_type(properties_json) = 'OBJECT'
  AND json_type(properties_json, '$."node"') = 'VARCHAR'
  AND (properties_json ->> '$."node"') = 'wrk-017'"""
EVENTS_IN_FORCE_LEVEL_SQL = f"""WITH c AS (
  SELECT changed_at, lead(changed_at) OVER (ORDER BY changed_at) AS next_at, min_level FROM level_changes),
e AS (
  SELECT e.event_id, e.ts, e.level,
         coalesce((SELECT c.min_level FROM c WHERE c.changed_at <= e.ts
                   AND (c.next_at IS NULL OR e.ts < c.next_at)), 'Information') AS min_level
  FROM log_events e)
SELECT event_id, ts, level, min_level FROM e
WHERE {_LEVEL_ORDINAL_SQL} >= (CASE min_level WHEN 'Verbose' THEN 0 WHEN 'Debug' THEN 1 WHEN 'Information' THEN 2
  WHEN 'Warning' THEN 3 WHEN 'Error' THEN 4 WHEN 'Fatal' THEN 5 END)"""
DISTINCT_EVENTS_SQL = (
    "SELECT DISTINCT event_id, ts, level, message_template, exception, properties_json, scopes_json FROM log_events"
)
LEVEL_LABELS_SQL = """SELECT level, w1, w2, w3, w4, upper(w3) AS w3_upper, lower(w4) AS w4_lower,
  CASE WHEN length(level) > 8 THEN left(level, 8) ELSE lpad(level, 8, ' ') END AS w8
FROM (SELECT DISTINCT level FROM log_events) JOIN (VALUES
  ('Verbose', 'V', 'Vb', 'Vrb', 'Verb'), ('Debug', 'D', 'De', 'Dbg', 'Dbug'),
  ('Information', 'I', 'In', 'Inf', 'Info'), ('Warning', 'W', 'Wn', 'Wrn', 'Warn'),
  ('Error', 'E', 'Er', 'Err', 'Eror'), ('Fatal', 'F', 'Fa', 'Ftl', 'Fatl')) t(name, w1, w2, w3, w4)
  ON level = name"""
PROPERTY_CATALOG_SQL = """WITH t AS (
  SELECT j.key AS name, CASE j.type WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
  FROM log_events, json_each(properties_json) j
  WHERE properties_json IS NOT NULL AND json_type(properties_json) = 'OBJECT')
SELECT name, CAST(count(*) AS BIGINT) AS n_events, CAST(count(*) FILTER (WHERE kind = 'null') AS BIGINT) AS n_null,
  list_sort(list(DISTINCT kind)) AS kinds
FROM t GROUP BY name"""
