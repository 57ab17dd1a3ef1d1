"""Jobs that export log events and ship them: JSON lines, text lines, batches, routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlog.operators import delivery as ops
from trendlog.operators import export
from trendlog.session import new_work_dir
from trendlog.sinks import http
from trendlog.sinks.routes import Route, parquet_sink, route_events as send_to_routes
from trendlog.sources.tables import read_table

# Where the jobs post; with the default transport nothing leaves the cluster.
LOG_SERVER_URL = http.DEFAULT_LOG_SERVER_URL
BODY_LIMIT = 8192
ROUTES = [("archive", "Information"), ("server", "Warning"), ("alerts", "Error")]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events")


def to_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as one compact JSON line."""
    return export.to_json_events(_events(spark, data_dir)).select("event_id", "json")


def to_json_with_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as one JSON line that carries its rendered message."""
    return export.to_json_events(_events(spark, data_dir), with_message=True).select("event_id", "json")


def format_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as text in the archive file layout."""
    return export.format_log_lines(_events(spark, data_dir), export.FILE_LAYOUT).select("event_id", "line")


def console_log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event as one readable console line."""
    lines = export.format_log_lines(_events(spark, data_dir), export.CONSOLE_LAYOUT)
    return lines.select("event_id", "ts", "level", "line")


def split_oversize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's JSON size and whether it fits the 8,192-byte limit."""
    flagged, _kept, _rejected = ops.split_oversize(_events(spark, data_dir), BODY_LIMIT)
    return flagged.select("event_id", "json_bytes", "kept")


def batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery batches of all events: 2-second buckets, at most 1,000 each."""
    assigned = ops.assign_batches(_events(spark, data_dir).select("event_id", "ts"))
    return ops.batch_summaries(assigned)


def _store_bodies(bodies: DataFrame, path: str) -> DataFrame:
    # Bodies are stored before they are posted, so a retried post sends the
    # same content under the same batch key.
    bodies.write.parquet(path)
    return bodies.sparkSession.read.parquet(path)


def post_in_batches(with_json: DataFrame, root: str, transport=http.accept_all,
                    url: str = LOG_SERVER_URL, api_key: str | None = None) -> DataFrame:
    """Post events (``event_id, ts, json``) in batches of at most 1,000; return the stored receipts."""
    bodies = _store_bodies(ops.batch_bodies(ops.assign_batches(with_json)), f"{root}/bodies")
    return http.deliver_and_record(bodies, url, f"{root}/receipts", transport, api_key)


def deliver_log_batches(spark: SparkSession, data_dir: str, transport=http.accept_all,
                        url: str = LOG_SERVER_URL, api_key: str | None = None) -> DataFrame:
    """Post every batch of all events once and return the delivery receipts."""
    with_json = export.to_json_events(_events(spark, data_dir)).select("event_id", "ts", "json")
    receipts = post_in_batches(with_json, new_work_dir(spark, "deliveries"), transport, url, api_key)
    return receipts.select("bucket_start", "batch_no", "n_events", "body_bytes")


def log_server_delivery(spark: SparkSession, data_dir: str, transport=http.accept_all,
                        url: str = LOG_SERVER_URL, api_key: str | None = None) -> DataFrame:
    """Reject oversize events, batch and post the rest; return the batches sent.

    Rejected events are written, with their size, to a quarantine table.
    """
    flagged, _kept, _rejected = ops.split_oversize(_events(spark, data_dir), BODY_LIMIT)
    root = new_work_dir(spark, "log-server")
    # Each event's JSON is made once and stored; both outputs read it back.
    flagged.select("event_id", "ts", "level", "json", "json_bytes", "kept").write.parquet(f"{root}/flagged")
    stored = spark.read.parquet(f"{root}/flagged")
    stored.where(~F.col("kept")).select("event_id", "ts", "level", "json_bytes").write.parquet(f"{root}/rejected")
    kept = stored.where(F.col("kept"))
    bodies = _store_bodies(ops.batch_bodies(ops.assign_batches(kept)), f"{root}/bodies")
    http.deliver_and_record(bodies, url, f"{root}/receipts", transport, api_key)
    return bodies.select("bucket_start", "batch_no", "n_events", "first_event_id", "last_event_id")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send events to the archive, server and alert routes; return what each got."""
    root = new_work_dir(spark, "routes")
    sink = parquet_sink(root)
    routes = [Route(name, level, sink, lambda df: df.select("event_id")) for name, level in ROUTES]
    send_to_routes(_events(spark, data_dir).select("event_id", "level"), routes)
    return spark.read.parquet(root).select(F.col("route"), "event_id")


ROUTED_EVENTS_SQL = """SELECT route, event_id FROM log_events JOIN (VALUES
  ('archive', 'Information'), ('archive', 'Warning'), ('archive', 'Error'), ('archive', 'Fatal'),
  ('server', 'Warning'), ('server', 'Error'), ('server', 'Fatal'),
  ('alerts', 'Error'), ('alerts', 'Fatal')) r(route, lvl) ON level = lvl"""
BATCHES_SQL = """WITH b AS (
  SELECT event_id, ts, make_timestamp(CAST(floor(epoch_us(ts) / 2000000) * 2000000 AS BIGINT)) AS bucket_start
  FROM log_events),
n AS (SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY ts, event_id) AS rn FROM b)
SELECT bucket_start, CAST((rn - 1) // 1000 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS n_events,
  arg_min(event_id, rn) AS first_event_id, arg_max(event_id, rn) AS last_event_id
FROM n GROUP BY bucket_start, (rn - 1) // 1000"""
