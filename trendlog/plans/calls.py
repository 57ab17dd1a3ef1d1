"""Raw logging calls processed the way the logger does, as one batch job.

The order is: the minimum-level check (before any parsing, so dropped calls
cost nothing), binding the template's holes to the arguments, enrichment
with the source context, and the fan-out to the sinks, each with its own
minimum level. A failing sink does not stop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlog.functions.json import add_absent, parse_props, props_json, variant_of
from trendlog.operators import delivery as delivery_ops
from trendlog.operators import events as event_ops
from trendlog.operators import export
from trendlog.operators.templates import bind_events
from trendlog.session import new_work_dir
from trendlog.sinks import http, log_files
from trendlog.sinks.routes import Route, route_events
from trendlog.sources.tables import read_table

MIN_LEVEL = "Information"
# Each sink's own minimum level: the archive keeps everything that passed the
# logger's check, the log server only warnings and worse.
SINK_LEVELS = {"archive": "Information", "server": "Warning"}
LOG_SERVER_URL = http.DEFAULT_LOG_SERVER_URL
EVENT_COLUMNS = ["event_id", "ts", "level", "message_template", "exception", "properties_json"]


def process_calls(calls: DataFrame, min_level: str = MIN_LEVEL) -> DataFrame:
    """Level check, binding and source-context enrichment of raw calls."""
    passed = event_ops.filter_min_level(calls, min_level)
    bound = bind_events(passed.withColumnRenamed("call_id", "event_id"))
    context = F.when(
        F.col("logger").isNotNull(), F.create_map(F.lit("SourceContext"), variant_of(F.col("logger")))
    ).otherwise(F.create_map().cast("map<string,variant>"))
    enriched = props_json(add_absent(parse_props(F.col("properties_json")), context))
    return bound.withColumn("properties_json", enriched).select(*EVENT_COLUMNS)


def archive_sink(path: str):
    """Sink writing events as daily text files in the default layout."""

    def write(df: DataFrame, _name: str) -> None:
        lines = log_files.with_log_date(export.format_log_lines(df, export.FILE_LAYOUT))
        log_files.write_daily_archive(lines, path)

    return write


def server_sink(root: str, url: str, transport):
    """Sink posting events to the log server in bounded batches."""

    def write(df: DataFrame, _name: str) -> None:
        flagged, _kept, _rejected = delivery_ops.split_oversize(df)
        # The JSON of each event is made once; rejects and batches read it back.
        flagged.select("event_id", "ts", "json", "json_bytes", "kept").write.parquet(f"{root}/flagged")
        stored_json = df.sparkSession.read.parquet(f"{root}/flagged")
        stored_json.where(~F.col("kept")).select("event_id", "json_bytes").write.parquet(f"{root}/rejected")
        bodies = delivery_ops.batch_bodies(delivery_ops.assign_batches(stored_json.where(F.col("kept"))))
        bodies.write.parquet(f"{root}/bodies")
        stored = df.sparkSession.read.parquet(f"{root}/bodies")
        http.deliver_and_record(stored, url, f"{root}/receipts", transport)

    return write


def log_call_processing(spark: SparkSession, data_dir: str, transport=http.accept_all) -> DataFrame:
    """Process every raw call, store the events and fan them out to both sinks."""
    root = new_work_dir(spark, "log-calls")
    calls = read_table(spark, data_dir, "log_calls")
    process_calls(calls).write.parquet(f"{root}/events")
    events = spark.read.parquet(f"{root}/events")
    routes = [
        Route("archive", SINK_LEVELS["archive"], archive_sink(f"{root}/archive")),
        Route("server", SINK_LEVELS["server"], server_sink(f"{root}/server", LOG_SERVER_URL, transport)),
    ]
    route_events(events, routes)
    return events
