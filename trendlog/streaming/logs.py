"""Streams of log events and raw logging calls.

Every operator of the batch jobs is a per-row expression, so the same code
binds, formats and routes a stream. What differs is the sink:

* the daily archive is Spark's file sink, which commits a micro-batch's
  files together with its offsets, so files are written exactly once across
  restarts;
* delivery and routing run inside ``foreachBatch``: each micro-batch is
  cached once, every route is written to a folder named by the batch id (a
  retried batch rewrites the same folder), and log-server posts are at least
  once with a stable batch key;
* the live level filter re-reads the level-change table for every
  micro-batch, so a change applies to later batches without a restart.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlog.operators import delivery as delivery_ops
from trendlog.operators import events as event_ops
from trendlog.operators.templates import bind_events
from trendlog.sinks import http
from trendlog.sinks.log_files import with_log_date
from trendlog.sinks.routes import Route, route_events
from trendlog.sources.tables import LOG_CALLS, LOG_EVENTS
from trendlog.streaming.runner import batch_folder, start, write_batch


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log events as a stream of Parquet files with the declared event schema."""
    reader = spark.readStream.schema(LOG_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_call_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw logging calls as a stream with the declared call schema."""
    reader = spark.readStream.schema(LOG_CALLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_binding(calls: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                  interval: str = "10 seconds"):
    """Bind calls into events continuously; the file sink writes each batch once."""
    events = bind_events(calls.withColumnRenamed("call_id", "event_id")).select(
        "event_id", "ts", "level", "message_template", "exception", "properties_json"
    )
    return start(events.writeStream.format("parquet").option("path", output), checkpoint, interval, available_now)


def start_archive(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                  interval: str = "10 seconds", max_rows_per_file: int = 100_000):
    """Append formatted lines to day folders (``log_date=...``) exactly once.

    ``lines`` needs ``log_date`` and ``line``.
    """
    writer = (
        lines.select("log_date", F.col("line").alias("value"))
        .writeStream.format("text")
        .option("path", output)
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("log_date")
    )
    return start(writer, checkpoint, interval, available_now)


class LogServerBatches:
    """``foreachBatch`` handler posting a micro-batch of events to the log server.

    Oversize events go to a quarantine folder with their size; the rest are
    packed into bodies of at most 1,000 events by event time and posted with
    a stable key. The ids of delivered events are recorded per batch, as listed
    beside the bodies that were posted.
    """

    def __init__(self, root: str, url: str, transport=http.http_transport, api_key: str | None = None,
                 limit: int = delivery_ops.DEFAULT_BODY_LIMIT):
        self.root = root
        self.url = url
        self.transport = transport
        self.api_key = api_key
        self.limit = limit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        flagged, kept, rejected = delivery_ops.split_oversize(batch, self.limit)
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(flagged.where(~F.col("kept")).select("event_id", "ts", "level", "json_bytes"),
                        f"{self.root}/rejected", batch_id)
            assigned = delivery_ops.assign_batches(flagged.where(F.col("kept")))
            bodies = delivery_ops.batch_bodies(assigned, ids_col="event_ids").withColumn(
                "batch_key", F.concat(F.lit(f"{batch_id}-"), F.col("batch_key"))
            )
            write_batch(bodies, f"{self.root}/bodies", batch_id)
            stored = batch.sparkSession.read.parquet(batch_folder(f"{self.root}/bodies", batch_id))
            receipts = http.deliver_batches(stored, self.url, self.transport, self.api_key)
            write_batch(receipts, f"{self.root}/receipts", batch_id)
            delivered = stored.select(F.explode("event_ids").alias("event_id"), "bucket_start", "batch_no")
            write_batch(delivered, f"{self.root}/delivered", batch_id)
        finally:
            flagged.unpersist()


class RouteBatches:
    """``foreachBatch`` handler sending each micro-batch to every route once.

    Each route writes to ``root/route=<name>/batch_id=<id>``; all routes are
    tried before any failure is raised.
    """

    def __init__(self, root: str, routes: list[tuple[str, str]], transform=None):
        self.root = root
        self.routes = routes
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def sink_for(name: str):
            def write(df: DataFrame, _route: str) -> None:
                write_batch(df, f"{self.root}/route={name}", batch_id)

            return write

        routes = [Route(name, level, sink_for(name), self.transform) for name, level in self.routes]
        route_events(batch, routes)


class LiveLevelFilter:
    """``foreachBatch`` handler keeping events at or above the level in force.

    The change table is read again for every micro-batch.
    """

    def __init__(self, changes_path: str, output: str, default: str = "Information"):
        self.changes_path = changes_path
        self.output = output
        self.default = default

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changes = batch.sparkSession.read.parquet(self.changes_path)
        kept = event_ops.live_level_filter(batch, changes, self.default)
        write_batch(kept.select("event_id", "ts", "level", "min_level"), self.output, batch_id)


def dedupe_stream(events: DataFrame, watermark: str | None = None) -> DataFrame:
    """Drop re-delivered events, also when the copy arrives in a later micro-batch.

    Without a watermark every id seen is kept in state; with one, ids older
    than the watermark are forgotten and state stays bounded.
    """
    if watermark:
        return events.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["event_id"])
    return events.dropDuplicates(["event_id"])


def with_archive_date(events: DataFrame) -> DataFrame:
    """Add the UTC ``log_date`` of each event."""
    return with_log_date(events)
