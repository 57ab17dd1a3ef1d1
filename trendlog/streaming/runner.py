"""Starting and finishing streaming queries.

Production runs use a processing-time trigger (10 seconds, the interval of
the trending job) and run until stopped; a checkpoint folder on shared
storage keeps offsets and state, so a restart resumes where the last
committed micro-batch ended, neither losing nor repeating input. Tests and
one-off backfills use ``available_now``, which processes what is there in
one or more micro-batches and stops.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

# Rows that came behind the watermark and were left out.
DROPPED = "dropped"

DEFAULT_INTERVAL = "10 seconds"


def start(writer: DataStreamWriter, checkpoint: str, interval: str = DEFAULT_INTERVAL,
          available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and trigger."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    if name:
        w = w.queryName(name)
    return w.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to terminate and raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


class ProgressTotals(StreamingQueryListener):
    """Adds up what streams report, over all of their micro-batches.

    A query itself remembers its last 100 micro-batches only. Use as a context
    around starting and running a query::

        with ProgressTotals(spark) as totals:
            query = run_to_end(start(...))
            dropped = totals.of(query)[DROPPED]
    """

    def __init__(self, spark: SparkSession):
        self._streams = spark.streams
        self._totals: dict[str, Counter] = defaultdict(Counter)
        self._ended: dict[str, Event] = defaultdict(Event)

    def __enter__(self) -> ProgressTotals:
        self._streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        self._streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        totals = self._totals[str(event.progress.runId)]
        for name, metrics in event.progress.observedMetrics.items():
            totals.update({f"{name}.{key}": value for key, value in metrics.asDict().items()})
        totals[DROPPED] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def of(self, query: StreamingQuery, wait_seconds: float = 60) -> Counter:
        """Totals of a finished query: ``metrics.column`` for each observed metric, and ``DROPPED`` rows."""
        if not self._ended[str(query.runId)].wait(wait_seconds):
            raise RuntimeError(f"no report that streaming query {query.id} ended within {wait_seconds} seconds")
        return self._totals[str(query.runId)]


def batch_folder(root: str, batch_id: int) -> str:
    """The folder of one micro-batch's output; rewriting it on a retry is idempotent."""
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write a micro-batch's rows to its own folder, replacing a partial earlier try."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))
