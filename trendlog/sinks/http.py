"""HTTP delivery of JSON bodies: log batches and dashboard leaderboards.

A transport is any picklable callable ``transport(url, body_bytes, headers)``
returning the reply's status code. ``http_transport`` posts with the standard
library; tests pass a callable that records bodies instead, so no server or
port is needed. A non-2xx status raises, which fails the Spark task; Spark
then retries it, so delivery is at least once and every body carries a stable
batch key for the receiver to drop repeats.
"""

from __future__ import annotations

import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame

API_KEY_HEADER = "X-Api-Key"
DEFAULT_LOG_SERVER_URL = "http://localhost:8081/api/events"
BATCH_KEY_HEADER = "Idempotency-Key"


class DeliveryError(RuntimeError):
    """The receiver answered with a status outside 2xx."""


def http_transport(url: str, body: bytes, headers: dict) -> int:
    """POST ``body`` to ``url`` and return the status code."""
    request = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        with urllib.request.urlopen(request, timeout=30) as reply:
            return reply.status
    except urllib.error.HTTPError as err:
        return err.code


def accept_all(url: str, body: bytes, headers: dict) -> int:
    """A transport that accepts every body without sending it anywhere."""
    return 202


def post_body(transport, url: str, body: str, headers: dict) -> int:
    """Send one body; raise ``DeliveryError`` on a non-2xx reply."""
    status = transport(url, body.encode("utf-8"), headers)
    if not 200 <= int(status) < 300:
        raise DeliveryError(f"{url} answered {status} for batch {headers.get(BATCH_KEY_HEADER)}")
    return int(status)


RECEIPT_SCHEMA = "bucket_start timestamp, batch_no int, n_events int, body_bytes long, status int"


def deliver_batches(bodies: DataFrame, url: str, transport=http_transport, api_key: str | None = None) -> DataFrame:
    """Post every batch body from the executors; return one receipt per body.

    ``bodies`` needs ``bucket_start, batch_no, n_events, batch_key, body``.
    The returned DataFrame is lazy: each evaluation posts again, so write it
    out once (as ``deliver_and_record`` does).
    """

    def send(frames):
        for frame in frames:
            rows = []
            for rec in frame.itertuples(index=False):
                headers = {"Content-Type": "application/json", BATCH_KEY_HEADER: rec.batch_key}
                if api_key:
                    headers[API_KEY_HEADER] = api_key
                status = post_body(transport, url, rec.body, headers)
                rows.append((rec.bucket_start, rec.batch_no, rec.n_events, len(rec.body.encode("utf-8")), status))
            yield pd.DataFrame(rows, columns=["bucket_start", "batch_no", "n_events", "body_bytes", "status"])

    cols = bodies.select("bucket_start", "batch_no", "n_events", "batch_key", "body")
    return cols.mapInPandas(send, RECEIPT_SCHEMA)


def deliver_and_record(bodies: DataFrame, url: str, receipts_path: str, transport=http_transport,
                       api_key: str | None = None) -> DataFrame:
    """Deliver every body once and store the receipts; return them read back."""
    deliver_batches(bodies, url, transport, api_key).write.mode("errorifexists").parquet(receipts_path)
    return bodies.sparkSession.read.parquet(receipts_path)
