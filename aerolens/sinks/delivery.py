"""Delivering notification payloads to a receiver.

A receiver takes one micro-batch of ``(partition, offset, payload,
delivery_key)`` rows. ``WebhookReceiver`` posts each payload as one JSON
request from the executors, a bounded number of senders at a time;
``OutboxReceiver`` writes the payloads to a folder, one sub-folder per batch,
for dry runs and audits. Both are safe to re-run for a batch: the webhook
carries an idempotency key and the outbox replaces the batch's folder.
"""

from __future__ import annotations

import functools
import json
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

# (url, body, headers, timeout) -> (status, retry_after_seconds or None)
Transport = Callable[[str, bytes, dict, float], tuple[int, float | None]]


class DeliveryError(RuntimeError):
    """A payload was refused or kept failing after the allowed retries."""


def http_post(url: str, body: bytes, headers: dict, timeout: float) -> tuple[int, float | None]:
    """POST ``body``; return the status and any Retry-After delay in seconds."""
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, None
    except urllib.error.HTTPError as err:
        after = err.headers.get("Retry-After") if err.headers else None
        try:
            delay = float(after) if after is not None else None
        except ValueError:
            delay = None
        return err.code, delay
    except (urllib.error.URLError, TimeoutError, ConnectionError):
        return 503, None


def retryable(status: int) -> bool:
    """Rate limiting and server errors are retried; other failures are final."""
    return status == 429 or 500 <= status <= 599


def send_one(
    url: str,
    body: bytes,
    key: str,
    transport: Transport,
    max_retries: int,
    backoff_s: float,
    timeout_s: float,
    headers: dict | None = None,
) -> int:
    """Send one payload with bounded retries; return the 2xx status or raise."""
    hdrs = {"Content-Type": "application/json", "Idempotency-Key": key, **(headers or {})}
    attempt = 0
    while True:
        status, retry_after = transport(url, body, hdrs, timeout_s)
        if 200 <= status <= 299:
            return status
        if not retryable(status) or attempt >= max_retries:
            raise DeliveryError(f"receiver answered {status} after {attempt + 1} attempt(s)")
        # The receiver's own wait is kept in full; sending sooner would only use up the retries.
        time.sleep(retry_after if retry_after is not None else min(backoff_s * (2**attempt), 60.0))
        attempt += 1


def _send_partition(rows: Iterable, url: str, transport: Transport, max_retries: int, backoff_s: float,
                    timeout_s: float, headers: dict | None) -> None:
    for row in rows:
        send_one(url, row["payload"].encode("utf-8"), row["delivery_key"], transport, max_retries, backoff_s,
                 timeout_s, headers)


def _send_batches(batches, url: str, transport: Transport, max_retries: int, backoff_s: float, timeout_s: float,
                  headers: dict | None):
    """Send each row of each Arrow batch; yield the accepted rows with their status."""
    import pandas as pd

    for pdf in batches:
        statuses = [
            send_one(url, p.encode("utf-8"), k, transport, max_retries, backoff_s, timeout_s, headers)
            for p, k in zip(pdf["payload"], pdf["delivery_key"])
        ]
        yield pd.DataFrame({"partition": pdf["partition"], "offset": pdf["offset"], "payload": pdf["payload"],
                            "delivery_key": pdf["delivery_key"], "status": pd.Series(statuses, dtype="int32")})


class WebhookReceiver:
    """POST each payload as ``application/json`` from the executors.

    Only 2xx answers count as delivered. 429 and 5xx are retried up to
    ``max_retries`` times with exponential back-off (or the server's
    Retry-After); anything else, or running out of retries, fails the task and
    so the micro-batch, which is then re-run from the checkpoint. At most
    ``max_senders`` tasks post at the same time, which bounds the request rate.
    With ``log_to`` every accepted notification is also recorded as
    (partition, offset, payload, delivery_key, status) under
    ``<log_to>/batch=<id>``, replaced if the batch is re-run.
    """

    def __init__(self, url: str, max_senders: int = 4, max_retries: int = 5, backoff_s: float = 0.5,
                 timeout_s: float = 10.0, headers: dict | None = None, transport: Transport | None = None,
                 log_to: str | None = None):
        self.url = url
        self.max_senders = max_senders
        self.max_retries = max_retries
        self.backoff_s = backoff_s
        self.timeout_s = timeout_s
        self.headers = headers
        self.transport = transport or http_post
        self.log_to = log_to.rstrip("/") if log_to else None

    def _options(self) -> dict:
        return dict(url=self.url, transport=self.transport, max_retries=self.max_retries, backoff_s=self.backoff_s,
                    timeout_s=self.timeout_s, headers=self.headers)

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("partition", "offset", "payload", "delivery_key")
        # Hash placement keeps a retried batch's split identical; positions differ even where keys are equal.
        rows = rows.repartition(self.max_senders, "partition", "offset")
        if self.log_to is None:
            rows.foreachPartition(functools.partial(_send_partition, **self._options()))
            return
        sent = rows.mapInPandas(
            functools.partial(_send_batches, **self._options()),
            "partition int, offset bigint, payload string, delivery_key string, status int",
        )
        sent.write.mode("overwrite").parquet(f"{self.log_to}/batch={batch_id}")


def _try_batches(batches, url: str, transport: Transport, max_retries: int, backoff_s: float, timeout_s: float,
                 headers: dict | None):
    """Send each row of each Arrow batch; yield all rows with their status, null for those refused."""
    import pyarrow as pa

    for batch in batches:
        statuses = []
        for payload, key in zip(batch.column("payload").to_pylist(), batch.column("delivery_key").to_pylist()):
            try:
                statuses.append(send_one(url, payload.encode("utf-8"), key, transport, max_retries, backoff_s, timeout_s, headers))
            except DeliveryError:
                statuses.append(None)
        columns = [*batch.columns, pa.array(statuses, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "status"])


class LedgerReceiver(WebhookReceiver):
    """POST each delivery key once, with a lasting record of what was accepted.

    Rows need ``payload`` and ``delivery_key``; all their columns are recorded
    in the ledger, a Parquet table at ``log_to``. Rows whose key it holds are
    not sent again, whichever batch they come in, and of rows with equal keys
    one is sent. A refused notification fails the batch only when all others
    have been tried and recorded, so the next run sends just the rest. Only what
    a task had sent when its executor was lost is sent twice, with the same
    idempotency key.
    """

    def __init__(self, url: str, log_to: str, **options):
        super().__init__(url, log_to=log_to, **options)

    def accepted(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The ledger's accepted notifications, in the columns of ``schema``."""
        whole = StructType([*schema.fields, StructField("status", IntegerType())])
        try:
            return spark.read.schema(whole).parquet(self.log_to).where("status is not null").select(*schema.names)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        keys = batch.select("delivery_key")
        # The ledger is long and a batch short: only the ledger's keys that the batch has take part in the join.
        known = self.accepted(batch.sparkSession, keys.schema).join(keys.distinct(), "delivery_key", "left_semi")
        rest = batch.dropDuplicates(["delivery_key"]).join(known, "delivery_key", "left_anti").select(*batch.columns)
        rest = rest.repartition(self.max_senders, "delivery_key")
        tried = StructType([*batch.schema.fields, StructField("status", IntegerType())])
        attempt = f"{self.log_to}/attempt={batch_id}-{uuid.uuid4().hex[:12]}"
        rest.mapInArrow(functools.partial(_try_batches, **self._options()), tried).write.parquet(attempt)
        batch.unpersist()
        refused = batch.sparkSession.read.schema(tried).parquet(attempt).where("status is null").count()
        if refused:
            raise DeliveryError(f"{refused} notification(s) refused; the others are recorded")


class OutboxReceiver:
    """Write each batch's payloads under ``<path>/batch=<id>`` (replaced if the batch re-runs)."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        batch.select("partition", "offset", "payload", "delivery_key").write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )


def payload_json(text: str) -> str:
    """The JSON body for one alert text (for callers outside Spark)."""
    return json.dumps({"content": text}, separators=(",", ":"))
