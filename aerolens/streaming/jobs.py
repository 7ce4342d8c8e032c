"""The archive, route, notify and monitor jobs and a deployment of all of them."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.keys import delivery_key
from ..functions.text import alert_text, payload
from ..operators.alerts import alerts, encode_messages
from ..operators.decode import decode_messages
from ..schema import ALERT_THRESHOLD, READING_FIELDS
from ..sinks.console import print_batch
from ..sinks.delivery import LedgerReceiver
from ..sinks.files import ONE_MINUTE, write_lake


def archive(messages: DataFrame, lake: str, checkpoint: str, trigger: dict | None = None,
            max_records_per_file: int | None = None) -> StreamingQuery:
    """Land every reading in the lake: nothing filtered, deduplicated or reordered.

    An undecodable message becomes an all-null row (``{}`` in the lake).
    """
    return write_lake(decode_messages(messages, keep=()), lake, checkpoint, trigger or ONE_MINUTE,
                      max_records_per_file=max_records_per_file)


def routed_messages(messages: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alert readings as keyed messages, with the source message's position."""
    rows = decode_messages(messages, keep=("partition", "offset", F.col("timestamp").alias("received")))
    return encode_messages(alerts(rows, threshold), keep=("partition", "offset", "received"))


def route(messages: DataFrame, sink, checkpoint: str, trigger: dict | None = None,
          threshold: float = ALERT_THRESHOLD) -> StreamingQuery:
    """Republish high-risk readings as keyed messages on ``sink`` (a KafkaTopic or TopicFiles)."""
    return sink.start(routed_messages(messages, threshold), checkpoint, trigger or ONE_MINUTE)


def notifications(messages: DataFrame) -> DataFrame:
    """One notification per message: position, JSON payload and delivery key.

    Messages are not filtered again, so test messages and partial bodies are
    notified too (their text shows nulls).
    """
    rows = decode_messages(messages, keep=("partition", "offset"))
    return rows.select("partition", "offset", payload(alert_text()).alias("payload"), delivery_key().alias("delivery_key"))


def notify(messages: DataFrame, receiver, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Send each alerts-topic message to ``receiver`` from a checkpointed stream.

    A batch is committed only after the receiver accepted all of it, so a
    restart resends nothing already committed and skips nothing.
    """
    w = notifications(messages).writeStream.foreachBatch(receiver.deliver).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def notify_once(messages: DataFrame, receiver: LedgerReceiver, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Send each distinct alert once, however often the topic repeats it and wherever a run failed.

    Alerts are the same if their six values are. The receiver's ledger keeps
    these, beside the payload.
    """
    rows = decode_messages(messages, keep=())
    sent = rows.select(*READING_FIELDS, payload(alert_text()).alias("payload"), delivery_key().alias("delivery_key"))
    w = sent.writeStream.foreachBatch(receiver.deliver).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or ONE_MINUTE)).start()


def monitored_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded and encoded again as key and value."""
    return encode_messages(decode_messages(messages, keep=("partition", "offset")), keep=("partition", "offset"))


def monitor(messages: DataFrame, checkpoint: str, trigger: dict | None = None, folder: str | None = None) -> StreamingQuery:
    """Print every message, decoded and re-encoded, untruncated, once per trigger.

    ``folder`` collects the lines in text files instead (see ``print_batch``).
    """
    return (
        monitored_messages(messages)
        .writeStream.foreachBatch(functools.partial(print_batch, folder=folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONE_MINUTE))
        .start()
    )


def start_pipeline(
    readings: DataFrame,
    lake: str,
    alerts_sink,
    alerts_source: Callable[[], DataFrame],
    receiver,
    checkpoints: dict[str, str],
    trigger: dict | None = None,
    monitor_folder: str | None = None,
) -> list[StreamingQuery]:
    """Start archive, route and notify (and optionally the console monitor).

    Each job has its own checkpoint (keys ``archive``, ``route``, ``notify``,
    ``monitor``). Continuous runs start every job before anyone waits. A
    bounded run (``availableNow``) lets routing finish before notifying starts,
    so the notifier sees every routed alert.
    """
    trigger = trigger or ONE_MINUTE
    bounded = bool(trigger.get("availableNow") or trigger.get("once"))
    queries = [
        archive(readings, lake, checkpoints["archive"], trigger),
        route(readings, alerts_sink, checkpoints["route"], trigger),
    ]
    if bounded:
        queries[1].awaitTermination()
    elif hasattr(alerts_sink, "prepare"):
        # A file dump only exists once something is published; create it empty
        # so the notifier can start now. Kafka topics exist beforehand.
        alerts_sink.prepare(readings.sparkSession)
    notify_trigger = trigger if bounded else None
    queries.append(notify(alerts_source(), receiver, checkpoints["notify"], notify_trigger))
    if "monitor" in checkpoints:
        queries.append(monitor(alerts_source(), checkpoints["monitor"], trigger, monitor_folder))
    if bounded:
        for q in queries:
            q.awaitTermination()
    return queries
