"""One notification a minute instead of one an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import alert_text, payload
from ..operators.decode import decode_messages
from ..schema import READING_FIELDS
from ..sinks.delivery import LedgerReceiver
from ..sinks.files import ONE_MINUTE


def minute_digests(messages: DataFrame, clock: DataFrame | None = None, patience: str = "1 minute") -> DataFrame:
    """A digest for each minute of append time: (minute, alerts, payload, delivery_key).

    The text has the number of messages and the alert text of the riskiest one:
    the highest score, NaN above all and null below, then the least partition
    and offset. On a stream a digest comes out once, when time has passed its minute by
    ``patience``; until then only the count and the riskiest message are kept, in checkpointed state.

    Time is that of the newest message. On a quiet topic the last minute would
    wait for the next message, so ``clock`` may be a further stream of
    ``timestamp`` rows, such as Spark's rate source, that only moves time on.
    """
    keep = (F.col("timestamp").alias("received"), "partition", "offset", F.lit(1).alias("messages"))
    rows = decode_messages(messages, keep=keep)
    if clock is not None:
        rows = rows.unionByName(clock.select(F.col("timestamp").alias("received"), F.lit(0).alias("messages")), allowMissingColumns=True)
    first = [F.bitwise_not(F.col(c)).alias(f"before_{c}") for c in ("partition", "offset")]
    riskiest = F.struct("messages", F.col("dangerousity").alias("score"), *first, *READING_FIELDS)
    minutes = rows.withWatermark("received", patience).groupBy(F.window("received", "1 minute").alias("w"))
    counted = minutes.agg(F.sum("messages").alias("alerts"), F.max(riskiest).alias("top")).where("alerts > 0")
    text = F.concat(F.lit("alerts: "), F.col("alerts").cast("string"), F.lit("\n"), alert_text())
    digests = counted.select(F.col("w.start").alias("minute"), "alerts", "top.*")
    key = F.concat(F.lit("digest-"), F.unix_seconds("minute").cast("string"))
    return digests.select("minute", "alerts", payload(text).alias("payload"), key.alias("delivery_key"))


def notify_digests(messages: DataFrame, receiver: LedgerReceiver, checkpoint: str, trigger: dict | None = None,
                   clock: DataFrame | None = None, patience: str = "1 minute") -> StreamingQuery:
    """Send each complete minute's digest once, across stops, failures and restarts."""
    w = minute_digests(messages, clock, patience).writeStream.outputMode("append").foreachBatch(receiver.deliver)
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_MINUTE)).start()
