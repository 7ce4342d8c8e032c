"""Publishing keyed messages to a topic, or to a topic dump of files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import MESSAGE
from .files import ONE_MINUTE


def topic_sink_options(servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for Spark's Kafka sink.

    Publishing stays at least once (a retried task sends its rows again), but
    the idempotent producer and acknowledgement by all in-sync replicas keep
    broker-side retries from adding copies or losing acknowledged messages.
    ``extra`` overrides any of these.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
    }
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def write_topic(
    messages: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    **extra: str,
) -> StreamingQuery | None:
    """Publish ``key``/``value`` rows; a stream needs ``checkpoint`` and returns its query."""
    out = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    opts = topic_sink_options(servers, topic, **extra)
    if not out.isStreaming:
        out.write.format("kafka").options(**opts).save()
        return None
    if checkpoint is None:
        raise ValueError("a streaming publish needs a checkpoint")
    return (
        out.writeStream.format("kafka")
        .options(**opts)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONE_MINUTE))
        .start()
    )


def as_topic_dump(messages: DataFrame, topic: str) -> DataFrame:
    """``key``/``value`` rows in the topic-dump layout (the Kafka source's columns).

    A dump keeps the source message's partition, offset and append time when
    the rows carry them, so each published message stays traceable.
    """
    cols = messages.columns
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (F.col("partition") if "partition" in cols else F.lit(None)).cast("int").alias("partition"),
        (F.col("offset") if "offset" in cols else F.lit(None)).cast("bigint").alias("offset"),
        (F.col("received") if "received" in cols else F.current_timestamp()).cast("timestamp").alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )


def write_topic_files(
    messages: DataFrame, path: str, topic: str, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery | None:
    """Publish to a topic dump: Parquet files with the Kafka source's columns."""
    out = as_topic_dump(messages, topic)
    if not out.isStreaming:
        out.write.mode("append").parquet(path)
        return None
    if checkpoint is None:
        raise ValueError("a streaming publish needs a checkpoint")
    return (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONE_MINUTE))
        .start(path)
    )


class KafkaTopic:
    """A Kafka topic to publish to."""

    def __init__(self, servers: str, topic: str, **extra: str):
        self.servers = servers
        self.topic = topic
        self.extra = extra

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return write_topic(messages, self.servers, self.topic, checkpoint, trigger, **self.extra)

    def write(self, messages: DataFrame) -> None:
        write_topic(messages, self.servers, self.topic, **self.extra)


class TopicFiles:
    """A topic dump folder to publish to (same columns as the Kafka source)."""

    def __init__(self, path: str, topic: str):
        self.path = path
        self.topic = topic

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return write_topic_files(messages, self.path, self.topic, checkpoint, trigger)

    def prepare(self, spark) -> None:
        """Create the dump folder (with no messages) so readers can start before the first publish."""
        spark.createDataFrame([], MESSAGE).write.mode("append").parquet(self.path)

    def write(self, messages: DataFrame) -> None:
        write_topic_files(messages, self.path, self.topic)
