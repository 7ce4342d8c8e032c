"""Topics: Kafka through Spark's Kafka source, or topic dumps stored as files.

Both give the Kafka source's columns (key, value, topic, partition, offset,
timestamp, timestampType), so every job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import MESSAGE


def topic_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    **extra: str,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    A new query replays from ``starting_offsets``; missing offsets (retention,
    compaction) do not stop it. ``min_partitions`` splits large or hot topic
    partitions over more tasks; ``max_offsets_per_trigger`` bounds a micro-batch
    so a backlog is drained in steps rather than one huge first batch. Progress
    lives in the query checkpoint, so no consumer group is set.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """A topic as a streaming DataFrame (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**topic_options(servers, topic, **options)).load()


def read_topic_batch(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """A topic's retained messages as a batch DataFrame."""
    opts = topic_options(servers, topic, **options)
    opts.pop("maxOffsetsPerTrigger", None)
    return spark.read.format("kafka").options(**opts).load()


def read_topic_files(spark: SparkSession, path: str, stream: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic dump (Parquet files with the Kafka columns) as a stream or a batch.

    As a stream each new file is read once; progress is kept in the consuming
    query's checkpoint.
    """
    if not stream:
        return spark.read.schema(MESSAGE).parquet(path)
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
