"""Passing each distinct reading through once from a stream with redelivered copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedup import drop_repeated_readings
from ..sinks.files import ONE_MINUTE


def start_dedup(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                fmt: str = "parquet") -> StreamingQuery:
    """Append each distinct reading to ``out`` once, across restarts.

    Seen readings are remembered in checkpointed state (keyed by the six
    normalised fields), so the state grows with the number of distinct
    readings; use the RocksDB state store provider for large streams.
    """
    return (
        drop_repeated_readings(rows)
        .writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONE_MINUTE))
        .start(out)
    )
