"""Tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_TOPIC = "reading_messages"
ALERTS_TOPIC = "alert_messages"
LAKE_LINES = "lake_lines"
LAKE_COMMITS = "lake_commits"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
