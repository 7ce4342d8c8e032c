"""Collapsing repeated readings and repeated messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import delivery_key, normalized_reading
from ..schema import READING_FIELDS


def distinct_readings(rows: DataFrame) -> DataFrame:
    """One row per distinct six-field reading with ``copies``, the rows equal to it.

    null equals null, NaN equals NaN and -0.0 equals 0.0. The count is a
    partial aggregation, so a hot reading (say the all-null one) is collapsed
    in every map task before it is shuffled.
    """
    return rows.select(*normalized_reading()).groupBy(*READING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (key bytes, value bytes) pair with its number of copies."""
    return messages.groupBy("key", "value").agg(F.count(F.lit(1)).alias("copies"))


def with_delivery_key(rows: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns plus ``delivery_key``: equal exactly for equal readings."""
    return rows.select(*keep, delivery_key().alias("delivery_key"))


def drop_repeated_readings(rows: DataFrame) -> DataFrame:
    """Each distinct reading once; on a stream the seen readings live in checkpointed state."""
    return rows.select(*normalized_reading()).dropDuplicates(list(READING_FIELDS))
