"""Topic messages to typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_codec import decode_json, message_text


def decode_messages(messages: DataFrame, keep: tuple[str | Column, ...] = ("partition", "offset")) -> DataFrame:
    """One row per message: ``keep`` columns then the six decoded reading fields.

    Never drops or fails a row; a body that is not one JSON object gives six nulls.
    """
    return decode_json(messages, F.col("value").cast("string"), list(keep))


def message_texts(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns plus ``key_text`` and ``raw_text``: key and value as UTF-8 text."""
    return messages.select(
        *keep,
        message_text(F.col("key")).alias("key_text"),
        message_text(F.col("value")).alias("raw_text"),
    )
