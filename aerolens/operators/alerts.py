"""The alert rule and the alert-derived message forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_codec import encode_key, encode_value
from ..functions.text import alert_text, payload
from ..schema import ALERT_THRESHOLD


def is_alert(threshold: float = ALERT_THRESHOLD, score: str = "dangerousity") -> Column:
    """Score strictly above ``threshold``. NaN is above every number; null is not an alert."""
    return F.coalesce(F.col(score) > F.lit(threshold), F.lit(False))


def alerts(rows: DataFrame, threshold: float = ALERT_THRESHOLD, score: str = "dangerousity") -> DataFrame:
    """Rows whose score is strictly above ``threshold``; values and repeats pass unchanged.

    The plain comparison drops nulls too and can reach a Parquet scan.
    """
    return rows.where(F.col(score) > F.lit(threshold))


def encode_messages(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed messages: ``key`` is the id as text, ``value`` the reading as JSON."""
    return rows.select(*keep, encode_key(F.col("id")).alias("key"), encode_value().alias("value"))


def with_alert_text(rows: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns plus ``message``, the alert text of each reading."""
    return rows.select(*keep, alert_text().alias("message"))


def with_payload(rows: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns plus ``payload``, the JSON notification body of each reading."""
    return rows.select(*keep, payload(alert_text()).alias("payload"))
