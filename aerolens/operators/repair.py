"""Recovering field values that strict decoding loses."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_codec import JSON_WS, decode_json
from ..schema import ALERT_THRESHOLD, DOUBLE_FIELDS, READING, READING_FIELDS

BYTE_ORDER_MARK = "\ufeff"
_WHOLE = r"^-?(0|[1-9][0-9]*)\z"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def tolerant_body(text: Column) -> Column:
    """The text without a byte-order mark in front, and without an array's brackets around it."""
    body = F.btrim(F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text), F.lit(JSON_WS))
    # What stands between the brackets is one object exactly where the array holds one object and nothing else.
    inner = F.substr(body, F.lit(2), F.length(body) - 2)
    return F.when(body.startswith("[") & body.endswith("]"), inner).otherwise(body)


def _tolerant_value(field: str) -> Column:
    """The field's value from ``members``, under its own name or else under the only other spelling, quoted or not."""
    own = F.filter("members", lambda m: m["key"] == field)
    plain = F.filter("members", lambda m: F.translate(m["key"], string.ascii_uppercase, string.ascii_lowercase) == field)
    spellings = F.size(F.array_distinct(F.transform(plain, lambda m: m["key"])))
    found = F.when(F.size(own) > 0, F.element_at(own, -1)["value"]).when(spellings == 1, F.element_at(plain, -1)["value"])
    if field in DOUBLE_FIELDS:
        number = F.when(found.rlike(_NUMBER), found.try_cast("double"))
        return F.when(found == "NaN", F.lit(float("nan"))).when(F.abs(number) < float("inf"), number)
    return F.when(found.rlike(_WHOLE), found.try_cast(READING[field].dataType))


def repaired_readings(messages: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Messages for which tolerant decoding finds values that strict decoding leaves null.

    Tolerated are a byte-order mark in front, an array around the object, names
    in other letter case, and quoted numbers. Values that strict decoding gives
    stay as they are. Only messages with a null field are parsed again.

    Returns ``partition``, ``offset``, the six fields, and ``missed_alert``:
    whether the risk score was lost and is above ``threshold``.
    """
    strict = decode_json(messages, F.col("value").cast("string"), ["partition", "offset", F.col("value").cast("string").alias("text")])
    some_null = F.lit(False)
    for f in READING_FIELDS:
        some_null = some_null | F.col(f).isNull()
    left = strict.where(some_null & F.col("text").isNotNull())
    left = left.select("partition", "offset", F.struct(*READING_FIELDS).alias("strict"), tolerant_body(F.col("text")).alias("body"))
    members = F.map_entries(F.from_json("body", "map<string,string>", {"allowSingleQuotes": "false"})).alias("members")
    again = decode_json(left, F.col("body"), ["partition", "offset", "strict", members], valid_as="valid").where("valid")
    fields = [F.coalesce(F.col("strict")[f], F.col(f), _tolerant_value(f)).alias(f) for f in READING_FIELDS]
    values = again.select("partition", "offset", "strict", *fields)
    found = F.lit(False)
    for f in READING_FIELDS:
        found = found | (F.col("strict")[f].isNull() & F.col(f).isNotNull())
    missed = F.col("strict.dangerousity").isNull() & F.coalesce(F.col("dangerousity") > threshold, F.lit(False))
    return values.where(found).select("partition", "offset", *READING_FIELDS, missed.alias("missed_alert"))
