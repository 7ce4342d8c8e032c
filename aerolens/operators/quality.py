"""Checks on a topic: decode outcomes, malformed bodies, keys, offsets, lateness, domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_codec import decode_json, message_text
from ..schema import ALERT_THRESHOLD, DOMAINS, READING_FIELDS
from .alerts import is_alert
from .decode import decode_messages

EMPTY, PARTIAL, COMPLETE = "empty", "partial", "complete"


def _all_null():
    cond = None
    for f in READING_FIELDS:
        c = F.col(f).isNull()
        cond = c if cond is None else cond & c
    return cond


def _none_null():
    cond = None
    for f in READING_FIELDS:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def decode_outcome():
    """"empty" when all six fields are null, "complete" when none is, else "partial"."""
    return F.when(_all_null(), F.lit(EMPTY)).when(_none_null(), F.lit(COMPLETE)).otherwise(F.lit(PARTIAL))


def decode_quality(messages: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Messages and alerts per decode outcome; outcomes that never occur are absent."""
    rows = decode_messages(messages, keep=())
    return (
        rows.groupBy(decode_outcome().alias("outcome"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(is_alert(threshold)).cast("bigint").alias("alerts"))
        .orderBy("outcome")
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose body decodes to nothing, with their raw text and position.

    Columns: topic, partition, offset, key_text, raw_text, received.
    """
    rows = decode_messages(
        messages,
        keep=(
            "topic",
            "partition",
            "offset",
            message_text(F.col("key")).alias("key_text"),
            message_text(F.col("value")).alias("raw_text"),
            F.col("timestamp").alias("received"),
        ),
    )
    return rows.where(_all_null()).select("topic", "partition", "offset", "key_text", "raw_text", "received")


def key_body_mismatch(messages: DataFrame) -> DataFrame:
    """Messages whose key text is not exactly the decoded id as decimal text."""
    rows = decode_messages(messages, keep=("partition", "offset", message_text(F.col("key")).alias("key_text")))
    return rows.where(~F.col("key_text").eqNullSafe(F.col("id").cast("string"))).select(
        "partition", "offset", "key_text", "id"
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per partition: first and last offset, messages held and offsets missing between."""
    agg = messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.select(
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + F.lit(1) - F.col("messages")).alias("missing_offsets"),
    ).orderBy("partition")


def outages(messages: DataFrame, minutes: int = 10) -> DataFrame:
    """Periods of more than ``minutes`` in which a partition received nothing.

    ``silent_until`` is null where the partition is still silent when the newest
    message of all partitions arrives. Messages first fold into slots of that
    many minutes, as no such silence fits between two of one slot. What is
    sorted then grows with the time covered and not with the messages.
    """
    width = minutes * 60_000_000

    def longer(start: str, end: str):
        return F.unix_micros(end) - F.unix_micros(start) > width

    micros = F.unix_micros("timestamp")
    slots = messages.where("timestamp is not null").groupBy("partition", (micros - F.pmod(micros, F.lit(width))).alias("slot"))
    slots = slots.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from"))
    following = F.lead("first").over(Window.partitionBy("partition").orderBy("slot"))
    silences = slots.select("partition", "silent_from", following.alias("silent_until"))
    silences = silences.where(F.col("silent_until").isNull() | longer("silent_from", "silent_until"))
    # The newest message of all ends some partition, and those ends are still here.
    silences = silences.withColumn("newest", F.max("silent_from").over(Window.partitionBy(F.lit(0))))
    return silences.where(F.col("silent_until").isNotNull() | longer("silent_from", "newest")).select("partition", "silent_from", "silent_until")


def late_readings(messages: DataFrame, max_lag_ms: int = 60_000) -> DataFrame:
    """Readings appended more than ``max_lag_ms`` after their producer timestamp."""
    rows = decode_messages(
        messages, keep=("partition", "offset", F.unix_millis(F.col("timestamp")).alias("arrival_ms"))
    )
    # Compared as timestamp < arrival - lag, which cannot overflow for any long.
    late = rows.where(F.col("timestamp") < F.col("arrival_ms") - F.lit(max_lag_ms))
    return late.select(
        "partition",
        "offset",
        "id",
        "timestamp",
        "arrival_ms",
        F.try_subtract(F.col("arrival_ms"), F.col("timestamp")).alias("lag_ms"),
    )


def out_of_range(rows: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Rows holding a non-null value outside its documented domain.

    ``bad_fields`` names the offending fields, comma-joined, in field order.
    NaN lies outside every domain; -0.0 counts as 0.0.
    """
    flags = []
    for f, (lo, hi) in DOMAINS.items():
        c = F.col(f)
        bad = c.isNotNull() & (F.isnan(c) | (c < F.lit(lo)) | (c >= F.lit(hi)))
        flags.append(F.when(bad, F.lit(f)))
    out = rows.select(*keep, *READING_FIELDS, F.concat_ws(",", *flags).alias("bad_fields"))
    return out.where(F.col("bad_fields") != F.lit(""))


def field_loss(messages: DataFrame) -> DataFrame:
    """Which fields messages carry, and how often decoding loses their values.

    One row per top-level name in bodies that are one JSON object, with escapes
    resolved: ``messages`` that carry it, and ``lost``, those that give it a
    value other than null which decoding doesn't keep. A name that a body
    repeats counts once. Names are counted within each task before they move.
    """
    text = F.col("value").cast("string")
    # Unlike a struct, a map keeps unknown and repeated names.
    members = F.map_entries(F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"}))
    rows = decode_json(messages, text, [members.alias("members")], valid_as="valid").where("valid")
    given = F.transform("members", lambda m: F.struct(m["key"].alias("field"), m["value"].isNotNull().alias("given")))
    # Of a repeated name, the entry with a value stays: true sorts after false.
    def last(entries):
        return F.filter(entries, lambda m, i: F.coalesce(F.get(entries, i + 1)["field"] != m["field"], F.lit(True)))

    kept = F.lit(False)
    for f in READING_FIELDS:
        kept = kept | ((F.col("m.field") == f) & F.col(f).isNotNull())
    each = rows.select(*READING_FIELDS, F.explode(F.transform(F.array(F.array_sort(given)), last)[0]).alias("m"))
    lost = F.count_if(F.col("m.given") & ~kept)
    return each.groupBy(F.col("m.field").alias("field")).agg(F.count(F.lit(1)).alias("messages"), lost.alias("lost")).orderBy("field")
