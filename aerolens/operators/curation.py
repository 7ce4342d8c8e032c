"""Clean readings apart from rejected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..schema import DOMAINS, READING_FIELDS, TIMESTAMP_DOMAIN
from .dedup import distinct_readings

# Timestamps in this range are in seconds: as milliseconds they would all lie in the first three years of the epoch.
SECONDS = (1, 99_999_999_999)


def in_milliseconds(timestamp: Column) -> Column:
    return F.when(timestamp.between(*SECONDS), timestamp * 1000).otherwise(timestamp)


def _bad(field: str, low: float, high: float) -> Column:
    value = F.col(field)
    # NaN is above every number.
    return F.when(value.isNull() | (value < F.lit(low)) | (value >= F.lit(high)), F.lit(field))


def curated(rows: DataFrame) -> DataFrame:
    """Distinct readings with what is wrong in them.

    Timestamps in seconds become milliseconds before equal readings are counted
    (``copies``). ``bad_fields`` names the fields that are null or outside their
    domain, comma-joined, and is null for a valid reading. ``day`` is the UTC date,
    null for a bad timestamp.
    """
    known = distinct_readings(rows.withColumn("timestamp", in_milliseconds(F.col("timestamp"))))
    no_id = F.when(F.col("id").isNull(), F.lit("id"))
    bad = F.concat_ws(",", no_id, _bad("timestamp", *TIMESTAMP_DOMAIN), *(_bad(f, *limits) for f, limits in DOMAINS.items()))
    timely = F.col("timestamp").between(TIMESTAMP_DOMAIN[0], TIMESTAMP_DOMAIN[1] - 1)
    return known.select(*READING_FIELDS, F.when(timely, utc_date(F.col("timestamp"))).alias("day"), "copies", F.nullif(bad, F.lit("")).alias("bad_fields"))
