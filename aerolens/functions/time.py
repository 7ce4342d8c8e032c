"""Weekday and hour of an epoch-millisecond instant.

In UTC both are pure integer arithmetic on the milliseconds, exact for every
long value and independent of the session time zone. For another zone the
instant becomes a zone-less UTC wall clock, then that zone's wall clock, so
daylight-saving rules apply but the session zone still plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# 400 Gregorian years: 146097 days. Shifting by it keeps weekday and wall time.
MS_PER_400_YEARS = 146_097 * MS_PER_DAY
# Instants that fit a timestamp (64-bit microseconds), but for the days at its
# ends, are converted directly; others are first moved by whole 400-year cycles
# into [1970, 2370).
_ZONE_RANGE = (-9_223_372_036_000_000 + 2 * MS_PER_DAY, 9_223_372_036_000_000 - 2 * MS_PER_DAY)

# First and last millisecond of the years 1 to 9999.
_CALENDAR = (-62_135_596_800_000, 253_402_300_799_999)

# Full English weekday names, Sunday first (1970-01-01 was a Thursday, index 4).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _floor_div(ms: Column, divisor: int) -> Column:
    q = F.call_function("div", ms, F.lit(divisor))
    return q - F.when((ms < 0) & (F.pmod(ms, F.lit(divisor)) != 0), F.lit(1)).otherwise(F.lit(0))


def utc_hour(ms: Column) -> Column:
    """Hour 0-23 of the instant in UTC; null for a null instant."""
    return F.call_function("div", F.pmod(ms, F.lit(MS_PER_DAY)), F.lit(MS_PER_HOUR)).cast("int")


def utc_weekday(ms: Column) -> Column:
    """Full English weekday name of the instant in UTC; null for a null instant."""
    idx = F.pmod(_floor_div(ms, MS_PER_DAY) + F.lit(4), F.lit(7))
    name = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), (idx + 1).cast("int"))
    return F.when(ms.isNotNull(), name)


def utc_date(ms: Column) -> Column:
    """Calendar date of the instant in UTC; null for null.

    Instants more than about 5.8 million years from 1970 have no Spark date
    (a date is an int count of days) and give null too.
    """
    return F.date_from_unix_date(_floor_div(ms, MS_PER_DAY).try_cast("int"))


def day_in_calendar(ms: Column) -> Column:
    """UTC date of an instant in the years 1 to 9999; null for all others."""
    return F.when(ms.between(*_CALENDAR), utc_date(ms))


def local_wall_clock(ms: Column, tz: str) -> Column:
    """Zone-less wall-clock time of the instant in zone ``tz``."""
    lo, hi = _ZONE_RANGE
    shifted = F.when(ms.between(lo, hi), ms).otherwise(F.pmod(ms, F.lit(MS_PER_400_YEARS)))
    utc = F.timestamp_add("MILLISECOND", shifted, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def zone_hour(ms: Column, tz: str) -> Column:
    """Local hour 0-23 in ``tz``; UTC uses exact arithmetic."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_hour(ms)
    return F.hour(local_wall_clock(ms, tz)).cast("int")


def zone_weekday(ms: Column, tz: str) -> Column:
    """Full English weekday name on ``tz``'s local calendar."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_weekday(ms)
    return F.date_format(local_wall_clock(ms, tz), "EEEE")
