"""Alert count reports.

All reports count alert rows (score strictly above the threshold); repeated
rows count each time and a null key forms its own group. Counting is a
partial-then-final hash aggregation, so a hot key (one weekday, one hour, the
null group) is collapsed inside each map task before the shuffle.

The four classic reports are also available as one pass: ``alert_reports``
groups by grouping sets, so the source is scanned and decoded once and a
single shuffle carries all reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date, zone_hour, zone_weekday
from ..schema import ALERT_THRESHOLD
from .alerts import alerts, is_alert

TOTAL = "total_alerts"
BY_DAY = "alerts_by_day_of_week"
BY_HOUR = "alerts_by_hour_of_day"
BY_ALTITUDE = "alerts_by_altitude"
REPORTS = (TOTAL, BY_DAY, BY_HOUR, BY_ALTITUDE)

# Key columns of each report, in sort order after the count.
REPORT_KEYS = {
    TOTAL: (),
    BY_DAY: ("day_of_week",),
    BY_HOUR: ("hour_of_day",),
    BY_ALTITUDE: ("altitude", "file_name"),
}


def busiest_first(df: DataFrame, keys: tuple[str, ...] | list[str], count: str = TOTAL) -> DataFrame:
    """Sort by ``count`` descending, then by the keys ascending with nulls first."""
    return df.orderBy(F.col(count).desc(), *[F.col(k).asc_nulls_first() for k in keys])


def day_of_week(tz: str = "UTC") -> Column:
    return zone_weekday(F.col("timestamp"), tz).alias("day_of_week")


def hour_of_day(tz: str = "UTC") -> Column:
    return zone_hour(F.col("timestamp"), tz).alias("hour_of_day")


def altitude_band(band: float) -> Column:
    """``floor(altitude / band) * band`` as a double; null and NaN pass through."""
    a = F.col("altitude")
    q = a / F.lit(float(band))
    # Doubles of magnitude 2^52 and more are whole numbers already.
    whole = F.when(F.abs(q) >= F.lit(float(2**52)), q).otherwise(F.floor(q).cast("double"))
    return F.when(F.isnan(a) | (F.abs(a) == F.lit(float("inf"))), a).otherwise(whole * F.lit(float(band)))


def _count() -> Column:
    return F.count(F.lit(1)).alias(TOTAL)


def total_alerts(rows: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One row: the number of alert rows (0 when none)."""
    return rows.agg(F.count_if(is_alert(threshold)).cast("bigint").alias(TOTAL))


def alerts_by_day_of_week(rows: DataFrame, threshold: float = ALERT_THRESHOLD, tz: str = "UTC") -> DataFrame:
    """Alerts per full English weekday name in zone ``tz``, busiest first."""
    out = alerts(rows, threshold).groupBy(day_of_week(tz)).agg(_count())
    return busiest_first(out, ("day_of_week",))


def alerts_by_hour_of_day(rows: DataFrame, threshold: float = ALERT_THRESHOLD, tz: str = "UTC") -> DataFrame:
    """Alerts per hour 0-23 in zone ``tz``, busiest first."""
    out = alerts(rows, threshold).groupBy(hour_of_day(tz)).agg(_count())
    return busiest_first(out, ("hour_of_day",))


def alerts_by_altitude(rows: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alerts per exact altitude value and file name, busiest first.

    Grouping treats -0.0 as 0.0 and all NaNs as one value.
    """
    out = alerts(rows, threshold).groupBy("altitude", "file_name").agg(_count())
    return busiest_first(out, ("altitude", "file_name"))


def alerts_by_altitude_band(rows: DataFrame, band: float = 1000.0, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alerts per fixed-width altitude band, busiest first."""
    out = alerts(rows, threshold).groupBy(altitude_band(band).alias("altitude_band")).agg(_count())
    return busiest_first(out, ("altitude_band",))


def position_cell(column: str, size: float) -> Column:
    """Lower edge of the fixed-size cell holding the coordinate (null and NaN pass through)."""
    c = F.col(column)
    q = c / F.lit(float(size))
    whole = F.when(F.abs(q) >= F.lit(float(2**52)), q).otherwise(F.floor(q).cast("double"))
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), c).otherwise(whole * F.lit(float(size)))


def alert_hotspots(rows: DataFrame, cell_degrees: float = 10.0, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alerts per latitude/longitude cell of ``cell_degrees`` on a side, busiest first.

    A cell is named by its south-west corner; a null coordinate gives a null
    cell edge. Counting is a partial aggregation, so a hot cell (say 0, 0 from
    readings without a GPS fix) is collapsed in every map task first.
    """
    out = alerts(rows, threshold).groupBy(
        position_cell("latitude", cell_degrees).alias("latitude_cell"),
        position_cell("longitude", cell_degrees).alias("longitude_cell"),
    ).agg(_count())
    return busiest_first(out, ("latitude_cell", "longitude_cell"))


def alerts_by_day(rows: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Alerts per UTC calendar day, in date order: the series behind the weekday report."""
    out = alerts(rows, threshold).groupBy(utc_date(F.col("timestamp")).alias("day")).agg(_count())
    return out.orderBy(F.col("day").asc_nulls_first())


def alerts_by_weekday_and_hour(rows: DataFrame, threshold: float = ALERT_THRESHOLD, tz: str = "UTC") -> DataFrame:
    """Alerts per (weekday, hour) pair: the grid behind the two single reports."""
    out = alerts(rows, threshold).groupBy(day_of_week(tz), hour_of_day(tz)).agg(_count())
    return busiest_first(out, ("day_of_week", "hour_of_day"))


def alert_share_by_hour_of_day(rows: DataFrame, threshold: float = ALERT_THRESHOLD, tz: str = "UTC") -> DataFrame:
    """Per hour: all rows, alert rows and their share (alerts / readings)."""
    out = rows.groupBy(hour_of_day(tz)).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_alert(threshold)).cast("bigint").alias("alerts"),
    )
    return out.select(
        "hour_of_day", "readings", "alerts", (F.col("alerts") / F.col("readings")).cast("double").alias("share")
    ).orderBy(F.col("hour_of_day").asc_nulls_first())


def alert_reports(
    rows: DataFrame,
    reports: tuple[str, ...] = REPORTS,
    threshold: float = ALERT_THRESHOLD,
    tz: str = "UTC",
    ordered: bool = True,
) -> DataFrame:
    """Several reports in one table from one pass over ``rows``.

    Columns: ``report`` then every key column of the chosen reports (null where
    a report lacks it) and ``total_alerts``. The total row is present even when
    nothing qualifies. Rows are ordered report by report, each busiest first,
    unless ``ordered`` is false.
    """
    keys: list[str] = []
    for r in reports:
        keys.extend(k for k in REPORT_KEYS[r] if k not in keys)
    exprs = {
        "day_of_week": day_of_week(tz),
        "hour_of_day": hour_of_day(tz),
        "altitude": F.col("altitude"),
        "file_name": F.col("file_name"),
    }
    base = alerts(rows, threshold).select(*[exprs[k] for k in keys], F.lit(1).alias("__w"))
    if TOTAL in reports:
        # One zero-weight row makes the total group exist on empty input; the
        # groups it creates in the other reports hold 0 and are dropped after
        # the aggregation. (Splitting the result instead would let Catalyst
        # push the split below the aggregation and scan the input twice.)
        zero = rows.sparkSession.range(1).select(
            *[F.lit(None).cast(base.schema[k].dataType).alias(k) for k in keys], F.lit(0).alias("__w")
        )
        base = base.unionByName(zero)
    sets = [list(REPORT_KEYS[r]) for r in reports]
    grouped = base.groupingSets(sets, *keys).agg(
        F.sum("__w").cast("bigint").alias(TOTAL), F.grouping_id().alias("__gid")
    )
    # grouping_id sets bit (n-1-i) when key i is not grouped in the row's set.
    gid_of = {}
    for r in reports:
        gid_of[r] = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in REPORT_KEYS[r])
    name = F.lit(None).cast("string")
    rank = F.lit(None).cast("int")
    for i, r in enumerate(reports):
        name = F.when(F.col("__gid") == gid_of[r], F.lit(r)).otherwise(name)
        rank = F.when(F.col("__gid") == gid_of[r], F.lit(i)).otherwise(rank)
    parts = grouped.where((F.col(TOTAL) > 0) | (F.col("__gid") == F.lit(gid_of.get(TOTAL, -1)))).select(
        name.alias("report"), rank.alias("__rank"), *keys, TOTAL
    )
    if ordered:
        parts = parts.orderBy(F.col("__rank"), F.col(TOTAL).desc(), *[F.col(k).asc_nulls_first() for k in keys])
    return parts.drop("__rank")
