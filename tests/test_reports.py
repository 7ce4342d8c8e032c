import pytest
from pyspark.sql import functions as F

from aerolens.operators import reports as R
from aerolens.operators.lake import lake_rows
from aerolens.functions.time import zone_hour, zone_weekday

from .brute import canon
from .golden import EXPECTED, lake_frames


@pytest.fixture()
def lake(spark):
    lines, commits = lake_frames(spark)
    return lake_rows(lines, commits)


def _list(df):
    return [tuple(r) for r in df.collect()]


def test_golden_reports_in_order(lake):
    assert _list(R.total_alerts(lake)) == EXPECTED["total"]
    assert _list(R.alerts_by_day_of_week(lake)) == EXPECTED["day"]
    assert _list(R.alerts_by_hour_of_day(lake)) == EXPECTED["hour"]
    assert _list(R.alerts_by_altitude(lake)) == EXPECTED["altitude"]


def test_combined_reports_equal_single_ones(lake):
    combined = R.alert_reports(lake)
    got = [tuple(r) for r in combined.collect()]
    expected = [("total_alerts", None, None, None, None, 6)]
    expected += [("alerts_by_day_of_week", d, None, None, None, n) for d, n in EXPECTED["day"]]
    expected += [("alerts_by_hour_of_day", None, h, None, None, n) for h, n in EXPECTED["hour"]]
    expected += [("alerts_by_altitude", None, None, a, f, n) for a, f, n in EXPECTED["altitude"]]
    assert got == expected


def test_empty_input(spark, lake):
    empty = lake.where(F.lit(False))
    assert _list(R.total_alerts(empty)) == [(0,)]
    assert R.alerts_by_day_of_week(empty).count() == 0
    assert R.alerts_by_altitude(empty).count() == 0
    assert _list(R.alert_reports(empty)) == [("total_alerts", None, None, None, None, 0)]


def test_breakdowns_sum_to_total(lake):
    total = R.total_alerts(lake).collect()[0][0]
    for df in (R.alerts_by_day_of_week(lake), R.alerts_by_hour_of_day(lake), R.alerts_by_altitude(lake),
               R.alerts_by_altitude_band(lake), R.alerts_by_weekday_and_hour(lake)):
        assert df.agg(F.sum("total_alerts")).collect()[0][0] == total


def test_band_and_share(lake):
    assert _list(R.alerts_by_altitude_band(lake)) == [(0.0, 4), (None, 1), (11000.0, 1)]
    share = {r.hour_of_day: (r.readings, r.alerts, r.share) for r in R.alert_share_by_hour_of_day(lake).collect()}
    assert share[0] == (5, 2, 0.4)
    assert share[None] == (1, 1, 1.0)


# (milliseconds, UTC weekday, UTC hour, Paris weekday, Paris hour)
ZONE_CASES = [
    (1704067199999, "Sunday", 23, "Monday", 0),
    (1704067200000, "Monday", 0, "Monday", 1),
    (1711846799999, "Sunday", 0, "Sunday", 1),
    (1711846800000, "Sunday", 1, "Sunday", 3),
    (1729989000000, "Sunday", 0, "Sunday", 2),
    (1729992600000, "Sunday", 1, "Sunday", 2),
    (-1, "Wednesday", 23, "Thursday", 0),
    (0, "Thursday", 0, "Thursday", 1),
    (None, None, None, None, None),
]


def test_zone_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in ZONE_CASES], "ms bigint")
    ms = F.col("ms")
    got = df.select(zone_weekday(ms, "UTC"), zone_hour(ms, "UTC"), zone_weekday(ms, "Europe/Paris"),
                    zone_hour(ms, "Europe/Paris")).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in ZONE_CASES]


def test_extreme_instants_do_not_fail(spark):
    df = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (10**17,)], "ms bigint")
    ms = F.col("ms")
    rows = df.select(zone_weekday(ms, "UTC"), zone_hour(ms, "UTC"), zone_weekday(ms, "Europe/Paris"),
                     zone_hour(ms, "Europe/Paris")).collect()
    assert all(v is not None for r in rows for v in r)


def test_zone_reports_use_the_zone(lake):
    got = dict(_list(R.alerts_by_day_of_week(lake, tz="Europe/Paris")))
    # 1704067199999 is Sunday 23:59 in UTC but Monday 00:59 in Paris.
    assert got["Monday"] == 4 and "Sunday" not in got


def test_alerts_by_day(spark, lake):
    import datetime as dt

    got = [(r.day, r.total_alerts) for r in R.alerts_by_day(lake).collect()]
    assert got == [(None, 1), (dt.date(2023, 12, 31), 1), (dt.date(2024, 1, 1), 3), (dt.date(2024, 1, 2), 1)]
    far = spark.createDataFrame([(-1,), (-(2**63),), (2**63 - 1,)], "ms bigint")
    from aerolens.functions.time import utc_date

    assert [r[0] for r in far.select(utc_date(F.col("ms"))).collect()] == [dt.date(1969, 12, 31), None, None]


def test_altitude_band_edges(spark):
    from aerolens.operators.reports import altitude_band

    values = [0.0, -0.0, 999.99, 1000.0, 11999.5, -1.0, 1e300, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "altitude double")
    got = [r[0] for r in df.select(altitude_band(1000.0)).collect()]
    expected = [0.0, 0.0, 0.0, 1000.0, 11000.0, -1000.0, 1e300, float("nan"), None]
    assert [canon(v) for v in got] == [canon(v) for v in expected]


def test_old_instants_follow_the_zone_of_their_time(spark):
    from aerolens.functions.time import zone_hour

    # Midnight UTC on 1 June 1899, when Paris was 9 minutes ahead; and the ends of a long.
    rows_ = spark.createDataFrame([(-2_227_737_600_000,), (-(2**63),), (2**63 - 1,)], "ms long")
    hours = [r.hour for r in rows_.select(zone_hour(F.col("ms"), "Europe/Paris").alias("hour")).collect()]
    assert hours[0] == 0 and all(0 <= h <= 23 for h in hours)
