"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from aerolens.plans import queries as q
from aerolens.plans import reference_sql as ref

from .brute import canon

PAIRS = {
    "topic_offset_gaps": (q.topic_offset_gaps, ref.TOPIC_OFFSET_GAPS),
    "deduplicate_alert_messages": (q.deduplicate_alert_messages, ref.DISTINCT_ALERT_MESSAGES),
    "lake_orphan_files": (q.lake_orphan_files, ref.LAKE_ORPHAN_FILES),
    "lake_provenance": (q.lake_provenance, ref.LAKE_PROVENANCE),
    "total_alerts": (q.total_alerts, ref.TOTAL_ALERTS),
    "alerts_by_day_of_week": (q.alerts_by_day_of_week, ref.ALERTS_BY_DAY_OF_WEEK),
    "alerts_by_hour_of_day": (q.alerts_by_hour_of_day, ref.ALERTS_BY_HOUR_OF_DAY),
    "alerts_by_altitude": (q.alerts_by_altitude, ref.ALERTS_BY_ALTITUDE),
    "alerts_by_altitude_band": (q.alerts_by_altitude_band, ref.ALERTS_BY_ALTITUDE_BAND),
    "alerts_by_weekday_and_hour": (q.alerts_by_weekday_and_hour, ref.ALERTS_BY_WEEKDAY_AND_HOUR),
    "alert_share_by_hour_of_day": (q.alert_share_by_hour_of_day, ref.ALERT_SHARE_BY_HOUR_OF_DAY),
    "lake_distinct_readings": (q.lake_distinct_readings, ref.LAKE_DISTINCT_READINGS),
    "run_alert_reports": (q.run_alert_reports, ref.RUN_ALERT_REPORTS),
    "alerts_by_day": (q.alerts_by_day, ref.ALERTS_BY_DAY),
    "lake_schema_inference": (q.lake_schema_inference, ref.LAKE_SCHEMA_INFERENCE),
    "alert_hotspots": (q.alert_hotspots, ref.ALERT_HOTSPOTS),
    "archive_lag": (q.archive_lag, ref.ARCHIVE_LAG),
    "alerts_by_day_of_week_in_zone": (q.alerts_by_day_of_week_in_zone, ref.ALERTS_BY_DAY_OF_WEEK_IN_ZONE),
    "alerts_by_hour_of_day_in_zone": (q.alerts_by_hour_of_day_in_zone, ref.ALERTS_BY_HOUR_OF_DAY_IN_ZONE),
}


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and v == v else canon(v) for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("reading_messages", "alert_messages", "lake_lines", "lake_commits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_equals_reference_sql(spark, tables, name):
    folder, con = tables
    fn, sql = PAIRS[name]
    want = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((_norm(r) for r in fn(spark, folder).collect()), key=repr)
    assert got == want
