"""One function per query over a folder of tables: ``fn(spark, tables) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MS_PER_DAY
from ..operators import alert_audits as audits
from ..operators import alerts as A
from ..operators import dedup as D
from ..operators import lake as L
from ..operators import quality as Q
from ..operators import reports as R
from ..operators.curation import curated
from ..operators.decode import decode_messages
from ..operators.repair import repaired_readings
from ..session import work_dir
from ..sinks.curated import read_curated, write_curated
from ..sinks.files import write_report, write_table
from ..sinks.topic import TopicFiles
from ..sources.tables import ALERTS_TOPIC, LAKE_COMMITS, LAKE_LINES, READINGS_TOPIC, read_table
from .report_sets import changed_figures, current_set, publish_reports, read_set
from .reports_job import read_report, run_reports

LAKE_VIEW = "lake_readings"
PARIS = "Europe/Paris"


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, READINGS_TOPIC)


def _alert_topic(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, ALERTS_TOPIC)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LAKE_LINES).select("path", "line")


def _lake(spark: SparkSession, tables: str) -> DataFrame:
    lines = _lines(spark, tables)
    commits = read_table(spark, tables, LAKE_COMMITS).select("path", "action")
    return L.lake_rows(lines, commits)


# Topic queries ------------------------------------------------------------


def decode_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Every readings-topic message as its six typed fields, with its position."""
    return decode_messages(_readings(spark, tables))


def alert_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded readings scoring strictly above 0.9 (NaN included)."""
    return A.alerts(decode_messages(_readings(spark, tables)))


def encode_alert_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each alert as a keyed message: id text as key, the reading as JSON value."""
    return A.encode_messages(A.alerts(decode_messages(_readings(spark, tables))), keep=("partition", "offset"))


def alert_text(spark: SparkSession, tables: str) -> DataFrame:
    """The alert text of every alerts-topic message (not filtered again)."""
    return A.with_alert_text(decode_messages(_alert_topic(spark, tables)))


def notification_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """The JSON notification body of every alerts-topic message."""
    return A.with_payload(decode_messages(_alert_topic(spark, tables)))


def route_and_notify(spark: SparkSession, tables: str) -> DataFrame:
    """Readings routed as alerts and rendered straight into notification bodies."""
    return A.with_payload(A.alerts(decode_messages(_readings(spark, tables))))


def reports_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Total, weekday and hour alert reports over the readings topic, in one pass."""
    return R.alert_reports(decode_messages(_readings(spark, tables)), (R.TOTAL, R.BY_DAY, R.BY_HOUR))


def message_decode_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Messages and alerts per decode outcome (complete, partial, empty)."""
    return Q.decode_quality(_readings(spark, tables))


def quarantine_malformed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Write messages that decode to nothing to a quarantine table and return it."""
    path = work_dir(spark, "quarantine")
    write_table(Q.malformed_messages(_readings(spark, tables)), path)
    return spark.read.parquet(path).select("partition", "offset", "key_text", "raw_text", "received")


def key_body_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Messages whose key is not the body's id as decimal text."""
    return Q.key_body_mismatch(_readings(spark, tables))


def topic_offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition: offset range held and offsets missing inside it."""
    return Q.offset_gaps(read_table(spark, tables, READINGS_TOPIC))


def topic_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Periods of over ten minutes in which a topic partition received nothing."""
    return Q.outages(read_table(spark, tables, READINGS_TOPIC))


def repair_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Values that decoding loses to spelling, quotes, arrays or byte-order marks, and the alerts missed by it."""
    return repaired_readings(_readings(spark, tables))


def late_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings appended more than a minute after their producer timestamp."""
    return Q.late_readings(_readings(spark, tables))


def out_of_range_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded readings holding a value outside its documented domain."""
    return Q.out_of_range(decode_messages(_readings(spark, tables)))


def deduplicate_readings(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct decoded reading, with its number of copies."""
    return D.distinct_readings(decode_messages(_readings(spark, tables), keep=()))


def deduplicate_alert_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct alerts-topic (key, value) pair, with its copies."""
    return D.distinct_messages(read_table(spark, tables, ALERTS_TOPIC))


def alert_idempotency_keys(spark: SparkSession, tables: str) -> DataFrame:
    """A delivery key per alerts-topic message, equal exactly for equal readings."""
    return D.with_delivery_key(decode_messages(_alert_topic(spark, tables)))


def topic_field_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Which fields producers send, and how often decoding loses their values."""
    return Q.field_loss(_readings(spark, tables))


def alert_threshold_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts that each threshold from 0.0 to 0.99 would raise, in all and in the busiest minute."""
    return audits.threshold_plan(_readings(spark, tables))


# Lake queries -------------------------------------------------------------


def lake_provenance(spark: SparkSession, tables: str) -> DataFrame:
    """The committed lake with each row's file, exposed as the SQL view ``lake_readings``."""
    _lake(spark, tables).createOrReplaceTempView(LAKE_VIEW)
    return spark.sql(f"SELECT * FROM {LAKE_VIEW}")


def _written(spark: SparkSession, df: DataFrame, report: str) -> DataFrame:
    out = work_dir(spark, "reports")
    write_report(df, f"{out}/{report}.csv")
    return read_report(spark, out, report)


def total_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert rows in the lake, written as ``total_alerts.csv``."""
    return _written(spark, R.total_alerts(_lake(spark, tables)), R.TOTAL)


def alerts_by_day_of_week(spark: SparkSession, tables: str) -> DataFrame:
    """Lake alerts per UTC weekday, written as ``alerts_by_day_of_week.csv``."""
    return _written(spark, R.alerts_by_day_of_week(_lake(spark, tables)), R.BY_DAY)


def alerts_by_hour_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """Lake alerts per UTC hour, written as ``alerts_by_hour_of_day.csv``."""
    return _written(spark, R.alerts_by_hour_of_day(_lake(spark, tables)), R.BY_HOUR)


def alerts_by_altitude(spark: SparkSession, tables: str) -> DataFrame:
    """Lake alerts per exact altitude and file name, written as ``alerts_by_altitude.csv``."""
    return _written(spark, R.alerts_by_altitude(_lake(spark, tables)), R.BY_ALTITUDE)


def alerts_by_altitude_band(spark: SparkSession, tables: str) -> DataFrame:
    """Lake alerts per 1000-wide altitude band."""
    return R.alerts_by_altitude_band(_lake(spark, tables), band=1000.0)


def alerts_by_day_of_week_in_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Lake alerts per weekday on the Europe/Paris calendar."""
    return R.alerts_by_day_of_week(_lake(spark, tables), tz=PARIS)


def alerts_by_hour_of_day_in_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Lake alerts per Europe/Paris local hour."""
    return R.alerts_by_hour_of_day(_lake(spark, tables), tz=PARIS)


def alerts_by_weekday_and_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Lake alerts per (UTC weekday, UTC hour)."""
    return R.alerts_by_weekday_and_hour(_lake(spark, tables))


def alert_share_by_hour_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour: lake rows, alerts and the alert share."""
    return R.alert_share_by_hour_of_day(_lake(spark, tables))


def run_alert_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The four reports from the whole lake, each written as ``<report>.csv``, in one table."""
    return run_reports(spark, _lake(spark, tables), work_dir(spark, "reports"), work_dir(spark, "report-table"))


def lake_distinct_readings(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct lake reading, with its copies across committed files."""
    lines = _lines(spark, tables)
    commits = read_table(spark, tables, LAKE_COMMITS).select("path", "action")
    return D.distinct_readings(L.lake_rows(lines, commits, provenance=False))


def lake_orphan_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files in the lake folder that the commit log does not list."""
    lines = read_table(spark, tables, LAKE_LINES).select("path", "line")
    return L.orphan_files(lines, read_table(spark, tables, LAKE_COMMITS).select("path"))


def lake_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Field names and inferred types over the committed lake lines."""
    lines = _lines(spark, tables)
    return L.infer_schema(lines, read_table(spark, tables, LAKE_COMMITS).select("path", "action"))


def replay_lake_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the lake's readings as keyed messages to a topic dump and return them."""
    lines = _lines(spark, tables)
    commits = read_table(spark, tables, LAKE_COMMITS).select("path", "action")
    messages = A.encode_messages(L.lake_rows(lines, commits, provenance=False))
    dump = work_dir(spark, "replay-topic")
    TopicFiles(dump, "uav.readings.replay").write(messages)
    return spark.read.parquet(dump).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def archive_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Per committed lake batch: files, rows, newest reading, commit time and lag."""
    lines = _lines(spark, tables)
    commits = read_table(spark, tables, LAKE_COMMITS).select("path", "action", "batch_id", "modification_time")
    return L.archive_lag(L.committed_lines(lines, commits), commits)


def alert_count_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's alert count as it stood after each day on which the archive added to it."""
    commits = read_table(spark, tables, LAKE_COMMITS).select("path", "action", "modification_time")
    return audits.alert_count_revisions(_lines(spark, tables), commits)


def publish_alert_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the reports as of a week before the last commit, then today's, and list the figures that changed."""
    lines, out = _lines(spark, tables), work_dir(spark, "report-sets")
    commits = read_table(spark, tables, LAKE_COMMITS).select("path", "action", "modification_time")
    week_ago = (commits.agg(F.max("modification_time")).first()[0] or 0) - 7 * MS_PER_DAY
    earlier = publish_reports(spark, L.lake_rows(lines, commits.where(F.col("modification_time") <= week_ago)), out)
    publish_reports(spark, L.lake_rows(lines, commits), out)
    return changed_figures(read_set(spark, earlier), read_set(spark, current_set(spark, out)))


def curate_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Split the lake into a clean table by day and a quarantine table, and return the rows of both."""
    lines = _lines(spark, tables)
    commits = read_table(spark, tables, LAKE_COMMITS).select("path", "action")
    clean, rejected = work_dir(spark, "clean-readings"), work_dir(spark, "rejected-readings")
    write_curated(curated(L.lake_rows(lines, commits, provenance=False)), clean, rejected)
    return read_curated(spark, clean, rejected)


def alert_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Lake alerts per 10-degree latitude/longitude cell, busiest first."""
    return R.alert_hotspots(_lake(spark, tables), cell_degrees=10.0)


def alerts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Lake alerts per UTC calendar day, in date order."""
    return R.alerts_by_day(_lake(spark, tables))
