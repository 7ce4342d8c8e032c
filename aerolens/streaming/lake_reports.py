"""Keeping the four alert reports current from newly committed lake files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.lake import lake_rows
from ..operators.reports import REPORTS
from ..schema import ALERT_THRESHOLD
from ..sinks.files import ONE_MINUTE, write_report
from .counts import current_counts, single_report, start_counts


class _RewriteReports:
    def __init__(self, out: str, reports_dir: str | None):
        self.out = out
        self.reports_dir = reports_dir

    def __call__(self, spark: SparkSession, batch_id: int) -> None:
        if not self.reports_dir:
            return
        counts = current_counts(spark, self.out, REPORTS)
        for r in REPORTS:
            write_report(single_report(counts, r), f"{self.reports_dir.rstrip('/')}/{r}.csv")


def start_lake_reports(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    reports_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    tz: str = "UTC",
) -> StreamingQuery:
    """Count alerts of newly committed lake lines; rewrite the report CSVs each trigger.

    ``lines`` is a stream of ``(path, line)`` rows, normally
    ``read_lake_lines(spark, lake, stream=True)``, which reads each committed
    file once. What is committed is the lake's own log's to say, file by file as
    it grows; a commit table read at the start would miss later files.
    """
    rows = lake_rows(lines)
    return start_counts(rows, REPORTS, out, checkpoint, trigger or ONE_MINUTE, threshold, tz,
                        after=_RewriteReports(out, reports_dir))


def current_lake_reports(spark: SparkSession, out: str) -> DataFrame:
    """The four reports as they stand, in one table (report, keys, total_alerts)."""
    return current_counts(spark, out, REPORTS)
