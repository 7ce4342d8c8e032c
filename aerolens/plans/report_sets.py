"""Publishing the alert reports as one set, so that nobody reads reports of two runs together."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import REPORTS, TOTAL
from ..session import work_dir
from ..sinks.files import replace_file
from .reports_job import COMBINED, read_report, run_reports

_KEYS = COMBINED.fieldNames()[:-1]


def publish_reports(spark: SparkSession, rows: DataFrame, out: str, **options) -> str:
    """Write the four reports to a new folder under ``out`` and then show them; return the folder.

    The file ``current`` names the folder that readers should use. It is
    replaced in one step, after the last report is complete. A failed run
    leaves it, and the set it names, as they were. Earlier sets stay, for readers that still use them.
    """
    out = out.rstrip("/")
    name = f"set-{uuid.uuid4().hex}"
    run_reports(spark, rows, f"{out}/{name}", work_dir(spark, "report-table"), **options)
    pointer = work_dir(spark, "report-set")
    spark.createDataFrame([(name,)], "name string").coalesce(1).write.text(pointer)
    replace_file(spark, pointer, f"{out}/current")
    return f"{out}/{name}"


def current_set(spark: SparkSession, out: str) -> str | None:
    """Folder of the set that is published now, or None before the first. Read all four reports from this one folder."""
    out = out.rstrip("/")
    try:
        return f"{out}/{spark.read.text(f'{out}/current').first()[0]}"
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_set(spark: SparkSession, folder: str) -> DataFrame:
    """The four reports of one set in one table: ``report``, the keys of all reports, and the count."""
    tables = [read_report(spark, folder, r).withColumn("report", F.lit(r)) for r in REPORTS]
    whole = spark.createDataFrame([], COMBINED)
    for table in tables:
        whole = whole.unionByName(table, allowMissingColumns=True)
    return whole


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures that differ between two sets, with both counts; 0 where a set lacks one."""
    zero = F.lit(0).cast("bigint")
    old = before.select(*_KEYS, F.col(TOTAL).alias("old"), zero.alias("new"))
    new = after.select(*_KEYS, zero.alias("old"), F.col(TOTAL).alias("new"))
    both = old.unionByName(new).groupBy(*_KEYS).agg(F.sum("old").alias("alerts_before"), F.sum("new").alias("alerts_after"))
    return both.where("alerts_before <> alerts_after")
