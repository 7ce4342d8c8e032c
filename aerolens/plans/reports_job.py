"""The report job: recompute the alert reports from the whole lake and write them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.reports import REPORT_KEYS, REPORTS, TOTAL, alert_reports
from ..schema import ALERT_THRESHOLD
from ..sinks.files import write_report, write_table

COMBINED = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
        T.StructField(TOTAL, T.LongType()),
    ]
)


def report_schema(report: str) -> T.StructType:
    return T.StructType([COMBINED[k] for k in REPORT_KEYS[report]] + [COMBINED[TOTAL]])


def run_reports(
    spark: SparkSession,
    rows: DataFrame,
    out: str,
    work: str,
    threshold: float = ALERT_THRESHOLD,
    tz: str = "UTC",
) -> DataFrame:
    """Write ``<out>/<report>.csv`` for the four reports and return them as one table.

    The lake is scanned and decoded once: one grouping-sets aggregation builds
    all four reports, the result is stored once under ``work`` partitioned by
    report (cutting the lineage), and each CSV folder is then cut from its own
    partition, busiest first. Each folder is replaced; the four writes are not
    atomic as a set.
    """
    combined = alert_reports(rows, REPORTS, threshold, tz, ordered=False).select(*COMBINED.fieldNames())
    # Partitioned by report, so each CSV below reads only its own report's files.
    write_table(combined, work, partition_by=["report"])
    # A partition column comes back last; restore the table's column order.
    stored = spark.read.schema(COMBINED).parquet(work).select(*COMBINED.fieldNames())
    for r in REPORTS:
        keys = REPORT_KEYS[r]
        part = stored.where(F.col("report") == F.lit(r)).select(*keys, TOTAL)
        part = part.orderBy(F.col(TOTAL).desc(), *[F.col(k).asc_nulls_first() for k in keys])
        write_report(part, f"{out.rstrip('/')}/{r}.csv")
    rank = F.when(F.col("report") == REPORTS[0], 0)
    for i, r in enumerate(REPORTS[1:], start=1):
        rank = rank.when(F.col("report") == r, i)
    return stored.orderBy(rank, F.col(TOTAL).desc(), *[F.col(k).asc_nulls_first() for k in COMBINED.fieldNames()[1:5]])


def read_report(spark: SparkSession, out: str, report: str) -> DataFrame:
    """Read one written report folder back with its column types, busiest first.

    Spark reads part files in its own order, so the report order is applied again.
    """
    keys = REPORT_KEYS[report]
    df = spark.read.schema(report_schema(report)).csv(f"{out.rstrip('/')}/{report}.csv")
    return df.orderBy(F.col(TOTAL).desc(), *[F.col(k).asc_nulls_first() for k in keys])
