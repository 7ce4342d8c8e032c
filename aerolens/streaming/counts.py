"""Live alert counts kept in checkpointed streaming state.

One streaming aggregation (grouping sets, so every report shares one state
store and one shuffle) runs in update mode: each trigger emits only the groups
whose count changed, with their full running count. Those rows are written as
a change set under ``<out>/changes/batch_id=<n>`` (replaced if the batch is
re-run, so a restart never double counts). The current report is the latest
row of each group across change sets. Every ``compact_every`` triggers the
current counts are also stored as a snapshot, so reading the current report
needs only the latest snapshot plus the change sets written after it
(partition pruning on ``batch_id`` skips the older ones).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.alerts import alerts
from ..operators.reports import REPORT_KEYS, TOTAL, busiest_first, day_of_week, hour_of_day
from ..schema import ALERT_THRESHOLD
from ..sinks.files import ONE_MINUTE

_KEY_TYPES = {
    "day_of_week": T.StringType(),
    "hour_of_day": T.IntegerType(),
    "altitude": T.DoubleType(),
    "file_name": T.StringType(),
}


def _keys(reports: tuple[str, ...]) -> list[str]:
    keys: list[str] = []
    for r in reports:
        keys.extend(k for k in REPORT_KEYS[r] if k not in keys)
    return keys


def running_counts(rows: DataFrame, reports: tuple[str, ...], threshold: float = ALERT_THRESHOLD,
                   tz: str = "UTC") -> DataFrame:
    """Alert counts for ``reports`` as one aggregation, labelled by ``report``."""
    keys = _keys(reports)
    exprs = {
        "day_of_week": day_of_week(tz),
        "hour_of_day": hour_of_day(tz),
        "altitude": F.col("altitude"),
        "file_name": F.col("file_name"),
    }
    base = alerts(rows, threshold).select(*[exprs[k] for k in keys])
    if len(reports) == 1:
        grouped = base.groupBy(*REPORT_KEYS[reports[0]]).agg(F.count(F.lit(1)).alias(TOTAL))
        return grouped.select(F.lit(reports[0]).alias("report"),
                              *[(F.col(k) if k in REPORT_KEYS[reports[0]] else F.lit(None).cast(_KEY_TYPES[k])).alias(k)
                                for k in keys], TOTAL)
    sets = [list(REPORT_KEYS[r]) for r in reports]
    grouped = base.groupingSets(sets, *keys).agg(F.count(F.lit(1)).alias(TOTAL), F.grouping_id().alias("__gid"))
    name = F.lit(None).cast("string")
    for r in reports:
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in REPORT_KEYS[r])
        name = F.when(F.col("__gid") == gid, F.lit(r)).otherwise(name)
    return grouped.select(name.alias("report"), *keys, TOTAL)


COMPACT_EVERY = 20


class _ChangeWriter:
    def __init__(self, out: str, reports: tuple[str, ...], after=None, compact_every: int = COMPACT_EVERY):
        self.out = out.rstrip("/")
        self.reports = reports
        self.after = after
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{self.out}/changes/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            # A batch that runs again must not read the snapshot that it replaces.
            snapshot = current_counts(spark, self.out, self.reports, with_total_row=False, before=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{self.out}/snapshots/upto={batch_id}")
        if self.after is not None:
            self.after(spark, batch_id)


def start_counts(rows: DataFrame, reports: tuple[str, ...], out: str, checkpoint: str, trigger: dict | None = None,
                 threshold: float = ALERT_THRESHOLD, tz: str = "UTC", after=None,
                 compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep ``reports`` current over a stream of decoded rows.

    ``after(spark, batch_id)`` runs once a trigger's changes are written (for
    example to rewrite report files).
    """
    return (
        running_counts(rows, reports, threshold, tz)
        .writeStream.outputMode("update")
        .foreachBatch(_ChangeWriter(out, reports, after, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONE_MINUTE))
        .start()
    )


def _schema(keys: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("report", T.StringType())]
        + [T.StructField(k, _KEY_TYPES[k]) for k in keys]
        + [T.StructField(TOTAL, T.LongType())]
    )


def _latest_snapshot(spark: SparkSession, out: str, keys: list[str], before: int | None) -> tuple[int, DataFrame] | None:
    path = f"{out}/snapshots"
    try:
        snaps = spark.read.schema(_schema(keys).add("upto", T.LongType())).parquet(path)
        if before is not None:
            snaps = snaps.where(F.col("upto") < before)
        upto = snaps.agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None
    if upto is None:
        return None
    return upto, snaps.where(F.col("upto") == F.lit(upto)).drop("upto")


def current_counts(spark: SparkSession, out: str, reports: tuple[str, ...], with_total_row: bool = True,
                   before: int | None = None) -> DataFrame:
    """The latest count of every group, in the layout of ``alert_reports``.

    The total row is present (0) even before any alert arrived. ``before``
    leaves out snapshots taken at that batch or later.
    """
    out = out.rstrip("/")
    keys = _keys(reports)
    changes = spark.read.schema(_schema(keys).add("batch_id", T.LongType())).parquet(f"{out}/changes")
    snap = _latest_snapshot(spark, out, keys, before)
    if snap is not None:
        upto, base = snap
        changes = changes.where(F.col("batch_id") > F.lit(upto)).unionByName(base.withColumn("batch_id", F.lit(upto)))
    if TOTAL in reports and with_total_row:
        # A zero total at batch -1: any real total row is newer and wins, so the
        # total is present (0) even before the first alert, in one aggregation.
        zero = spark.range(1).select(
            F.lit(TOTAL).alias("report"),
            *[F.lit(None).cast(_KEY_TYPES[k]).alias(k) for k in keys],
            F.lit(0).cast("bigint").alias(TOTAL),
            F.lit(-1).cast("bigint").alias("batch_id"),
        )
        changes = changes.unionByName(zero)
    return changes.groupBy("report", *keys).agg(F.max_by(F.col(TOTAL), F.col("batch_id")).alias(TOTAL))


def single_report(counts: DataFrame, report: str) -> DataFrame:
    """One report's rows out of a combined count table, busiest first."""
    keys = REPORT_KEYS[report]
    return busiest_first(counts.where(F.col("report") == F.lit(report)).select(*keys, TOTAL), keys)
