"""File outputs: the archive lake, report folders and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..schema import READING_FIELDS

ONE_MINUTE = {"processingTime": "1 minute"}
BOUNDED = {"availableNow": True}


def write_report(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace the CSV folder at ``path``; nulls become empty fields.

    Part files keep the frame's order, so a sorted report reads back sorted.
    """
    df.write.mode("overwrite").option("header", str(header).lower()).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_file(spark: SparkSession, folder: str, path: str) -> None:
    """Put a copy of the only part file in ``folder`` at ``path``; readers find the old file there or the new one, never neither."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, target = hadoop.Path(folder), hadoop.Path(path)
    (written,) = source.getFileSystem(conf).globStatus(hadoop.Path(source, "part-*"))
    # Only a file next to the target can replace it in one step.
    beside = hadoop.Path(target.getParent(), f".{target.getName()}.{source.getName()}.tmp")
    files = target.getFileSystem(conf)
    hadoop.FileUtil.copy(source.getFileSystem(conf), written.getPath(), files, beside, False, True, conf)
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(beside, target, how)


def write_lake(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "json",
    max_records_per_file: int | None = None,
) -> StreamingQuery:
    """Append readings to the lake as JSON Lines files, committing each batch to its log.

    The commit log (``_spark_metadata``) makes a batch visible only once all its
    files are written, so readers never see a failed attempt's files. The
    checkpoint must live outside the lake folder. ``max_records_per_file``
    splits a large task's output into several files of bounded size.
    """
    if checkpoint.rstrip("/").startswith(path.rstrip("/") + "/"):
        raise ValueError("keep the checkpoint outside the lake folder")
    w = (
        readings.select(*READING_FIELDS, *[c for c in (partition_by or []) if c not in READING_FIELDS])
        .writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONE_MINUTE))
    )
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path)
