"""Reading an archive lake folder written by the streaming file sink."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_ENTRY = "path string, size bigint, isDir boolean, modificationTime bigint, blockReplication int, blockSize bigint, action string"


def read_lake_lines(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lake as ``(path, line)`` rows, one per line of each committed file.

    Reading the lake root goes through the sink's ``_spark_metadata`` log, so
    files of failed batch attempts or copied in by hand are never read; as a
    stream each newly committed file is read once.
    """
    if stream:
        reader = spark.readStream.option("lineSep", "\n")
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.text(path)
    else:
        df = spark.read.option("lineSep", "\n").text(path)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_all_lake_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every data file under the lake folder, listed in the log or not (for audits).

    Reading the folder itself would go through the sink's log; a glob over its
    entries lists the files directly.
    """
    df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{json,txt}")
        .text(f"{path.rstrip('/')}/*")
    )
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def log_batches(spark: SparkSession, lake: str) -> tuple[list[int], list[int]]:
    """Numbers of the compacted and of the plain log files, in ascending order.

    A log file is named after its batch. A compacted one (``9.compact``) lists
    the files of all batches so far, so the newest of these and the plain ones
    after it say what is in the lake. Earlier ones are deleted after a while.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(log_folder(lake))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    compacted = [int(n.removesuffix(".compact")) for n in names if re.fullmatch(r"\d+\.compact", n)]
    return sorted(compacted), sorted(int(n) for n in names if n.isdecimal())


def log_folder(lake: str) -> str:
    return f"{lake.rstrip('/')}/_spark_metadata"


def reader_path(path: Column) -> Column:
    """A path of the log as Spark's readers report it: they write ``scheme:/path`` where the log has ``scheme:///path``."""
    return F.regexp_replace(path, r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Entries of one log file (or a pattern) as JSON ``line``, read in splits.

    Spark's SQL readers skip ``_spark_metadata`` folders, hence the text input of Spark's core.
    """
    lines = spark.createDataFrame(spark.sparkContext.textFile(path).map(lambda line: (line,)), "line string")
    return lines.where(F.col("line").startswith("{"))


def read_commit_log(spark: SparkSession, lake: str) -> DataFrame:
    """The lake's commit log in the commit layout, one row per committed file.

    ``batch_id`` is null for files whose own log file is gone: a compacted log
    doesn't tell the batches that it sums up. Compacted logs grow with the lake
    and are read in splits; only the few plain ones are read whole.
    """
    compacted, plain = log_batches(spark, lake)
    folder, newest = log_folder(lake), max(compacted, default=-1)
    entries = spark.createDataFrame([], "line string, seen bigint")
    for batch in compacted:
        entries = entries.unionByName(read_log_lines(spark, f"{folder}/{batch}.compact").withColumn("seen", F.lit(batch).cast("bigint")))
    if plain:
        whole = spark.sparkContext.wholeTextFiles(",".join(f"{folder}/{batch}" for batch in plain))
        rows = whole.flatMap(lambda kv: [(line, int(kv[0].rsplit("/", 1)[-1])) for line in kv[1].split("\n") if line.startswith("{")])
        entries = entries.unionByName(spark.createDataFrame(rows, entries.schema))
    # What the oldest compacted log lists may be older than itself, unless all logs before it are still there.
    told = F.col("seen") != (compacted[0] if compacted and compacted[0] not in (0, len([b for b in plain if b < compacted[0]])) else -1)
    parsed = entries.select(F.from_json("line", _LOG_ENTRY).alias("e"), "seen")
    files = parsed.groupBy(reader_path(F.col("e.path")).alias("path")).agg(
        F.max_by("e", "seen").alias("e"), F.min("seen").alias("seen"), F.max("seen").alias("last"))
    return files.where(F.col("last") >= newest).select(
        "path",
        F.col("e.size").alias("size"),
        F.col("e.isDir").alias("is_dir"),
        F.col("e.modificationTime").alias("modification_time"),
        F.col("e.blockReplication").alias("block_replication"),
        F.col("e.blockSize").alias("block_size"),
        F.col("e.action").alias("action"),
        F.when(told, F.col("seen")).alias("batch_id"),
    )
