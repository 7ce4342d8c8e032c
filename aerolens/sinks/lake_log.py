"""Changing what a lake holds from a batch job, in one step, while its stream runs on.

The lake's commit log decides which files belong to it. New files are written
beside the old ones first, unseen by readers. Then one log file is replaced by
an edited copy, by a rename: readers find either the old list or the new one.
No log file gets a new number, as the stream would take its own next batch for
committed then. Old data files stay where they are, for readers that still use
the old list; ``operators.lake.orphan_files`` lists them for removal later.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.lake import log_batches, log_folder, read_log_lines, reader_path
from .files import replace_file


def write_unseen(lines: DataFrame, lake: str) -> DataFrame:
    """Write text ``lines`` as new files of the lake that readers don't see yet; return log lines for them.

    Readers only look at files right in the lake's folder. The files are
    written to a folder of their own first, which tells them from those that
    the stream writes meanwhile.
    """
    spark, folder = lines.sparkSession, f"{lake.rstrip('/')}/_new-{uuid.uuid4().hex}"
    lines.write.text(folder)
    hadoop = spark._jvm.org.apache.hadoop.fs
    source = hadoop.Path(folder)
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    entries = []
    for found in files.globStatus(hadoop.Path(source, "part-*")):
        target = hadoop.Path(source.getParent(), found.getPath().getName())
        if found.getLen():
            if not files.rename(found.getPath(), target):
                raise OSError(f"can't move {found.getPath()} into the lake")
            entry = {"path": files.makeQualified(target).toUri().toString(), "size": found.getLen(), "isDir": False,
                     "modificationTime": found.getModificationTime(), "blockReplication": found.getReplication(),
                     "blockSize": found.getBlockSize(), "action": "add"}
            entries.append((json.dumps(entry, separators=(",", ":")),))
    files.delete(source, True)
    return spark.createDataFrame(entries, "line string")


def entry_path() -> Column:
    return reader_path(F.get_json_object("line", "$.path"))


def _paths(lines: DataFrame) -> DataFrame:
    return lines.select(entry_path().alias("path"))


def write_log_file(lines: DataFrame, path: str) -> None:
    """Put a log file with these entries at ``path``, in place of any that is there.

    The lines are sorted on disk if need be, and never pass through the driver.
    """
    spark, folder = lines.sparkSession, work_dir(lines.sparkSession, "lake-log")
    first = spark.range(1).select(F.lit("v1").alias("line"), F.lit(0).alias("place"))
    whole = first.unionByName(lines.select("line", F.lit(1).alias("place"))).repartition(1).sortWithinPartitions("place", "line")
    whole.select("line").write.text(folder)
    replace_file(spark, folder, path)


def change_log(spark: SparkSession, lake: str, added: DataFrame, removed: DataFrame | None = None) -> None:
    """Take files into the lake, and others out of it, in one step.

    ``added`` has log lines, ``removed`` paths as the log or Spark's readers give them. Files can only be taken out if the
    compacted log lists them. The stream may compact the log at the same time,
    from what it read before the change; then the new log is changed likewise.
    """
    def newest() -> str:
        compacted, plain = log_batches(spark, lake)
        return f"{compacted[-1]}.compact" if compacted else str(plain[-1])

    gone = _paths(added) if removed is None else _paths(added).unionByName(removed.select(reader_path(F.col("path")).alias("path")))
    done = None
    while done != newest():
        done = newest()
        lines = read_log_lines(spark, f"{log_folder(lake)}/{done}").withColumn("path", entry_path())
        write_log_file(lines.join(gone, "path", "left_anti").select("line").unionByName(added), f"{log_folder(lake)}/{done}")
