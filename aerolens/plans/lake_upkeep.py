"""Jobs that keep the archive lake in order: fewer files, and no readings left outside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_codec import decode_json, encode_value, is_blank
from ..functions.keys import normalized_reading
from ..schema import READING, READING_FIELDS
from ..sinks.lake_log import change_log, entry_path, write_unseen
from ..sources.lake import log_batches, log_folder, read_all_lake_lines, read_commit_log, read_log_lines


def compact_lake(spark: SparkSession, lake: str, file_bytes: int = 128 * 1024 * 1024, files_at_once: int = 10_000) -> int:
    """Rewrite small files of the lake as files of about ``file_bytes``; return how many were replaced.

    Lines are copied as they are, but for blank ones. Only files of less than half that
    size are rewritten, so each line moves once or twice in its life. Files are
    taken from the compacted part of the commit log, ``files_at_once`` in each
    step, which bounds what the driver lists. Each step takes effect at once,
    and a run that fails between steps can simply be repeated.
    """
    replaced = 0
    while compacted := log_batches(spark, lake)[0]:
        entries = read_log_lines(spark, f"{log_folder(lake)}/{compacted[-1]}.compact")
        size = F.get_json_object("line", "$.size").cast("bigint").alias("size")
        old = entries.select(entry_path().alias("path"), size).where(F.col("size") < file_bytes // 2)
        small = old.orderBy("size", "path").limit(files_at_once).collect()
        total = sum(f["size"] for f in small)
        files = -(-total // file_bytes) or 1
        if len(small) <= files:
            break
        paths = [f["path"] for f in small]
        lines = spark.read.option("lineSep", "\n").text(paths)
        new = write_unseen(lines.where(~is_blank(F.col("value"))).coalesce(files), lake)
        change_log(spark, lake, new, spark.createDataFrame([(p,) for p in paths], "path string"))
        replaced += len(paths)
    return replaced


def _readings(lines: DataFrame) -> DataFrame:
    """Decoded lines; an id that is given as a text of digits counts as that number."""
    given = F.from_json("line", "id string")["id"]
    rows = decode_json(lines.where(~is_blank(F.col("line"))), F.col("line"), ["in_lake", given.alias("given")], valid_as="valid")
    number = F.when(F.col("valid") & F.col("given").rlike("^[0-9]+$"), F.col("given").try_cast("int"))
    return rows.withColumn("id", F.coalesce("id", number)).select("in_lake", *normalized_reading())


def recover_orphans(spark: SparkSession, lake: str) -> DataFrame:
    """Take readings into the lake that only files outside its commit log hold; return them.

    Such files are hand-copied backfills or leftovers of failed batches. Each
    distinct reading is added once, if the lake doesn't have it yet, so a second
    run finds nothing. Readings are compared by one aggregation, in which the
    lake's many rows are collapsed before they move.
    """
    lines = read_all_lake_lines(spark, lake)
    committed = read_commit_log(spark, lake).select("path", F.lit(True).alias("in_lake"))
    known = lines.join(committed, "path", "left").select("line", F.coalesce("in_lake", F.lit(False)).alias("in_lake"))
    readings = _readings(known).groupBy(*READING_FIELDS).agg(F.bool_or("in_lake").alias("in_lake"))
    some = F.coalesce(*(F.col(f).cast("string") for f in READING_FIELDS)).isNotNull()
    new = write_unseen(readings.where(~F.col("in_lake") & some).select(encode_value()), lake)
    paths = [f["path"] for f in new.select(entry_path().alias("path")).collect()]
    if not paths:
        return spark.createDataFrame([], READING)
    change_log(spark, lake, new)
    return decode_json(spark.read.text(paths), F.col("value"), [])
