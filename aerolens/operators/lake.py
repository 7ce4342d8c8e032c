"""The archive lake as lines of JSON files plus the sink's commit log.

A lake is read as ``(path, line)`` rows (``spark.read.text`` with the file
path, or a table holding the same). Only files listed in the commit log belong
to the lake: leftovers of failed batch attempts and hand-copied files do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_codec import decode_json, is_blank
from ..schema import READING_FIELDS
from .joins import filter_by_keys


def committed_lines(lines: DataFrame, commits: DataFrame | None) -> DataFrame:
    """Lines of files the commit log lists; all lines when ``commits`` is None.

    Pass None for a lake read through Spark's own file-sink log, which already
    lists only committed files.
    """
    if commits is None:
        return lines
    if "action" in commits.columns:
        commits = commits.where(F.col("action") == "add")
    return filter_by_keys(lines, commits, on="path", keep=True)


def file_name(path: str = "path"):
    """The text after the last '/' of a path."""
    return F.substring_index(F.col(path), "/", -1)


def lake_rows(lines: DataFrame, commits: DataFrame | None = None, provenance: bool = True) -> DataFrame:
    """Decoded lake rows: the six reading fields, then ``input_file_name`` and ``file_name``.

    Blank lines give no row; repeated lines give repeated rows.
    """
    lines = committed_lines(lines, commits).where(~is_blank(F.col("line")))
    keep = [F.col("path").alias("input_file_name"), file_name().alias("file_name")] if provenance else []
    rows = decode_json(lines, F.col("line"), keep)
    if provenance:
        rows = rows.select(*READING_FIELDS, "input_file_name", "file_name")
    return rows


def orphan_files(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Files in the lake folder that the commit log does not list.

    Columns: path, lines (blank ones included) and bytes (UTF-8 length of every
    line plus one newline each).
    """
    stray = filter_by_keys(lines, commits, on="path", keep=False)
    return (
        stray.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.octet_length(F.col("line")) + F.lit(1)).cast("bigint").alias("bytes"),
        )
        .orderBy("path")
    )


def _kind(v):
    t = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        # Integers beyond 64 bits are decimals of 19 digits or more; shorter ones had a fraction, such as 5.0.
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit("int"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
        .otherwise(F.lit("string"))
    )


def infer_schema(lines: DataFrame, commits: DataFrame | None = None) -> DataFrame:
    """Field names and types over all committed lines, as schema inference sees them.

    bigint when every non-null value is an integer; double when all are numbers
    and one has a fraction or exponent; string when any value is a JSON string
    (or anything else); string for fields that are only ever null. Runs as a
    distributed aggregation: lines are parsed to VARIANT, exploded to
    (field, value kind) and reduced per field, so no line reaches the driver.
    """
    lines = committed_lines(lines, commits).where(~is_blank(F.col("line")))
    body = F.btrim(F.col("line"), F.lit(" \t\n\r"))
    # A variant can't hold a field name twice; a map can.
    repeated = F.from_json("line", "map<string,variant>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = F.coalesce(F.try_parse_json(F.col("line")).cast("map<string,variant>"), repeated)
    parsed = lines.select(F.when(body.startswith("{") & body.endswith("}"), whole).alias("v"))
    fields = parsed.select(F.explode("v").alias("key", "value")).select(
        "key", _kind(F.col("value")).alias("kind")
    )
    per_field = fields.groupBy("key").agg(
        F.count_if(F.col("kind") == "string").alias("strings"),
        F.count_if(F.col("kind") == "fraction").alias("fractions"),
        F.count_if(F.col("kind") == "int").alias("ints"),
    )
    dtype = (
        F.when(F.col("strings") > 0, F.lit("string"))
        .when(F.col("fractions") > 0, F.lit("double"))
        .when(F.col("ints") > 0, F.lit("bigint"))
        .otherwise(F.lit("string"))
    )
    return per_field.select(F.col("key").alias("column_name"), dtype.alias("data_type")).orderBy("column_name")


def archive_lag(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """How far the archive runs behind the producers, per committed batch.

    One row per batch of the commit log: files and rows it committed, the
    newest reading timestamp among its rows, its commit time, and ``lag_ms``
    (commit time minus that newest reading; null when no row has a timestamp).
    Rows are first reduced to one row per file (a partial aggregation), so the
    join with the log and the per-batch roll-up only move one row per file.
    """
    log = commits.where(F.col("action") == "add").select("path", "batch_id", "modification_time")
    rows = decode_json(lines.where(~is_blank(F.col("line"))), F.col("line"), ["path"]).select("path", "timestamp")
    per_file = rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("newest"))
    # Files of the log with no non-blank line still count as committed files.
    joined = log.join(per_file, "path", "left")
    per_batch = joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.max("newest").alias("newest_reading_ms"),
        F.max("modification_time").alias("committed_ms"),
    )
    return per_batch.select(
        "batch_id", "files", "rows", "newest_reading_ms", "committed_ms",
        F.try_subtract(F.col("committed_ms"), F.col("newest_reading_ms")).alias("lag_ms"),
    ).orderBy("batch_id")
