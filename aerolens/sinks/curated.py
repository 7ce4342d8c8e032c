"""Clean readings as a table by day, and rejected readings as a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import READING
from ..session import work_dir

_READING = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING)
_CLEAN = f"{_READING}, copies bigint, day date"
_REJECTED = f"{_READING}, day date, copies bigint, bad_fields string"


def write_curated(readings: DataFrame, clean: str, rejected: str, files_a_day: int = 4) -> None:
    """Write rows of ``operators.curation.curated`` to two new Parquet tables.

    The clean one is partitioned by UTC day, each day in at most ``files_a_day``
    files: without a bound each task would add a file to each day it holds.
    Several files let a busy day be written, and later read, by several tasks.
    The readings are computed once and stored in between.
    """
    spark, both = readings.sparkSession, work_dir(readings.sparkSession, "curated")
    readings.write.parquet(both)
    stored = spark.read.schema(_REJECTED).parquet(both)
    file = F.pmod(F.xxhash64("id", "timestamp", "latitude"), F.lit(files_a_day))
    valid = stored.where("bad_fields is null").drop("bad_fields")
    valid.repartition("day", file).write.partitionBy("day").parquet(clean)
    stored.where("bad_fields is not null").write.parquet(rejected)


def read_curated(spark: SparkSession, clean: str, rejected: str) -> DataFrame:
    """The rows of both tables; ``bad_fields`` is null for clean ones."""
    valid = spark.read.schema(_CLEAN).parquet(clean).withColumn("bad_fields", F.lit(None).cast("string"))
    return valid.unionByName(spark.read.schema(_REJECTED).parquet(rejected)).select(*READING.fieldNames(), "day", "copies", "bad_fields")
