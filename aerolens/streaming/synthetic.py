"""Stand-in readings for feeding a topic in tests and demonstrations.

Every field is a pure function of (seed, row number), so a table or a stream
gives the same readings however Spark partitions the work. A uniform draw in
[0, 1) is the first 13 hex digits of ``md5("<seed>:<field>:<n>")`` over 2^52.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import DOMAINS

_SCALE = float(2**52)


def uniform(seed: int, field: str, n: Column) -> Column:
    """A reproducible uniform draw in [0, 1) for row ``n``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), n.cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(_SCALE)


def readings_from_counter(n: Column, ms: Column, seed: int) -> list[Column]:
    """The six reading columns for row number ``n`` (from 0) stamped at ``ms``."""
    cols = [
        (F.pmod(n, F.lit(2**31 - 1)) + F.lit(1)).cast("int").alias("id"),
        ms.cast("bigint").alias("timestamp"),
    ]
    for field, (lo, hi) in DOMAINS.items():
        cols.append((F.lit(lo) + uniform(seed, field, n) * F.lit(hi - lo)).alias(field))
    return cols


def synthesize(spark: SparkSession, rows: int, seed: int = 42, start_ms: int = 1_704_067_200_000,
               step_ms: int = 100) -> DataFrame:
    """``rows`` readings with ids from 1 and a clock advancing ``step_ms`` per reading."""
    n = F.col("id")
    return spark.range(rows).select(*readings_from_counter(n, F.lit(start_ms) + n * F.lit(step_ms), seed))


def synthesize_stream(spark: SparkSession, seed: int = 42, rows_per_second: int = 10) -> DataFrame:
    """An endless stream of readings at ``rows_per_second``, stamped with the generation time."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return rate.select(*readings_from_counter(F.col("value"), F.unix_millis(F.col("timestamp")), seed))
