"""Intermediate results as tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir

# Settings for the time of a write.
_SETTINGS = {
    # Delete shuffle files with the query that wrote them, not when the driver happens to collect garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows with long texts reach Python in batches of bounded size, not by their number.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}
# Paths of the tables that each running call of result_of has made.
_made: list[list[str]] = []


@contextmanager
def _thrifty(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new Parquet table under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage, and the table outlives the executors that wrote it.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    with _thrifty(spark):
        df.write.parquet(path)
    for paths in _made[-1:]:
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def result_of(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then delete all other tables that it stored on the way."""
    _made.append([])
    try:
        result = make()
    finally:
        paths = _made.pop()
    table = stored(result, name)
    hadoop, conf = table.sparkSession._jvm.org.apache.hadoop.fs, table.sparkSession._jsc.hadoopConfiguration()
    for path in paths:
        folder = hadoop.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
    return table
