"""Keeping or dropping rows by a table of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_by_keys(big: DataFrame, keys: DataFrame, on: str, keep: bool) -> DataFrame:
    """Rows of ``big`` whose ``on`` value is (keep=True) or is not in ``keys``; keys may repeat.

    Spark sends the keys to all tasks or shuffles both sides, by their size in bytes.
    """
    return big.join(keys.select(on), on=on, how="left_semi" if keep else "left_anti")
