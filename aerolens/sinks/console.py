"""Printing micro-batches where they are processed."""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def _print(rows: Iterator[Row], title: str) -> None:
    print(title)
    for row in rows:
        print(row["line"])


def print_batch(batch: DataFrame, batch_id: int, columns: tuple[str, ...] = ("key", "value"), folder: str | None = None) -> None:
    """Print every row of the batch, untruncated, one ``key | value`` line each.

    Each task prints its own rows: on the console of a local session, and in the
    executors' logs on a cluster. No row passes through the driver, so a large
    batch costs no more than its tasks. With ``folder`` the lines go to text
    files under ``<folder>/batch=<id>`` instead, which a re-run batch replaces.
    """
    shown = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    lines = batch.select(F.concat_ws(" | ", *shown).alias("line"))
    if folder:
        lines.write.mode("overwrite").text(f"{folder.rstrip('/')}/batch={batch_id}")
    else:
        lines.foreachPartition(functools.partial(_print, title=f"Batch: {batch_id}, {' | '.join(columns)}"))
