"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the least node around it."""
    if larger:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = sides.join(least, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        hung = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return hung.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b): ``node`` and ``root``, the least node it is connected with.

    Alternates two kinds of star rewriting. Neither adds edges, a node's
    neighbours are only ever reduced to their least, and the number of rounds
    grows with the logarithm of the graph's size. Loops (a = b) are ignored.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    seen = None
    while True:
        edges = stored(_stars(_stars(edges, True), False), "stars")
        # The sum is taken over decimals: it tells apart any two rounds and can't overflow.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = now
