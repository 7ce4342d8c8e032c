"""Linking the members of many overlapping groups without comparing all of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .stored import result_of, stored


def link_groups(members: DataFrame, may_link: Callable[[str, str], Column], linked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links between members that share a group: enough to join all that are connected.

    ``members`` has ``group`` (a number), ``rank`` (a number), and ``own``, a
    struct of numbers with the member's ``key``. ``may_link`` is a cheap
    necessary condition on two such structs, ``linked`` keeps the true links of
    a table of distinct pairs (a < b).

    Most groups have one member. They are found by a count, which moves nothing
    but group numbers, and take no further part. First each member is paired with its group's hub, one of least rank. Then
    only members of groups that are still in several components are paired
    across those. A pair that is skipped is connected already, so the
    components are exact, and a group of near copies costs its size.
    """

    def pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
        keys = F.col(f"{a}.key"), F.col(f"{b}.key")
        found = rows.where(keys[0] != keys[1]).where(may_link(a, b)).select(F.least(*keys).alias("a"), F.greatest(*keys).alias("b"))
        return stored(found.distinct(), "pairs")

    # Field by field, as sums over numbers need no sort. All fields come from the same row.
    fields = members.schema["own"].dataType.names

    def meetings() -> DataFrame:
        shared = stored(members.groupBy("group").count().where("count > 1").select("group"), "shared-groups")
        several = stored(members.join(shared, "group", "left_semi"), "members")
        hubs = several.groupBy("group").agg(*(F.min_by(F.col("own")[name], "rank").alias(name) for name in fields))
        return several.select("group", "own").join(hubs.select("group", F.struct(*fields).alias("hub")), "group")

    met = result_of(meetings, "meetings")
    links = result_of(lambda: linked(pairs(met, "hub", "own")), "links")
    roots = result_of(lambda: components(links), "roots").select(F.col("node").alias("key"), "root")
    rooted = met.select("group", "own", F.col("own.key").alias("key")).join(roots, "key", "left").select("group", "own", F.coalesce("root", "key").alias("root"))
    apart = rooted.groupBy("group").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("group")
    rooted = stored(rooted.join(apart, "group"), "apart")
    one, two = (rooted.select("group", F.col("own").alias(x), F.col("root").alias(f"root_{x}")) for x in ("one", "two"))
    across = one.join(two, "group").where("root_one < root_two")
    return result_of(lambda: links.unionByName(linked(pairs(across, "one", "two"))), "links")
