"""Checks on the alerting itself: what was published, which threshold to use, how counts were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_codec import decode_json, is_blank
from ..functions.keys import normalized_reading
from ..functions.time import day_in_calendar
from ..schema import ALERT_THRESHOLD, READING_FIELDS
from .alerts import alerts
from .decode import decode_messages


def reconcile_alerts(readings: DataFrame, published: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Readings that the alerts topic holds too seldom or too often.

    Takes the messages of the readings topic and of the alerts topic. ``due``
    counts the alerts among the readings, ``published`` the messages of the
    alerts topic with the same six values; readings with equal counts are left
    out. Both sides are counted in one aggregation: a join would multiply
    repeated readings and lose those that only one side has.
    """
    due = alerts(decode_messages(readings, keep=()), threshold).select(*normalized_reading(), F.lit(1).alias("d"), F.lit(0).alias("p"))
    sent = decode_messages(published, keep=()).select(*normalized_reading(), F.lit(0).alias("d"), F.lit(1).alias("p"))
    counted = due.unionByName(sent).groupBy(*READING_FIELDS).agg(F.sum("d").alias("due"), F.sum("p").alias("published"))
    return counted.where("due <> published")


def threshold_plan(messages: DataFrame, steps: int = 100) -> DataFrame:
    """How many alerts each threshold 0, 1/steps, 2/steps, ... below 1 would raise, in all and in the busiest minute.

    A message is counted once, under the number of thresholds that its score is
    above. Sums from the highest score down then serve all thresholds, so a
    hundred of them cost one pass. Minutes are UTC minutes of append time.
    """
    minute = F.call_function("div", F.unix_seconds("timestamp"), F.lit(60)).alias("minute")
    rows = decode_messages(messages, keep=(minute,))
    score = F.col("dangerousity")
    # A product can round to either side of a threshold, so the nearest ones are compared as they are.
    sure = F.greatest(F.ceil(F.least(score, F.lit(1.0)) * steps) - 2, F.lit(0))
    passed = sure + sum(((sure + i < steps) & ((sure + i) / F.lit(float(steps)) < score)).cast("long") for i in range(4))
    level = F.when(F.isnan(score), F.lit(steps)).otherwise(passed).cast("int")
    counts = rows.select("minute", level.alias("level")).where("level > 0").groupBy("minute", "level").agg(F.count(F.lit(1)).alias("n"))
    from_top = Window.partitionBy("minute").orderBy(F.desc("level"))
    levels = counts.withColumn("together", F.sum("n").over(from_top)).groupBy("level").agg(F.sum("n").alias("n"), F.max("together").alias("most"))
    # What passes some thresholds passes all lower ones. Every threshold has a row, if only with zeros.
    raised = levels.select(F.explode(F.sequence(F.lit(0), F.col("level") - 1)).alias("step"), "n", "most")
    none = messages.sparkSession.range(steps).select(F.col("id").cast("int").alias("step"), F.lit(0).alias("n"), F.lit(0).alias("most"))
    total = raised.unionByName(none).groupBy("step").agg(F.sum("n").alias("alerts"), F.max("most").alias("busiest_minute"))
    return total.select((F.col("step") / F.lit(float(steps))).alias("threshold"), "alerts", "busiest_minute").orderBy("threshold")


def alert_count_revisions(lines: DataFrame, commits: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """How each day's alert count grew as late readings were archived.

    One row for each UTC ``day`` of readings and UTC ``commit_day`` that added
    alerts to it: ``added``, and ``total_alerts`` up to then, which is what a
    report at the end of that day showed. Readings without a usable timestamp
    have a null day. Alerts are counted by file first, so the join with the
    commit log and the running totals only move counts.
    """
    rows = decode_json(lines.where(~is_blank(F.col("line"))), F.col("line"), ["path"])
    by_file = alerts(rows, threshold).groupBy("path", day_in_calendar(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    log = commits.where("action = 'add'").select("path", day_in_calendar(F.col("modification_time")).alias("commit_day"))
    added = by_file.join(log, "path").groupBy("day", "commit_day").agg(F.sum("n").alias("added"))
    so_far = Window.partitionBy("day").orderBy("commit_day")
    return added.withColumn("total_alerts", F.sum("added").over(so_far)).orderBy("day", "commit_day")
