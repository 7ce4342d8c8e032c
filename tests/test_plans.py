"""Physical plans: no Python in any batch query, scans read only needed columns."""

import inspect

import pytest
from pyspark.sql import functions as F

from aerolens.operators import reports as R
from aerolens.operators.alerts import alerts
from aerolens.operators.decode import decode_messages
from aerolens.operators.lake import lake_rows
from aerolens.plans import queries as Q

from .brute import explain

BATCH = [n for n, f in inspect.getmembers(Q, inspect.isfunction) if f.__module__ == Q.__name__ and not n.startswith("_")]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_plan(spark, sf001, name):
    plan = explain(getattr(Q, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_offset_gaps_reads_two_columns(spark, sf001):
    plan = explain(Q.topic_offset_gaps(spark, sf001))
    assert "ReadSchema: struct<partition:int,offset:bigint>" in plan


def test_lake_scan_prunes_and_broadcasts_commits(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/lake_lines.parquet")
    commits = spark.read.parquet(f"{sf001}/lake_commits.parquet")
    plan = explain(R.total_alerts(lake_rows(lines, commits)))
    assert "ReadSchema: struct<path:string,line:string>" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "ReadSchema: struct<path:string,action:string>" in plan


def test_one_json_parse_under_a_filter(spark, sf001):
    df = decode_messages(spark.read.parquet(f"{sf001}/reading_messages.parquet")).where(F.col("dangerousity") > 0.9)
    plan = explain(df, "extended").split("== Physical Plan ==")[1]
    assert plan.count("from_json(") == 1


def test_reports_share_one_shuffle(spark, sf001):
    df = Q.reports_from_topic(spark, sf001)
    df.collect()
    final = explain(df, "simple").split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final and "Expand" in final
    # One scan and one aggregation shuffle serve all three reports.
    assert final.count("FileScan parquet") == 1
    assert final.count("Exchange hashpartitioning(day_of_week") == 1


def test_row_queries_do_not_shuffle(spark, sf001):
    for query in (Q.decode_readings, Q.alert_filter, Q.alert_text):
        assert "Exchange" not in explain(query(spark, sf001), "simple")


def test_alert_rule_reaches_the_scan(spark, tmp_dir):
    # Made-up scores.
    spark.createDataFrame([(0.5,), (0.95,), (None,)], "dangerousity double").write.parquet(tmp_dir + "/lake")
    found = alerts(spark.read.parquet(tmp_dir + "/lake"))
    assert "GreaterThan(dangerousity,0.9)" in explain(found, "formatted") and found.count() == 1


def test_stored_reports_are_not_sorted(spark, sf001):
    lake = Q._lake(spark, sf001)
    assert "rangepartitioning" in explain(R.alert_reports(lake), "simple")
    assert "rangepartitioning" not in explain(R.alert_reports(lake, ordered=False), "simple")
