import time

from pyspark.sql import functions as F

from aerolens.operators.alerts import encode_messages
from aerolens.session import shared_dir, work_dir
from aerolens.sources.object_store import lake_uri, object_store_conf
from aerolens.sources.topic import topic_options
from aerolens.sinks.topic import topic_sink_options
from aerolens.streaming.synthetic import synthesize, synthesize_stream

from .brute import rows


def test_synthesis_does_not_depend_on_partitioning(spark):
    a = synthesize(spark, 500, seed=7)
    b = synthesize(spark, 500, seed=7).repartition(7)
    assert rows(a) == rows(b)
    r = a.agg(F.min("latitude"), F.max("latitude"), F.min("dangerousity"), F.max("dangerousity"),
              F.min("id"), F.max("id"), F.count_if(F.col("dangerousity") > 0.9)).collect()[0]
    assert -90 <= r[0] and r[1] < 90 and 0 <= r[2] and r[3] < 1 and (r[4], r[5]) == (1, 500)
    assert 20 <= r[6] <= 90


def test_synthetic_stream_runs(spark, tmp_dir):
    q = (encode_messages(synthesize_stream(spark, seed=1, rows_per_second=50))
         .writeStream.format("memory").queryName("synthetic_msgs")
         .option("checkpointLocation", tmp_dir + "/ck").trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 60
        while spark.table("synthetic_msgs").count() == 0 and time.time() < deadline:
            q.awaitTermination(1)
    finally:
        q.stop()
    assert spark.table("synthetic_msgs").count() > 0


def test_topic_options():
    opts = topic_options("b1:9092,b2:9092", "uav.readings", max_offsets_per_trigger=10000, min_partitions=24)
    assert opts["subscribe"] == "uav.readings" and opts["startingOffsets"] == "earliest"
    assert opts["failOnDataLoss"] == "false" and opts["minPartitions"] == "24"
    assert "group.id" not in opts and "kafka.group.id" not in opts
    sink = topic_sink_options("b1:9092", "uav.alerts")
    assert sink["topic"] == "uav.alerts" and sink["kafka.acks"] == "all"
    assert topic_sink_options("b1:9092", "t", **{"kafka.acks": "1"})["kafka.acks"] == "1"


def test_object_store_conf():
    conf = object_store_conf("http://store.invalid:9000")
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store.invalid:9000"
    assert not any("secret" in k for k in conf)
    assert lake_uri("fleet-archive", "/readings/") == "s3a://fleet-archive/readings"


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)
