import collections
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolens.operators import dedup as D
from aerolens.operators import lake as L
from aerolens.operators.decode import decode_messages
from aerolens.sources.lake import read_all_lake_lines, read_commit_log, read_lake_lines

from .brute import canon, decode
from .golden import ROOT, lake_frames


def test_distinct_readings_whole_topic(spark, data_root):
    path = os.path.join(data_root, "odd", "reading_messages.parquet")
    want = collections.Counter(tuple(canon(x) for x in decode(v)) for v in pq.read_table(path, columns=["value"])["value"].to_pylist())
    got = D.distinct_readings(decode_messages(spark.read.parquet(path), keep=())).collect()
    assert {tuple(canon(x) for x in tuple(r)[:6]): r.copies for r in got} == dict(want)
    assert sum(r.copies for r in got) == sum(want.values())


def test_distinct_readings_fold_nan_and_zero(spark):
    df = spark.createDataFrame([(1, 1, -0.0, 0.0, float("nan"), 1.0), (1, 1, 0.0, -0.0, float("nan"), 1.0),
                                (None, None, None, None, None, None), (None, None, None, None, None, None)],
                               "id int, timestamp bigint, latitude double, longitude double, altitude double, dangerousity double")
    got = sorted(r.copies for r in D.distinct_readings(df).collect())
    assert got == [2, 2]


def test_distinct_messages(spark, data_root):
    path = os.path.join(data_root, "odd", "alert_messages.parquet")
    t = pq.read_table(path, columns=["key", "value"]).to_pydict()
    want = collections.Counter(zip(t["key"], t["value"]))
    got = {(None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value)): r.copies
           for r in D.distinct_messages(spark.read.parquet(path)).collect()}
    assert got == dict(want)


def test_delivery_keys_equal_exactly_for_equal_readings(spark, data_root):
    path = os.path.join(data_root, "odd", "alert_messages.parquet")
    t = pq.read_table(path, columns=["partition", "offset", "value"]).to_pydict()
    reading = {(p, o): tuple(canon(x) for x in decode(v)) for p, o, v in zip(t["partition"], t["offset"], t["value"])}
    keys = {(r.partition, r.offset): r.delivery_key for r in D.with_delivery_key(decode_messages(spark.read.parquet(path))).collect()}
    assert all(k is not None for k in keys.values())
    by_reading = collections.defaultdict(set)
    for pos, k in keys.items():
        by_reading[reading[pos]].add(k)
    assert all(len(s) == 1 for s in by_reading.values())
    assert len({next(iter(s)) for s in by_reading.values()}) == len(by_reading)


def test_lake_rows_only_committed_and_not_blank(spark):
    lines, commits = lake_frames(spark)
    got = L.lake_rows(lines, commits).collect()
    assert len(got) == 9
    assert {r.file_name for r in got} == {"a.json", "b.json"}
    assert all(r.input_file_name.startswith(ROOT) for r in got)


def test_orphan_files(spark):
    lines, commits = lake_frames(spark)
    got = [tuple(r) for r in L.orphan_files(lines, commits.select("path")).collect()]
    body = json.dumps({"id": 99, "dangerousity": 0.99})
    assert got == [(ROOT + "stray.json", 1, len(body.encode()) + 1)]


def _infer_brute(lines):
    kinds = collections.defaultdict(set)
    for line in lines:
        if not line.strip(" \t\n\r"):
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            if v is None:
                kinds[k].add("null")
            elif isinstance(v, bool) or isinstance(v, (str, dict, list)):
                kinds[k].add("string")
            elif isinstance(v, int):
                kinds[k].add("int")
            else:
                kinds[k].add("fraction")
    out = []
    for k in sorted(kinds):
        s = kinds[k]
        t = "string" if "string" in s else "double" if "fraction" in s else "bigint" if "int" in s else "string"
        out.append((k, t))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_inference(spark, data_root, folder):
    lines = spark.read.parquet(os.path.join(data_root, folder, "lake_lines.parquet")).select("path", "line")
    commits = spark.read.parquet(os.path.join(data_root, folder, "lake_commits.parquet")).select("path", "action")
    committed = {r.path for r in commits.collect()}
    want = _infer_brute(r.line for r in lines.collect() if r.path in committed)
    assert [tuple(r) for r in L.infer_schema(lines, commits).collect()] == want


def test_schema_inference_small(spark):
    # Made-up lake lines for the test, including a blank and a non-JSON line.
    df = spark.createDataFrame(
        [("p", '{"a":1,"b":1,"c":1,"d":null}'), ("p", '{"a":2,"b":2.5,"c":"NaN"}'), ("p", "{}"), ("p", ""), ("p", "junk")],
        "path string, line string",
    )
    assert [tuple(r) for r in L.infer_schema(df).collect()] == [("a", "bigint"), ("b", "double"), ("c", "string"), ("d", "string")]


def test_schema_inference_long_integers_and_repeated_fields(spark):
    # Made-up lake lines: integers beyond 64 bits, a whole number with a fraction, a field given twice, broken objects.
    lines = ['{"a":12345678901234567890,"b":5.0}', '{"c":1,"c":2,"d":"x"}', '{"e":1,"e":2,f}', "{'g':1,'g':2}"]
    df = spark.createDataFrame([("p", line) for line in lines], "path string, line string")
    assert [tuple(r) for r in L.infer_schema(df).collect()] == [("a", "bigint"), ("b", "double"), ("c", "bigint"), ("d", "string")]


def test_real_sink_folder_log(spark, tmp_dir):
    df = spark.createDataFrame([(1, 0.95), (2, 0.5)], "id int, dangerousity double")
    df.write.json(tmp_dir + "/src")
    q = (spark.readStream.schema("id int, dangerousity double").json(tmp_dir + "/src")
         .writeStream.format("json").option("checkpointLocation", tmp_dir + "/ck").trigger(availableNow=True))
    q.start(tmp_dir + "/lake").awaitTermination()
    # A stray file not in the sink's log must stay invisible.
    with open(os.path.join(tmp_dir, "lake", "part-99999-stray-c000.json"), "w") as fh:
        fh.write('{"id":3,"dangerousity":0.99}\n')
    lines = read_lake_lines(spark, tmp_dir + "/lake")
    assert sorted(L.lake_rows(lines).select("id").rdd.flatMap(lambda r: r).collect()) == [1, 2]
    log = read_commit_log(spark, tmp_dir + "/lake")
    assert log.where(F.col("action") == "add").count() == log.count() >= 1
    # A hand-copied file in a sub-folder is not in the log either.
    os.makedirs(os.path.join(tmp_dir, "lake", "manual"))
    with open(os.path.join(tmp_dir, "lake", "manual", "backfill.json"), "w") as fh:
        fh.write('{"id": "4", "dangerousity": 0.5}\n\n')
    assert L.lake_rows(read_lake_lines(spark, tmp_dir + "/lake")).count() == 2
    everything = read_all_lake_lines(spark, tmp_dir + "/lake")
    assert everything.count() == 5
    orphans = L.orphan_files(everything, log.select("path")).collect()
    assert sorted((r.path.rsplit("/", 1)[-1], r.lines) for r in orphans) == [
        ("backfill.json", 2), ("part-99999-stray-c000.json", 1)]


def test_commit_log_across_compaction(spark, tmp_dir):
    src = tmp_dir + "/src"
    for i in range(12):
        spark.createDataFrame([(i, 0.95)], "id int, dangerousity double").coalesce(1).write.mode("append").json(src)
    q = (spark.readStream.schema("id int, dangerousity double").option("maxFilesPerTrigger", 1).json(src)
         .writeStream.format("json").option("checkpointLocation", tmp_dir + "/ck").trigger(availableNow=True)
         .start(tmp_dir + "/lake"))
    q.awaitTermination()
    assert any(name.endswith(".compact") for name in os.listdir(tmp_dir + "/lake/_spark_metadata"))
    log = read_commit_log(spark, tmp_dir + "/lake").collect()
    assert len(log) == len({r.path for r in log}) == 12
    assert sorted(r.batch_id for r in log) == list(range(12))
    lines = read_lake_lines(spark, tmp_dir + "/lake")
    assert L.orphan_files(lines, spark.createDataFrame([(r.path,) for r in log], "path string")).count() == 0
    lag = L.archive_lag(lines, read_commit_log(spark, tmp_dir + "/lake")).collect()
    assert [(r.batch_id, r.files, r.rows) for r in lag] == [(i, 1, 1) for i in range(12)]
