import collections
import os

import pyarrow.parquet as pq
import pytest

from aerolens.operators import quality as Q
from aerolens.operators.decode import decode_messages
from aerolens.schema import DOMAINS

from .brute import canon, decode, is_alert


@pytest.fixture(scope="module")
def topic(data_root):
    return os.path.join(data_root, "odd", "reading_messages.parquet")


@pytest.fixture(scope="module")
def raw(topic):
    return pq.read_table(topic).to_pylist()


def test_decode_quality(spark, topic, raw):
    want = collections.Counter()
    alerts = collections.Counter()
    for m in raw:
        d = decode(m["value"])
        k = "empty" if all(v is None for v in d) else "complete" if all(v is not None for v in d) else "partial"
        want[k] += 1
        alerts[k] += is_alert(d[5])
    got = {r.outcome: (r.messages, r.alerts) for r in Q.decode_quality(spark.read.parquet(topic)).collect()}
    assert got == {k: (want[k], alerts[k]) for k in want}


def test_quarantine(spark, topic, raw):
    want = {
        (m["partition"], m["offset"]): (
            None if m["key"] is None else m["key"].decode("utf-8", "replace"),
            None if m["value"] is None else m["value"].decode("utf-8", "replace"),
        )
        for m in raw
        if all(v is None for v in decode(m["value"]))
    }
    got = Q.malformed_messages(spark.read.parquet(topic)).collect()
    assert {(r.partition, r.offset): (r.key_text, r.raw_text) for r in got} == want
    assert len(got) == len(want)


def test_key_body_mismatch(spark, topic, raw):
    want = set()
    for m in raw:
        key = None if m["key"] is None else m["key"].decode("utf-8", "replace")
        i = decode(m["value"])[0]
        if key != (None if i is None else str(i)):
            want.add((m["partition"], m["offset"], key, i))
    got = {tuple(r) for r in Q.key_body_mismatch(spark.read.parquet(topic)).collect()}
    assert got == want


def test_offset_gaps(spark, topic, raw):
    per = collections.defaultdict(list)
    for m in raw:
        per[m["partition"]].append(m["offset"])
    want = [(p, min(o), max(o), len(o), max(o) - min(o) + 1 - len(o)) for p, o in sorted(per.items())]
    assert [tuple(r) for r in Q.offset_gaps(spark.read.parquet(topic)).collect()] == want


def test_late_readings(spark, topic, raw):
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    want = set()
    for m in raw:
        ts = decode(m["value"])[1]
        arrival = (m["timestamp"].replace(tzinfo=dt.timezone.utc) - epoch) // dt.timedelta(milliseconds=1)
        if ts is not None and arrival - ts > 60_000:
            want.add((m["partition"], m["offset"], decode(m["value"])[0], ts, arrival, arrival - ts))
    got = {tuple(r) for r in Q.late_readings(spark.read.parquet(topic)).collect()}
    assert got == want


def test_out_of_range(spark, topic, raw):
    want = {}
    for m in raw:
        d = decode(m["value"])
        bad = []
        for name, v in zip(("latitude", "longitude", "altitude", "dangerousity"), d[2:]):
            lo, hi = DOMAINS[name]
            if v is not None and not (lo <= v < hi):
                bad.append(name)
        if bad:
            want[(m["partition"], m["offset"])] = ",".join(bad)
    got = Q.out_of_range(decode_messages(spark.read.parquet(topic))).collect()
    assert {(r.partition, r.offset): r.bad_fields for r in got} == want


def test_out_of_range_edges(spark):
    rows = [(0, 0, 1, 1, -0.0, 179.9, 0.0, 1.0), (0, 1, 1, 1, 90.0, -180.0, 12000.0, float("nan")),
            (0, 2, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, id int, timestamp bigint, latitude double, "
                                     "longitude double, altitude double, dangerousity double")
    got = {r.offset: r.bad_fields for r in Q.out_of_range(df).collect()}
    assert got == {0: "dangerousity", 1: "latitude,altitude,dangerousity"}
    assert canon(-0.0) == canon(0.0)
