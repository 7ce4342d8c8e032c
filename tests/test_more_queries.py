"""Plain-Python versions of queries without reference SQL, over the odd tables."""

import collections
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from aerolens.plans import queries as Q

from .brute import canon, decode, is_alert


@pytest.fixture(scope="module")
def lake(data_root):
    folder = os.path.join(data_root, "odd")
    lines = pq.read_table(os.path.join(folder, "lake_lines.parquet")).to_pylist()
    commits = pq.read_table(os.path.join(folder, "lake_commits.parquet")).to_pylist()
    committed = {c["path"] for c in commits if c["action"] == "add"}
    rows = [(l["path"], decode(l["line"])) for l in lines if l["path"] in committed and l["line"].strip(" \t\n\r")]
    return folder, lines, commits, rows


def _cell(v, size=10.0):
    if v is None or math.isnan(v) or math.isinf(v):
        return v
    return math.floor(v / size) * size


def test_alert_hotspots(spark, lake):
    folder, _, _, rows = lake
    want = collections.Counter((canon(_cell(d[2])), canon(_cell(d[3]))) for _, d in rows if is_alert(d[5]))
    got = {(canon(r.latitude_cell), canon(r.longitude_cell)): r.total_alerts for r in Q.alert_hotspots(spark, folder).collect()}
    assert got == dict(want)


def test_archive_lag(spark, lake):
    folder, lines, commits, rows = lake
    per_file = collections.defaultdict(list)
    for path, d in rows:
        per_file[path].append(d[1])
    batches = collections.defaultdict(lambda: [0, 0, None, None])
    for c in commits:
        if c["action"] != "add":
            continue
        b = batches[c["batch_id"]]
        b[0] += 1
        ts = [t for t in per_file.get(c["path"], []) if t is not None]
        b[1] += len(per_file.get(c["path"], []))
        if ts:
            b[2] = max(ts) if b[2] is None else max(b[2], max(ts))
        b[3] = c["modification_time"] if b[3] is None else max(b[3], c["modification_time"])
    want = [(k, f, n, t, m, None if t is None else m - t) for k, (f, n, t, m) in sorted(batches.items())]
    assert [tuple(r) for r in Q.archive_lag(spark, folder).collect()] == want


def test_reports_from_topic(spark, data_root):
    folder = os.path.join(data_root, "odd")
    msgs = pq.read_table(os.path.join(folder, "reading_messages.parquet"), columns=["value"])["value"].to_pylist()
    days = ("Thursday", "Friday", "Saturday", "Sunday", "Monday", "Tuesday", "Wednesday")
    want = collections.Counter()
    total = 0
    for v in msgs:
        d = decode(v)
        if not is_alert(d[5]):
            continue
        total += 1
        ts = d[1]
        want[("alerts_by_day_of_week", None if ts is None else days[(ts // 86_400_000) % 7], None)] += 1
        want[("alerts_by_hour_of_day", None, None if ts is None else (ts % 86_400_000) // 3_600_000)] += 1
    want[("total_alerts", None, None)] = total
    got = {(r.report, r.day_of_week, r.hour_of_day): r.total_alerts for r in Q.reports_from_topic(spark, folder).collect()}
    assert got == dict(want)


def test_route_and_notify(spark, data_root):
    folder = os.path.join(data_root, "odd")
    t = pq.read_table(os.path.join(folder, "reading_messages.parquet"), columns=["partition", "offset", "value"]).to_pydict()
    want = {(p, o) for p, o, v in zip(t["partition"], t["offset"], t["value"]) if is_alert(decode(v)[5])}
    got = Q.route_and_notify(spark, folder).collect()
    assert {(r.partition, r.offset) for r in got} == want and len(got) == len(want)
    for r in got:
        assert json.loads(r.payload)["content"].startswith("Alert\ntime: ")


def test_replay_lake_to_topic(spark, lake):
    folder, _, _, rows = lake
    want = collections.Counter()
    for _, d in rows:
        want[(None if d[0] is None else str(d[0]), tuple(canon(x) for x in d))] += 1
    got = collections.Counter()
    for r in Q.replay_lake_to_topic(spark, folder).collect():
        got[(r.key, tuple(canon(x) for x in decode(r.value.encode())))] += 1
        assert list(json.loads(r.value)) == [k for k in ("id", "timestamp", "latitude", "longitude", "altitude", "dangerousity") if k in json.loads(r.value)]
    assert got == want
