"""Audits of fields, thresholds, revisions and curation against plain Python over whole tables."""

import datetime as dt
import glob
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from aerolens.operators.alert_audits import reconcile_alerts, threshold_plan
from aerolens.operators.curation import curated
from aerolens.operators.decode import decode_messages
from aerolens.operators.quality import field_loss
from aerolens.plans import queries as q
from aerolens.schema import DOMAINS, MESSAGE
from aerolens.sinks.curated import read_curated, write_curated

from .brute import FIELDS, canon, decode, is_alert, rows

DAY = 86_400_000


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def messages(spark, bodies):
    """A topic of made-up bodies, a second apart."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    data = [(None, b if b is None else b.encode(), "t", 0, i, start + dt.timedelta(seconds=i), 1) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, MESSAGE)


def day_of(ms):
    if ms is None or not -62_135_596_800_000 <= ms < 253_402_300_800_000:
        return None
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // DAY)


def lake(folder):
    commits = {c["path"]: c["modification_time"] for c in table(folder, "lake_commits")}
    for line in table(folder, "lake_lines"):
        if line["path"] in commits and line["line"].strip(" \t\r\n"):
            yield commits[line["path"]], decode(line["line"])


def test_bodies_that_close_their_array_decode_to_nothing(spark):
    # Made-up bodies that add members of their own to what the decoder wraps around them.
    bodies = ['{"id":1}],"e":1,"b":[{"id":2}', '{"id":1}],"x":[{}', '{"id":1}] ,"b":[{"id":2}', '{"id":3,"tags":[1,[2],3],"x":{"a":[4],"b":5}}']
    got = [r["id"] for r in decode_messages(messages(spark, bodies)).orderBy("offset").collect()]
    assert got == [None, None, None, 3]


def by_field(bodies):
    carried, lost = Counter(), Counter()
    for body in bodies:
        try:
            members = json.loads(bytes(body).decode("utf-8", "replace"), object_pairs_hook=lambda pairs: pairs, parse_constant=lambda t: 1 / 0)
        except (ValueError, TypeError, ZeroDivisionError):
            continue
        if not bytes(body).strip(b" \t\r\n").startswith(b"{"):
            continue
        decoded = dict(zip(FIELDS, decode(body)))
        for name in {k for k, _ in members}:
            carried[name] += 1
            lost[name] += any(k == name and v is not None for k, v in members) and decoded.get(name) is None
    return {(k, n, lost[k]) for k, n in carried.items()}


def test_field_loss(spark, tables):
    want = by_field(m["value"] for m in table(tables, "reading_messages") if m["value"] is not None)
    assert {tuple(r) for r in q.topic_field_loss(spark, tables).collect()} == want


def test_field_loss_of_repeated_and_escaped_names(spark):
    bodies = ['{"id":"x","id":5}', '{"id":5,"id":null}', '{"\\u0069d":7,"ID":null,"":{"id":"y"}}', '{"a":null,"a":1,"a":null}', "[]", '{"a":1}x', None]
    assert {tuple(r) for r in field_loss(messages(spark, bodies)).collect()} == by_field([b.encode() for b in bodies if b])


def by_threshold(found):
    minutes = defaultdict(list)
    for minute, score in found:
        if score is not None:
            minutes[minute].append(math.inf if math.isnan(score) else score)
    counts = [[sum(s > k / 100 for s in scores) for scores in minutes.values()] for k in range(100)]
    return [(k / 100, sum(c), max(c, default=0)) for k, c in enumerate(counts)]


def test_threshold_plan(spark, tables):
    found = [(m["timestamp"].timestamp() // 60, decode(m["value"])[5]) for m in table(tables, "reading_messages")]
    assert [tuple(r) for r in q.alert_threshold_plan(spark, tables).collect()] == by_threshold(found)


def test_threshold_plan_at_the_thresholds_themselves(spark):
    scores = [x for k in range(101) for x in (k / 100, math.nextafter(k / 100, 2), math.nextafter(k / 100, -1))] + [-5.0, 7e300]
    got = threshold_plan(messages(spark, [json.dumps({"dangerousity": s}) for s in scores] + ['{"dangerousity":"NaN"}']))
    assert [tuple(r) for r in got.collect()] == by_threshold([(i // 60, s) for i, s in enumerate([*scores, math.nan])])
    assert [tuple(r) for r in threshold_plan(messages(spark, [])).collect()] == by_threshold([])


def test_reconcile_alerts(spark, tables):
    readings, sent = table(tables, "reading_messages"), table(tables, "alert_messages")
    due, published = Counter(), Counter()
    for m in readings:
        if is_alert(decode(m["value"])[5]):
            due[tuple(map(canon, decode(m["value"])))] += 1
    # The stand-in for the alerts topic also has every other reading, alert or not.
    for m in sent + [m for m in readings if m["offset"] % 2]:
        published[tuple(map(canon, decode(m["value"])))] += 1
    want = [(*k, due[k], published[k]) for k in due | published if due[k] != published[k]]
    topic = spark.read.parquet(f"{tables}/reading_messages.parquet")
    alerts_topic = spark.read.parquet(f"{tables}/alert_messages.parquet").unionByName(topic.where("offset % 2 = 1"))
    assert rows(reconcile_alerts(topic, alerts_topic)) == sorted(want, key=repr)


def test_alert_count_revisions(spark, tables):
    added = Counter((day_of(r[1]), day_of(committed)) for committed, r in lake(tables) if is_alert(r[5]))
    want = [(d, c, n, sum(m for (d2, c2), m in added.items() if d2 == d and c2 <= c)) for (d, c), n in added.items()]
    assert rows(q.alert_count_revisions(spark, tables)) == sorted(want, key=repr)


def by_hand(found):
    copies = Counter()
    for r in found:
        seconds = r[1] is not None and 1 <= r[1] <= 99_999_999_999
        copies[(r[0], r[1] * 1000 if seconds else r[1], *map(canon, r[2:]))] += 1
    limits = {"timestamp": (1, 253_402_300_800_000), **DOMAINS}
    out = []
    for r, n in copies.items():
        bad = [f for f, v in zip(FIELDS, r) if v is None or v == ("nan",) or f in limits and not limits[f][0] <= v < limits[f][1]]
        out.append((*r, None if "timestamp" in bad else day_of(r[1]), n, ",".join(bad) or None))
    return sorted(out, key=repr)


def test_curate_lake(spark, tables):
    assert rows(q.curate_lake(spark, tables)) == by_hand(r for _, r in lake(tables))


def test_curated_days_have_few_files(spark, tmp_dir):
    clean, rejected = f"{tmp_dir}/clean", f"{tmp_dir}/rejected"
    readings = spark.range(4000).selectExpr("cast(id as int) id", f"1704067200000 + id % 2 * {DAY} timestamp", "1.0D latitude", "2.0D longitude", "3.0D altitude", "0.5D dangerousity")
    write_curated(curated(readings.repartition(16)), clean, rejected, files_a_day=3)
    assert sorted(os.path.basename(d) for d in glob.glob(f"{clean}/day=*")) == ["day=2024-01-01", "day=2024-01-02"]
    assert all(len(glob.glob(f"{d}/*.parquet")) <= 3 for d in glob.glob(f"{clean}/day=*"))
    assert read_curated(spark, clean, rejected).where("bad_fields is null").count() == 4000
