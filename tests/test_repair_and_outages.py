"""Tolerant decoding and silent partitions against plain Python."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from aerolens.operators.quality import outages
from aerolens.operators.repair import repaired_readings
from aerolens.plans import queries as q

from .brute import FIELDS, NULLS, canon, decode, is_alert

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")


def tolerant(body) -> tuple:
    """Decode with everything tolerated, by way of a rewritten body."""
    if body is None:
        return NULLS
    text = bytes(body).decode("utf-8", errors="replace").removeprefix("\ufeff")
    try:
        value = json.loads(text, parse_constant=lambda token: 1 / 0)
    except (ValueError, RecursionError, ZeroDivisionError):
        return NULLS
    if isinstance(value, list) and len(value) == 1:
        value = value[0]
    if not isinstance(value, dict):
        return NULLS
    own = {}
    for field in FIELDS:
        others = [k for k in value if k.isascii() and k.lower() == field]
        if field in value:
            own[field] = value[field]
        elif len(others) == 1:
            own[field] = value[others[0]]
        if isinstance(own.get(field), str) and NUMBER.fullmatch(own[field]):
            own[field] = json.loads(own[field])
    return decode(json.dumps(own))


def expected(messages) -> set:
    out = set()
    for partition, offset, body in messages:
        strict, more = decode(body), tolerant(body)
        values = [b if a is None else a for a, b in zip(strict, more)]
        if any(a is None and b is not None for a, b in zip(strict, values)):
            out.add((partition, offset, *map(canon, values), strict[5] is None and is_alert(values[5])))
    return out


# Bodies made up for the test, most of them damaged on purpose.
BODIES = [
    '{"id":1,"dangerousity":0.95}', '{"ID":1,"dangerousity":"0.95"}', '[{"id":2}]', '[{"id":2},{"id":3}]', "[]", "[[{}]]", '\ufeff {"id":4}', ' \ufeff{"id":4}',
    '\ufeff[ {"Id":"5","DANGEROUSITY":"NaN"} ] ', '{"Id":6,"iD":7}', '{"id":"x","ID":8}', '{"id":" 17","timestamp":"12k","altitude":"1e3"}', '{"id":"1.0","latitude":"01"}',
    '{"id":"2147483648","timestamp":"2147483648"}', '{"altitude":"1e999"}', '{"id":null,"Id":9}', "", " ", "{", "null", None, '{"\u0130d":1,"latitude":"5\\n"}', '[{"id":1}],"e":1,"b":[{"id":2}]',
]


def test_made_up_bodies(spark):
    messages = [(0, i, None if body is None else bytearray(body.encode())) for i, body in enumerate(BODIES)]
    found = repaired_readings(spark.createDataFrame(messages, "partition int, offset long, value binary"))
    assert {tuple(map(canon, r)) for r in found.collect()} == expected(messages)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_topic(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    messages = [tuple(r) for r in spark.read.parquet(f"{tables}/reading_messages.parquet").select("partition", "offset", "value").collect()]
    found = {tuple(map(canon, r)) for r in q.repair_readings(spark, tables).collect()}
    assert found == expected(messages)
    assert any(r[-1] for r in found)


def silences(rows, minutes=10) -> set:
    limit, times, out = timedelta(minutes=minutes), defaultdict(set), set()
    for partition, at in rows:
        times[partition].add(at)
    newest = max((at for own in times.values() for at in own), default=None)
    for partition, own in times.items():
        own = sorted(own)
        out |= {(partition, a, b) for a, b in zip(own, own[1:]) if b - a > limit}
        if newest - own[-1] > limit:
            out.add((partition, own[-1], None))
    return out


def test_silences(spark, data_root):
    start = datetime(2024, 1, 1, 0, 3)
    minutes = [(0, 0), (0, 10), (0, 20.001), (0, 20.001), (1, 5), (1, 500), (2, 495), (3, 489.99)]
    rows = [(p, start + timedelta(minutes=m)) for p, m in minutes]
    table = spark.createDataFrame(rows, "partition int, timestamp timestamp")
    assert {tuple(r) for r in outages(table).collect()} == silences(rows)
    assert outages(table.limit(0)).collect() == []
    for folder in ("sf0.01", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/reading_messages.parquet").select("partition", "timestamp").collect()]
        found = [tuple(r) for r in q.topic_outages(spark, f"{data_root}/{folder}").collect()]
        assert set(found) == silences(rows) and len(found) == len(set(found))
