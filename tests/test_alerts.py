import json
import math
import os

import pyarrow.parquet as pq

from aerolens.operators.alerts import alerts, encode_messages, with_alert_text, with_payload
from aerolens.operators.decode import decode_messages
from aerolens.schema import MESSAGE

from .brute import canon, decode, is_alert, java_double

SCHEMA = "partition int, offset bigint, id int, timestamp bigint, latitude double, longitude double, altitude double, dangerousity double"


def _rows(spark, rows):
    return spark.createDataFrame([(0, i, *r) for i, r in enumerate(rows)], SCHEMA)


def test_threshold_boundaries(spark):
    scores = [0.9, 0.9000000000000001, 0.95, None, float("nan"), 1.0, 0.0, 0.89]
    df = _rows(spark, [(1, 0, 0.0, 0.0, 0.0, s) for s in scores])
    kept = sorted(r.offset for r in alerts(df).collect())
    assert kept == [i for i, s in enumerate(scores) if is_alert(s)] == [1, 2, 4, 5]


def test_encode_round_trip_and_key(spark):
    rows = [
        (1, 1704067199999, 48.85, 2.35, 100.0, 0.95),
        (None, None, None, None, None, float("nan")),
        (7, 0, 0.0001, -0.0, 1e7, 0.99),
        (None, None, None, None, None, None),
    ]
    enc = encode_messages(_rows(spark, rows), keep=("partition", "offset")).orderBy("offset").collect()
    assert [r.key for r in enc] == ["1", None, "7", None]
    assert enc[3].value == "{}"
    assert json.loads(enc[1].value) == {"dangerousity": "NaN"}
    assert list(json.loads(enc[0].value)) == ["id", "timestamp", "latitude", "longitude", "altitude", "dangerousity"]
    for r, src in zip(enc, rows):
        assert [canon(x) for x in decode(r.value.encode())] == [canon(x) for x in src]
    back = decode_messages(
        spark.createDataFrame([(None, r.value.encode(), "t", 0, i, None, 1) for i, r in enumerate(enc)], MESSAGE)
    ).orderBy("offset").collect()
    assert [[canon(x) for x in tuple(b)[2:]] for b in back] == [[canon(x) for x in s] for s in rows]


def _text(ts, lat, lon, alt, score):
    def show(v, f):
        return "null" if v is None else f(v)

    return "\n".join(
        [
            "Alert",
            "time: " + show(ts, str),
            "latitude: " + show(lat, java_double),
            "longitude: " + show(lon, java_double),
            "altitude: " + show(alt, java_double),
            "dangerousity: " + show(score, java_double),
        ]
    )


def test_alert_text_and_payload(spark):
    rows = [(1, 1704067199999, 48.85, 2.35, 100.0, 0.95), (8, None, None, None, None, 0.93),
            (2, 5, 0.0001, 1e7, -0.0, float("nan"))]
    df = _rows(spark, rows)
    texts = [r.message for r in with_alert_text(df).orderBy("offset").collect()]
    assert texts[0] == "Alert\ntime: 1704067199999\nlatitude: 48.85\nlongitude: 2.35\naltitude: 100.0\ndangerousity: 0.95"
    assert texts[1] == "Alert\ntime: null\nlatitude: null\nlongitude: null\naltitude: null\ndangerousity: 0.93"
    assert texts[2] == "Alert\ntime: 5\nlatitude: 1.0E-4\nlongitude: 1.0E7\naltitude: -0.0\ndangerousity: NaN"
    payloads = [json.loads(r.payload) for r in with_payload(df).orderBy("offset").collect()]
    assert [p["content"] for p in payloads] == texts
    assert all(list(p) == ["content"] for p in payloads)


def test_alert_text_over_whole_topic(spark, data_root):
    path = os.path.join(data_root, "odd", "alert_messages.parquet")
    t = pq.read_table(path, columns=["partition", "offset", "value"]).to_pydict()
    expected = {(p, o): _text(*decode(v)[1:]) for p, o, v in zip(t["partition"], t["offset"], t["value"])}
    got = with_alert_text(decode_messages(spark.read.parquet(path))).collect()
    assert len(got) == len(expected)
    for r in got:
        assert r.message == expected[(r.partition, r.offset)]


def test_nan_formats():
    assert java_double(float("nan")) == "NaN" and math.isnan(float("nan"))
