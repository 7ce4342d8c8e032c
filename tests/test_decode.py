import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolens.operators.decode import decode_messages
from aerolens.schema import MESSAGE

from .brute import canon, decode, explain

# Made-up message bodies for the test, covering each way a body can be bad.
CASES = [
    b"not json",
    b"",
    None,
    b"{}",
    b'{"id":10,"dangerousity":0.95',
    b'[{"id":8,"dangerousity":0.95}]',
    b'{"ID":9,"Dangerousity":0.95}',
    b'{"id":5,"dangerousity":"0.95"}',
    b'{"id":1,"dangerousity":0.95}',
    b'{"id":2,"dangerousity":0.95,"x":1}',
    b'{"id":3,"altitude":"high","dangerousity":0.95}',
    b'{"id":11,"timestamp":1.5,"dangerousity":0.95}',
    b'{"id":3000000000,"dangerousity":0.95}',
    b'{"id":7,"dangerousity":1}',
    b'{"id":6,"dangerousity":"NaN"}',
    b'\xef\xbb\xbf{"id":1}',
    b'{"id":1} trailing',
    b'{"id":1}\x00',
    b"{'id':1}",
    b'{"id":1,"dangerousity":NaN}',
    b'{"id":1,"latitude":"Infinity"}',
    b'{"id":1,"latitude":1e400}',
    b'  {"id":4,\n  "timestamp": 0}\r\n',
    b'{"id":1,"altitude":{"a":[1,2]},"latitude":3}',
    b'{"id":1,"x":"\xff\xfe","dangerousity":0.99}',
    b'{"id":true,"timestamp":null,"latitude":-0.0}',
    b'{"id":-2147483648,"timestamp":9223372036854775807}',
    b'{"timestamp":9223372036854775808}',
    b'{"id":1,"id":2}',
    b"null",
    b"42",
    b'{"id":1}\n{"id":2}',
    b'{"id":1},{"id":2}',
    b'{"id":1} }',
    b'{"id":1}]}',
    b'{"id":1,"note":"x,NaN","dangerousity":"NaN"}',
    b'{"id":1,"latitude":-Infinity,"dangerousity":0.95}',
    b'{"id":1,"latitude":[NaN],"dangerousity":"NaN"}',
    b'{"id":1,"extra":NaN,"dangerousity":0.95}',
    b'{"id":1,"extra":[1, -Infinity],"dangerousity":0.95}',
    b'{"id":1,"note":"Info: NaN or not","dangerousity":0.95}',
]


def _messages(spark, bodies):
    rows = [(None, b, "t", 0, i, None, 1) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, MESSAGE)


def _same(a, b):
    return [canon(x) for x in a] == [canon(x) for x in b]


def test_each_case_matches_the_rule(spark):
    got = decode_messages(_messages(spark, CASES)).orderBy("offset").collect()
    assert len(got) == len(CASES)
    for row, body in zip(got, CASES):
        assert _same(tuple(row)[2:], decode(body)), body


def test_one_row_per_message_and_keep_columns(spark):
    df = decode_messages(_messages(spark, CASES * 3))
    assert df.count() == len(CASES) * 3
    assert df.columns == ["partition", "offset", "id", "timestamp", "latitude", "longitude", "altitude", "dangerousity"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_topic_matches_the_rule(spark, data_root, folder):
    path = os.path.join(data_root, folder, "reading_messages.parquet")
    expected = {}
    t = pq.read_table(path, columns=["partition", "offset", "value"]).to_pydict()
    for p, o, v in zip(t["partition"], t["offset"], t["value"]):
        expected[(p, o)] = decode(v)
    got = decode_messages(spark.read.parquet(path)).collect()
    assert len(got) == len(expected)
    for r in got:
        assert _same(tuple(r)[2:], expected[(r.partition, r.offset)]), (r.partition, r.offset)


def test_decode_works_on_a_stream(spark, tmp_dir):
    _messages(spark, CASES).write.parquet(tmp_dir + "/in")
    stream = spark.readStream.schema(MESSAGE).parquet(tmp_dir + "/in")
    q = (
        decode_messages(stream)
        .writeStream.format("memory")
        .queryName("decoded_stream")
        .option("checkpointLocation", tmp_dir + "/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert spark.table("decoded_stream").count() == len(CASES)


def test_nan_and_negative_zero_survive(spark):
    got = decode_messages(_messages(spark, [b'{"dangerousity":"NaN","latitude":-0.0}'])).collect()[0]
    assert math.isnan(got.dangerousity)
    assert got.latitude == 0.0 and math.copysign(1, got.latitude) < 0


def test_plan_has_no_python_and_prunes_columns(spark, sf001):
    df = decode_messages(spark.read.parquet(os.path.join(sf001, "reading_messages.parquet")))
    plan = explain(df)
    assert "Python" not in plan
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_utf8_text_replaces_invalid_bytes(spark):
    from aerolens.functions.json_codec import message_text

    bodies = [b"ok", b"\xff\xfe", b"a\xe2\x82b", None]
    df = spark.createDataFrame([(b,) for b in bodies], "v binary")
    got = [r[0] for r in df.select(message_text(F.col("v"))).collect()]
    assert got == [None if b is None else b.decode("utf-8", errors="replace") for b in bodies]
