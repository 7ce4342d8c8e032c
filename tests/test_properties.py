"""Properties over random readings: round trips, sums and partitioning."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolens.operators import reports as R
from aerolens.operators.alerts import encode_messages
from aerolens.operators.decode import decode_messages
from aerolens.schema import MESSAGE

from .brute import canon

SCHEMA = "id int, timestamp bigint, latitude double, longitude double, altitude double, dangerousity double, file_name string"

doubles = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=False),
    st.sampled_from([0.0, -0.0, 0.9, 0.9000000000000001, 1e-4, 1e7, 100.0]),
)
readings = st.tuples(
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.integers(-(2**62), 2**62), st.integers(1_700_000_000_000, 1_720_000_000_000)),
    doubles,
    doubles,
    doubles,
    st.one_of(st.none(), st.floats(0, 1), st.just(float("nan")), st.sampled_from([0.9, 0.9000000000000001])),
    st.sampled_from(["a.json", "b.json"]),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(readings, min_size=0, max_size=40))
def test_encode_then_decode_gives_the_reading_back(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).drop("file_name")
    enc = encode_messages(df.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id()),
                          keep=("partition", "offset"))
    msgs = enc.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                      F.lit("t").alias("topic"), "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"),
                      F.lit(1).alias("timestampType"))
    back = decode_messages(spark.createDataFrame(msgs.rdd, MESSAGE), keep=("offset",)).orderBy("offset").collect()
    assert [[canon(x) for x in tuple(r)[1:]] for r in back] == [[canon(x) for x in r[:6]] for r in rows]


@SETTINGS
@given(st.lists(readings, min_size=0, max_size=60), st.integers(1, 7))
def test_breakdowns_sum_to_total_and_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    total = R.total_alerts(df).collect()[0][0]
    assert total == sum(1 for r in rows if r[5] is not None and (math.isnan(r[5]) or r[5] > 0.9))
    combined = [tuple(r) for r in R.alert_reports(df).collect()]
    again = [tuple(r) for r in R.alert_reports(df.repartition(parts)).collect()]
    assert [tuple(canon(x) for x in r) for r in combined] == [tuple(canon(x) for x in r) for r in again]
    for report in (R.BY_DAY, R.BY_HOUR, R.BY_ALTITUDE):
        assert sum(r[-1] for r in combined if r[0] == report) == total
    assert sum(r.total_alerts for r in R.alerts_by_weekday_and_hour(df).collect()) == total


json_values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**70), 2**70), st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from(["NaN", "0.95", "high", "Infinity", ""]), st.lists(st.integers(), max_size=2),
)
field_names = st.sampled_from(["id", "timestamp", "latitude", "longitude", "altitude", "dangerousity", "ID", "x"])
bodies = st.dictionaries(field_names, json_values, max_size=7).map(lambda d: __import__("json").dumps(d).encode())
damage = st.sampled_from(["none", "truncate", "bom", "trailing", "array", "spaces", "single_quotes"])


def _damaged(body: bytes, how: str) -> bytes:
    if how == "truncate":
        return body[: max(0, len(body) - 3)]
    if how == "bom":
        return b"\xef\xbb\xbf" + body
    if how == "trailing":
        return body + b" x"
    if how == "array":
        return b"[" + body + b"]"
    if how == "spaces":
        return b" \t\r\n" + body + b"\r\n"
    if how == "single_quotes":
        return body.replace(b'"', b"'")
    return body


@SETTINGS
@given(st.lists(st.tuples(bodies, damage), min_size=1, max_size=40))
def test_random_bodies_decode_like_the_rule(spark, cases):
    from .brute import decode

    # Made-up message bodies, some deliberately damaged, for the test.
    values = [_damaged(b, how) for b, how in cases]
    msgs = spark.createDataFrame([(None, v, "t", 0, i, None, 1) for i, v in enumerate(values)], MESSAGE)
    got = decode_messages(msgs, keep=("offset",)).orderBy("offset").collect()
    assert [[canon(x) for x in tuple(r)[1:]] for r in got] == [[canon(x) for x in decode(v)] for v in values]
