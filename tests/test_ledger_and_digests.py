"""Notifications across refusals and restarts, received by a stand-in that writes requests to files. All alerts are made up."""

import datetime as dt
import functools
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from aerolens.schema import MESSAGE
from aerolens.sinks.delivery import DeliveryError, LedgerReceiver
from aerolens.sinks.files import BOUNDED
from aerolens.sources.topic import read_topic_files
from aerolens.streaming.digests import minute_digests, notify_digests
from aerolens.streaming.jobs import notify_once

START = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def receive(folder, refuse, url, body, headers, timeout):
    """Keep each request as a file of its own; refuse those that contain one of ``refuse``."""
    with open(os.path.join(folder, uuid.uuid4().hex), "wb") as out:
        out.write(body)
    return (400 if any(word in body.decode() for word in refuse) else 200), None


def posted(folder):
    return Counter(json.load(open(os.path.join(folder, name)))["content"] for name in os.listdir(folder))


@pytest.fixture()
def box(tmp_dir):
    folder = os.path.join(tmp_dir, "requests")
    os.makedirs(folder)
    return folder


def topic(spark, *messages):
    """Messages of (seconds after START, body)."""
    rows = [(None, body.encode(), "t", 0, i, START + dt.timedelta(seconds=at), 1) for i, (at, body) in enumerate(messages)]
    return spark.createDataFrame(rows, MESSAGE)


def test_a_refused_batch_sends_only_the_rest(spark, tmp_dir, box):
    batch = spark.createDataFrame([(f'{{"content":"{x}"}}', f"key-{x}", i) for i, x in enumerate("abcdea")], "payload string, delivery_key string, n int")
    ledger = f"{tmp_dir}/ledger"
    with pytest.raises(DeliveryError, match="2 notification"):
        LedgerReceiver("x", ledger, transport=functools.partial(receive, box, ("b", "d"))).deliver(batch, 0)
    assert posted(box) == Counter("abcde")
    working = LedgerReceiver("x", ledger, transport=functools.partial(receive, box, ()))
    working.deliver(batch, 0)
    working.deliver(batch, 1)
    assert posted(box) == Counter("acebbdd")
    assert sorted(r["delivery_key"] for r in working.accepted(spark, batch.schema).collect()) == [f"key-{x}" for x in "abcde"]


def test_alerts_are_notified_once_across_a_failed_run(spark, tmp_dir, box):
    bodies = ['{"id":1,"altitude":11}', '{"id":2,"altitude":22}', '{"altitude":11.0,"id":1}', '{"id":3,"altitude":33}', "x", "{}"]
    topic(spark, *((i, b) for i, b in enumerate(bodies))).write.parquet(f"{tmp_dir}/topic")
    for refuse in (("altitude: 22",), ()):
        receiver = LedgerReceiver("x", f"{tmp_dir}/ledger", transport=functools.partial(receive, box, refuse))
        query = notify_once(read_topic_files(spark, f"{tmp_dir}/topic"), receiver, f"{tmp_dir}/checkpoint", BOUNDED)
        if refuse:
            with pytest.raises(StreamingQueryException):
                query.awaitTermination()
        else:
            query.awaitTermination()
    assert sorted(text.split("altitude: ")[1].split("\n")[0] + f" x{n}" for text, n in posted(box).items()) == ["11.0 x1", "22.0 x2", "33.0 x1", "null x1"]


def test_a_stop_in_mid_minute_neither_splits_nor_repeats_a_digest(spark, tmp_dir, box):
    receiver = LedgerReceiver("x", f"{tmp_dir}/ledger", transport=functools.partial(receive, box, ()))

    def run(*messages):
        topic(spark, *messages).write.mode("append").parquet(f"{tmp_dir}/topic")
        notify_digests(read_topic_files(spark, f"{tmp_dir}/topic"), receiver, f"{tmp_dir}/checkpoint", BOUNDED).awaitTermination()
        return sorted(text.split("\n")[0] for text in posted(box).elements())

    assert run((0, '{"dangerousity":0.95}'), (30, '{"dangerousity":0.99}')) == []
    assert run((59, '{"dangerousity":"NaN","altitude":7}'), (61, "{}")) == []
    assert run((600, "{}")) == ["alerts: 1", "alerts: 3"]
    assert run((601, "{}"), (1300, "{}")) == ["alerts: 1", "alerts: 2", "alerts: 3"]
    (busiest,) = (text for text in posted(box) if text.startswith("alerts: 3"))
    assert "altitude: 7.0\ndangerousity: NaN" in busiest


def test_the_riskiest_message_of_a_minute(spark):
    rows = [(3, 5, '{"dangerousity":0.95,"altitude":1}'), (1, 9, '{"dangerousity":0.95,"altitude":2}'), (1, 8, '{"dangerousity":0.95,"altitude":3}'), (0, 1, "x")]
    messages = spark.createDataFrame([(None, b.encode(), "t", p, o, START, 1) for p, o, b in rows], MESSAGE)
    (digest,) = minute_digests(messages).collect()
    assert digest["alerts"] == 4 and "altitude: 3.0" in json.loads(digest["payload"])["content"]
    assert minute_digests(messages.where("false")).collect() == []
