"""Webhook delivery with a fake transport: nothing leaves the process."""

import json
import os

import pytest

from aerolens.sinks.delivery import DeliveryError, WebhookReceiver, payload_json, send_one


class Scripted:
    """Answers with the given statuses in turn, recording every call."""

    def __init__(self, statuses):
        self.statuses = list(statuses)
        self.calls = []

    def __call__(self, url, body, headers, timeout):
        self.calls.append((url, body, headers))
        return self.statuses.pop(0), 0.0


def test_success_first_time():
    t = Scripted([204])
    assert send_one("http://receiver.invalid/hook", b"{}", "k", t, 3, 0.0, 1.0) == 204
    assert t.calls[0][2]["Content-Type"] == "application/json"
    assert t.calls[0][2]["Idempotency-Key"] == "k"


def test_retries_rate_limit_and_server_errors():
    t = Scripted([429, 503, 200])
    assert send_one("http://receiver.invalid/hook", b"{}", "k", t, 3, 0.0, 1.0) == 200
    assert len(t.calls) == 3


def test_gives_up_after_bounded_retries():
    t = Scripted([500] * 10)
    with pytest.raises(DeliveryError):
        send_one("http://receiver.invalid/hook", b"{}", "k", t, 2, 0.0, 1.0)
    assert len(t.calls) == 3


def test_client_error_is_final():
    t = Scripted([400, 200])
    with pytest.raises(DeliveryError):
        send_one("http://receiver.invalid/hook", b"{}", "k", t, 5, 0.0, 1.0)
    assert len(t.calls) == 1


class FolderTransport:
    """Accepts every request and writes its body to a file (one per request)."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, body, headers, timeout):
        name = headers["Idempotency-Key"]
        with open(os.path.join(self.folder, name), "wb") as fh:
            fh.write(body)
        return 200, None


def test_webhook_receiver_sends_from_executors(spark, tmp_dir):
    rows = [(0, i, payload_json(f"Alert {i}"), f"key{i}") for i in range(25)]
    batch = spark.createDataFrame(rows, "partition int, offset bigint, payload string, delivery_key string")
    WebhookReceiver("http://receiver.invalid/hook", max_senders=3, transport=FolderTransport(tmp_dir)).deliver(batch, 0)
    sent = sorted(os.listdir(tmp_dir))
    assert sent == sorted(f"key{i}" for i in range(25))
    with open(os.path.join(tmp_dir, "key3"), encoding="utf-8") as fh:
        assert json.loads(fh.read()) == {"content": "Alert 3"}


def test_failed_send_fails_the_batch(spark):
    batch = spark.createDataFrame([(0, 1, "{}", "k")], "partition int, offset bigint, payload string, delivery_key string")
    with pytest.raises(Exception, match="DeliveryError"):
        WebhookReceiver("http://receiver.invalid/hook", max_senders=1, max_retries=0,
                        transport=Scripted([400] * 8)).deliver(batch, 0)


class Flaky(FolderTransport):
    """Refuses every request (400) while a marker file exists, then accepts."""

    def __init__(self, folder, marker):
        super().__init__(folder)
        self.marker = marker

    def __call__(self, url, body, headers, timeout):
        if os.path.exists(self.marker):
            return 400, None
        return super().__call__(url, body, headers, timeout)


def test_notify_stream_fails_then_resends_on_restart(spark, tmp_dir):
    from pyspark.sql import functions as F

    from aerolens.schema import MESSAGE
    from aerolens.sinks.files import BOUNDED
    from aerolens.sources.topic import read_topic_files
    from aerolens.streaming.jobs import notify

    # Made-up alert bodies for the test.
    bodies = [b'{"id":%d,"dangerousity":0.95}' % i for i in range(6)] + [b"test", b"{}"]
    msgs = spark.createDataFrame([(None, b, "uav.alerts", 0, i, None, 1) for i, b in enumerate(bodies)], MESSAGE)
    topic, ck, got = tmp_dir + "/topic", tmp_dir + "/ck", os.path.join(tmp_dir, "received")
    os.makedirs(got)
    marker = os.path.join(tmp_dir, "refuse")
    open(marker, "w").close()
    msgs.where(F.col("offset") < 4).write.parquet(topic)
    receiver = WebhookReceiver("http://receiver.invalid/hook", max_senders=2, max_retries=0, transport=Flaky(got, marker))
    with pytest.raises(Exception, match="DeliveryError"):
        notify(read_topic_files(spark, topic), receiver, ck, BOUNDED).awaitTermination()
    assert os.listdir(got) == []
    os.remove(marker)
    notify(read_topic_files(spark, topic), receiver, ck, BOUNDED).awaitTermination()
    assert len(os.listdir(got)) == 4
    msgs.where(F.col("offset") >= 4).write.mode("append").parquet(topic)
    notify(read_topic_files(spark, topic), receiver, ck, BOUNDED).awaitTermination()
    # "test" and "{}" decode to the same all-null reading, hence one key for both.
    assert len(os.listdir(got)) == 7


def test_webhook_delivery_log(spark, tmp_dir):
    rows = [(i % 3, i, payload_json(f"Alert {i}"), f"key{i}") for i in range(12)]
    batch = spark.createDataFrame(rows, "partition int, offset bigint, payload string, delivery_key string")
    sent_dir, log = os.path.join(tmp_dir, "sent"), tmp_dir + "/log"
    os.makedirs(sent_dir)
    receiver = WebhookReceiver("http://receiver.invalid/hook", max_senders=3, transport=FolderTransport(sent_dir), log_to=log)
    receiver.deliver(batch, 7)
    got = spark.read.parquet(log).collect()
    assert sorted((r.partition, r.offset, r.status, r.batch) for r in got) == sorted((i % 3, i, 200, 7) for i in range(12))
    assert len(os.listdir(sent_dir)) == 12
