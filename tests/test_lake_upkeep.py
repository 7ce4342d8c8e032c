"""Compaction, recovery and the commit log over real lake folders. All readings are made up."""

import os
import threading
from collections import Counter

import pytest

from aerolens.operators.lake import lake_rows
from aerolens.plans.lake_upkeep import compact_lake, recover_orphans
from aerolens.sinks.files import BOUNDED
from aerolens.sources.lake import read_commit_log, read_lake_lines

INTERVAL = "spark.sql.streaming.fileSink.log.compactInterval"


@pytest.fixture()
def lake(spark, tmp_dir):
    """A lake of seven batches, the first six in a compacted log. ``more`` archives further lines, a batch each."""
    source, folder = tmp_dir + "/source", tmp_dir + "/lake"

    def more(*lines):
        for line in lines:
            spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", "1").parquet(source)
        stream.writeStream.format("text").option("checkpointLocation", tmp_dir + "/checkpoint").trigger(**BOUNDED).start(folder).awaitTermination()

    spark.conf.set(INTERVAL, "3")
    more('{"id":1,"altitude":5.0}', '{"id":1,"altitude":5.0}', "{}", "not json", "", '{"id":2,"latitude":-0.0}', '{"id":3}')
    yield folder, more
    spark.conf.unset(INTERVAL)


def held(spark, folder):
    return Counter(tuple(r) for r in lake_rows(read_lake_lines(spark, folder), provenance=False).collect())


def committed(spark, folder):
    return {r["path"]: r["batch_id"] for r in read_commit_log(spark, folder).collect()}


def test_compaction_keeps_every_row_and_the_stream_goes_on(spark, lake):
    folder, more = lake
    before, files = held(spark, folder), committed(spark, folder)
    assert len(files) == 7 and sorted(files.values()) == list(range(7))
    assert compact_lake(spark, folder) == 6
    assert held(spark, folder) == before and len(committed(spark, folder)) == 2
    assert compact_lake(spark, folder) == 0
    # The stream's next batches are read too, also once it has compacted the changed log itself.
    more('{"id":4}', '{"id":5}')
    assert "8.compact" in os.listdir(folder + "/_spark_metadata")
    after = held(spark, folder)
    assert after - before == Counter([(4, *[None] * 5), (5, *[None] * 5)]) and not before - after
    assert all(os.path.exists(p.removeprefix("file:")) for p in files)


def test_compaction_in_steps(spark, lake):
    folder, _ = lake
    before = held(spark, folder)
    assert compact_lake(spark, folder, files_at_once=4) >= 6
    assert held(spark, folder) == before


def test_readers_during_a_compaction_see_each_row_once(spark, lake):
    folder, _ = lake
    before, wrong, done = held(spark, folder), [], threading.Event()

    def read():
        while not done.is_set():
            if held(spark, folder) != before:
                wrong.append(True)

    # This one found the old files before the switch, and reads them after it.
    early = read_lake_lines(spark, folder)
    reader = threading.Thread(target=read)
    reader.start()
    compact_lake(spark, folder)
    done.set()
    reader.join()
    assert not wrong
    assert Counter(tuple(r) for r in lake_rows(early, provenance=False).collect()) == before


def test_batches_are_unknown_once_their_logs_are_gone(spark, lake):
    folder, _ = lake
    log = folder + "/_spark_metadata"
    # As the sink does after some minutes.
    for name in os.listdir(log):
        if name.strip(".").split(".")[0] in "01234":
            os.remove(f"{log}/{name}")
    assert sorted(committed(spark, folder).values(), key=str) == [6, *[None] * 6]


def test_recovery_adds_each_missing_reading_once(spark, lake):
    folder, more = lake
    before = held(spark, folder)
    os.makedirs(folder + "/manual")
    with open(folder + "/manual/copied.json", "w") as out:
        out.write('{"id":"7"}\n{"id":"7","x":1}\n{"id":7}\n\n{}\n[]\n{"id":2,"latitude":0.0}\n{"id":"3"}\n{"id":"99999999999"}\n{"id":"8","altitude":1}\n{"id":"9"} x\n')
    found = {tuple(r) for r in recover_orphans(spark, folder).collect()}
    assert found == {(7, *[None] * 5), (8, None, None, None, 1.0, None)}
    assert held(spark, folder) - before == Counter(found)
    assert recover_orphans(spark, folder).collect() == []
    more('{"id":10}', '{"id":11}')
    assert sum(held(spark, folder).values()) == sum(before.values()) + 4
    assert compact_lake(spark, folder) > 0
    assert recover_orphans(spark, folder).collect() == []
