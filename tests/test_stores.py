"""Leases, upserted tables, batch reports and the Kafka source."""

from __future__ import annotations

import tempfile
from glob import glob

import pytest
from pyspark.sql import functions as F

from moodcast import session
from moodcast.session import exclusive_writer, fresh_dir
from moodcast.sources import tables as TB
from moodcast.streaming import jobs as SJ
from tests.helpers import rows_of

SCHEMA = "k long, v string"


def test_one_writer_at_a_time(spark):
    table = fresh_dir(spark, "leased")
    with exclusive_writer(spark, table) as first:
        first.check()
        with pytest.raises(RuntimeError, match="another writer"), exclusive_writer(spark, table):
            pass
        first.check()
    with exclusive_writer(spark, table) as second:
        assert second.number >= first.number
    assert not glob(f"{table}.leases/*")


def test_a_crashed_writer_is_followed_and_refused(spark, monkeypatch):
    table, now = fresh_dir(spark, "leased"), session._now()
    crashed = exclusive_writer(spark, table, minutes=10)
    old = crashed.__enter__()  # never left, as if the process had died
    monkeypatch.setattr(session, "_now", lambda: now + 11 * 60_000)
    with exclusive_writer(spark, table) as new:
        new.check()
        assert new.number > old.number
        monkeypatch.setattr(session, "_now", lambda: now)  # even by a clock that is behind
        with pytest.raises(RuntimeError, match="passed to another"):
            old.check()


def test_every_batch_is_recorded(spark):
    """More batches than Spark keeps reports of, and a run that fails in between."""
    folder, base = tempfile.mkdtemp(prefix="run-", dir="/tmp"), fresh_dir(spark, "recorded")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 3)
    for k in range(8):
        spark.range(k + 1).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(folder)

    def run(fail_at: int) -> None:
        def write(batch, batch_id):
            assert batch_id != fail_at
            batch.count()

        seen = stream.observe("seen", F.count(F.lit(1)).alias("rows")).writeStream.foreachBatch(write)
        SJ.run_to_end(seen.option("checkpointLocation", f"{base}/cp").trigger(availableNow=True).start())

    with pytest.raises(Exception), SJ.recorded_batches(spark, "seen", f"{base}/batches"):
        run(fail_at=5)
    with SJ.recorded_batches(spark, "seen", f"{base}/batches"):
        run(fail_at=-1)
    spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    got = dict(rows_of(SJ.read_batches(spark, f"{base}/batches", ["rows"])))
    assert sorted(got) == list(range(8)) and sorted(got.values()) == list(range(1, 9))


def test_kafka_source_options(spark):
    class Reader:
        """Stands in for a stream reader, as no broker is at hand."""

        def __init__(self):
            self.set = {}

        def format(self, name):
            self.set["format"] = name
            return self

        def option(self, key, value):
            self.set[key] = value
            return self

        def options(self, **values):
            self.set |= values
            return self

        def load(self):
            return spark.createDataFrame([(None, b"{}", "posts", 2, 7, None)], TB.TOPIC_RECORDS)

    class Session:
        readStream = Reader()

    row = TB.read_kafka_stream(Session, "a:1,b:2", "posts", 500, failOnDataLoss="false").first()
    assert (row.msg_offset, row.kafka_partition, row.topic, bytes(row.value)) == (7, 2, "posts", b"{}")
    assert Session.readStream.set == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "false",
    }
