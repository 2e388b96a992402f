"""Streaming jobs: producer, ingest, in-stream scoring, hourly tallies, batch accumulation.

Each job reads the raw message log as a stream, keeps a checkpoint, and writes to a sink
that is exactly-once across restarts: the file sink's commit log, or ``foreachBatch``
writes keyed by batch id (a replayed batch overwrites its own folder).  ``run_to_end``
drives a job over everything available and stops, which is how scheduled runs and tests
use them; a long-running deployment starts the same query with a processing-time trigger.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from moodcast.functions.text import clean_text
from moodcast.operators import keywords as KW
from moodcast.operators import messages as M
from moodcast.session import path_exists
from moodcast.sources.archive import archive_records
from moodcast.sources.tables import WatchTerms
from moodcast.sources.upserts import read_upserts, upsert

INGEST_METRICS = "ingest"
PUBLISH_METRICS = "producer"


def run_to_end(query: StreamingQuery) -> list[dict]:
    """Wait for an available-now query to finish; return its progress reports."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return [p for p in query.recentProgress]


def batch_metrics(progress: list, name: str) -> list[dict]:
    """Observed metrics of each micro-batch, as (batchId, metrics) dicts."""
    out = []
    for p in progress:
        obs = p.observedMetrics.get(name) if p.observedMetrics else None
        if obs is not None:
            out.append({"batch_id": p.batchId, **obs.asDict()})
    return out


class _BatchRecorder(StreamingQueryListener):
    """Stores the observed metrics of each micro-batch when it ends, one row per ``batch_id``."""

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.spark, self.name, self.path = spark, name, path
        self.running: set[str] = set()
        self.failure: Exception | None = None

    def onQueryStarted(self, event) -> None:
        self.running.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        try:
            for metrics in batch_metrics([event.progress], self.name):
                if any(v for k, v in metrics.items() if k != "batch_id"):
                    schema = ", ".join(f"{c} bigint" for c in metrics)
                    row = self.spark.createDataFrame([tuple(metrics.values())], schema)
                    upsert(row, self.path, schema, ["batch_id"])
        except Exception as exc:  # raised when the recording ends, as Spark drops what a listener raises
            self.failure = exc

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.running.discard(str(event.runId))

    def finish(self) -> None:
        """Wait until the reports of all queries that have ended are stored."""
        while self.running - {str(query.runId) for query in self.spark.streams.active}:
            time.sleep(0.05)
        if self.failure:
            raise self.failure


@contextmanager
def recorded_batches(spark: SparkSession, name: str, path: str):
    """Store the observed metrics ``name`` of each micro-batch while queries run, as soon as the batch has ended.

    All metrics are counts.  Batches that read no messages are left out, and one that was repeated
    after a restart replaces its earlier row.  If the process dies, the reports of all earlier batches are there.
    """
    recorder = _BatchRecorder(spark, name, path)
    spark.streams.addListener(recorder)
    try:
        yield
        recorder.finish()
    finally:
        spark.streams.removeListener(recorder)


def read_batches(spark: SparkSession, path: str, counts: list[str]) -> DataFrame:
    """The stored counts of each micro-batch."""
    return read_upserts(spark, path, ", ".join(f"{c} bigint" for c in ["batch_id", *counts]), ["batch_id"])


def _start(writer, trigger_available_now: bool, processing_time: str):
    if trigger_available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time)


def publish_topic(
    raw_stream: DataFrame,
    topic: str,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "60 seconds",
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Producer: keep statuses with string text that mention the topic; publish them keyless.

    With ``kafka_servers`` the records go to the Kafka topic named by ``sink_path``, otherwise to a folder.

    Output rows have the columns of a Kafka record: a null key, the input bytes as value, and the
    topic, partition, offset and timestamp they arrived with.  Dropped messages are counted per
    micro-batch in the ``producer`` observed metrics.
    """
    d = M.decoded(raw_stream)
    keep = M.text_status_condition() & M.topic_condition(topic)
    observed = d.observe(
        PUBLISH_METRICS, F.count(F.lit(1)).alias("messages"), F.count_if(~F.coalesce(keep, F.lit(False))).alias("dropped")
    )
    out = observed.where(keep).select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        "topic",
        F.col("kafka_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("broker_ts").alias("timestamp"),
    )
    if kafka_servers:
        writer = kafka_writer(out.select("key", "value").writeStream, kafka_servers, sink_path)
        return _start(writer.option("checkpointLocation", checkpoint), available_now, processing_time).start()
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now, processing_time).start(sink_path)


def kafka_writer(writer: DataStreamWriter, servers: str, topic: str) -> DataStreamWriter:
    """Set up a stream writer for a Kafka topic; the session needs Spark's Kafka connector."""
    return writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)


def ingest(
    raw_stream: DataFrame,
    topic: str,
    archive_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Ingest: keep topic posts, clean text, cut time to the minute, append JSON-line archive.

    The ``ingest`` observed metrics give, per micro-batch, the archived post count and the
    count of rejected messages by reason.  The file sink's commit log makes a restart add
    no duplicates.
    """
    r = M.with_reject_reason(raw_stream, topic)
    metrics = [F.count_if(F.col("reason") == "ok").alias("posts")] + [
        F.count_if(F.col("reason") == reason).alias(reason) for reason in M.REJECT_REASONS
    ]
    observed = r.observe(INGEST_METRICS, *metrics)
    kept = observed.where(F.col("reason") == "ok").select(
        F.col("text").alias("tweet"),
        clean_text(F.col("text")).alias("sentence"),
        F.col("minute").alias("created_at"),
        "broker_ts",
    )
    posts = archive_records(kept)
    writer = (
        posts.writeStream.format("json")
        .partitionBy("date")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now, processing_time).start(archive_path)


def score(
    raw_stream: DataFrame,
    topic: str,
    model: PipelineModel,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Score every topic post as it arrives; write tweet, created_at (minute) and prediction."""
    posts = M.posts(raw_stream, topic)
    scored = model.transform(posts).select("tweet", "created_at", "prediction")
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now, processing_time).start(sink_path)


def hourly_sentiment(
    raw_stream: DataFrame,
    terms: WatchTerms,
    model: PipelineModel,
    updates_path: str,
    checkpoint: str,
    watermark: str = "2 hours",
    available_now: bool = True,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Positive and negative counts per event hour and keyword, kept up to date as posts arrive.

    A tumbling one-hour event-time window with a watermark bounds the state.  State is kept by
    hour and keyword, so after a restart with another watch list each keyword goes on with its own
    counts.  A row with an empty keyword counts all keyword posts of an hour; it marks hours in which a
    keyword has none.  Every batch emits the counts it changed, and they replace the
    stored ones under the batch's number, so a replayed batch changes nothing.
    """
    posts = KW.filter_keywords(M.posts(raw_stream, terms.topic), terms.keywords, "sentence")
    scored = model.transform(posts).select("created_at", "tweet", "prediction")
    found = F.concat(F.array(F.lit("")), KW.matched_keywords(F.col("tweet"), terms.keywords))
    is_negative = F.col("prediction") == 0
    counts = (
        scored.withWatermark("created_at", watermark)
        .withColumn("keyword", F.explode(found))
        .groupBy(F.window("created_at", "1 hour"), "keyword")
        .agg(F.count_if(~is_negative).alias("positive"), F.count_if(is_negative).alias("negative"))
        .select(F.unix_seconds(F.col("window.start")).alias("ts"), "keyword", "positive", "negative")
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, updates_path, HOURLY_COUNTS, ["ts", "keyword"], version=batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_updates)
    return _start(writer, available_now, processing_time).start()


HOURLY_COUNTS = "ts bigint, keyword string, positive bigint, negative bigint"


def read_hourly_sentiment(spark: SparkSession, updates_path: str, keywords: Sequence[str]) -> DataFrame:
    """Latest counts of these keywords, one row per keyword and hour with keyword posts."""
    counts = read_upserts(spark, updates_path, HOURLY_COUNTS, ["ts", "keyword"])
    hours = counts.where("keyword = ''").select("ts", F.explode(KW.keyword_array(keywords)).alias("keyword"))
    none = {c: F.coalesce(c, F.lit(0)) for c in ("positive", "negative")}
    return hours.join(counts, ["ts", "keyword"], "left").withColumns(none)


def accumulate(
    raw_stream: DataFrame,
    topic: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Append each micro-batch of archived posts to one accumulated table.

    Each batch lands in its own ``batch_id`` folder, so the table grows by appends and a
    replayed batch replaces only itself; the plan never grows with the number of batches.
    """
    posts = M.posts(raw_stream, topic).select("tweet", "sentence", "created_at", "broker_ts")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return _start(writer, available_now, processing_time).start()


ACCUMULATED_SCHEMA = "tweet string, sentence string, created_at timestamp, broker_ts timestamp, batch_id bigint"


def read_accumulated(spark: SparkSession, table_path: str) -> DataFrame:
    """The accumulated posts with the batch that appended them; none before the first batch."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], ACCUMULATED_SCHEMA)
    return spark.read.schema(ACCUMULATED_SCHEMA).parquet(table_path)
