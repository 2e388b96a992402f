"""Schemas and readers of the input tables.

Every reader declares its schema, so nothing is inferred from the data and the Parquet scan
reads only the columns a plan uses.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.session import is_file

RAW_MESSAGES = "msg_offset bigint, kafka_partition int, topic string, broker_ts timestamp, value binary"
TEXT_LINES = "line_no bigint, file_name string, line string"
PUBLISHED_POSTS = "ts bigint, tweet string, prediction double"
BUCKET_INDEX = (
    "ts bigint, file string, date_range string, drange_low string, drange_top string, written_at timestamp"
)
EVAL_SCORES = (
    "score_id bigint, model_tag string, sentence string, label bigint, "
    "raw_prediction array<double>, probability array<double>, prediction double"
)
WATCH_TERMS = "term_id bigint, term string, kind string, added_at timestamp"

SCHEMAS = {
    "raw_messages": RAW_MESSAGES,
    "training_lines": TEXT_LINES,
    "polarity_lines": TEXT_LINES,
    "published_posts": PUBLISHED_POSTS,
    "bucket_index": BUCKET_INDEX,
    "eval_scores": EVAL_SCORES,
    "watch_terms": WATCH_TERMS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


#: A micro-batch starts no more files than fit into this, so that a long backlog is worked off in steps.
BATCH_BYTES = 64 << 30


def read_files_stream(spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read a Parquet table as a stream of its files, with a declared schema.

    A table stored as one file is streamed from its folder with a file-name filter; a table
    stored as a folder of part files is streamed as the folder.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_file(spark, path):
        folder, name = posixpath.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read one of the known tables as a stream."""
    return read_files_stream(spark, table_path(data_dir, name), SCHEMAS[name], batch_bytes)


TOPIC_RECORDS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def from_topic_columns(records: DataFrame) -> DataFrame:
    """Messages as a Kafka source delivers them, with the column names of the raw log."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("kafka_partition"),
        "topic",
        F.col("timestamp").alias("broker_ts"),
        "value",
    )


def read_topic_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A published topic kept in a folder, as a stream of raw messages."""
    return from_topic_columns(spark.readStream.schema(TOPIC_RECORDS).option("maxBytesPerTrigger", batch_bytes).parquet(path))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, batch_messages: int = 10_000_000, **options: str) -> DataFrame:
    """A Kafka topic as a stream of raw messages, from its first one on.

    ``batch_messages`` bounds a micro-batch over all partitions, and ``options`` are further ones of Spark's Kafka
    source.  The session needs the connector.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    settings = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": str(batch_messages), **options}
    return from_topic_columns(reader.options(**settings).load())


@dataclass(frozen=True)
class WatchTerms:
    """The tracked topic and keywords."""

    topic: str
    keywords: tuple[str, ...]


def load_watch_terms(spark: SparkSession, data_dir: str) -> WatchTerms:
    """Load the topic and keyword list from the watch-terms table.

    This is configuration: on the driver the terms become literals that Catalyst folds into
    every filter.
    """
    rows = read_table(spark, data_dir, "watch_terms").select("term_id", "term", "kind").orderBy("term_id").collect()
    topics = [r.term for r in rows if r.kind == "topic"]
    if len(topics) != 1:
        raise ValueError(f"expected one topic term, found {len(topics)}")
    keywords = tuple(r.term for r in rows if r.kind == "keyword")
    return WatchTerms(topic=topics[0], keywords=keywords)

