"""From raw messages to posts: decoding, status and topic filters, ingest rejects.

All steps are narrow (no shuffle): one JSON parse per message, then field tests on the
parsed value.  The same functions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.functions import payload as P
from moodcast.functions.text import clean_text
from moodcast.functions.times import floor_minute, hour_epoch, parse_post_time

# Reasons a raw message is not archived, in the order they are tested.
REJECT_REASONS = ("not_json_object", "delete_notice", "no_text", "off_topic", "bad_created_at")


def decoded(raw: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed payload) and the fields every later step reads.

    Columns added: ``_is_object``, ``_has_text_key``, ``_has_delete``, ``_has_limit``,
    ``text`` (string value or null), ``created_at_raw`` (string value or null),
    ``status_id`` and ``user_id``.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = P.payload_text(F.col("value"))
    v = P.parse_payload(text)
    # The parse is produced by a generator: filters on its fields stay above it, so the JSON
    # is parsed once per message instead of once per field test pushed into a filter.
    parsed = F.inline(F.array(F.struct(v.alias("_v"), text.alias("_payload"))))
    return (
        raw.select("*", parsed)
        .withColumn("_is_object", P.is_object(F.col("_v"), F.col("_payload")))
        .drop("_payload")
        .withColumn("_has_delete", F.col("_is_object") & P.has_key(F.col("_v"), "delete"))
        .withColumn("_has_limit", F.col("_is_object") & P.has_key(F.col("_v"), "limit"))
        .withColumn("_has_text_key", F.col("_is_object") & P.has_key(F.col("_v"), "text"))
        .withColumn("text", P.string_field(F.col("_v"), "$.text"))
        .withColumn("created_at_raw", P.string_field(F.col("_v"), "$.created_at"))
        .withColumn("status_id", P.bigint_field(F.col("_v"), "$.id"))
        .withColumn("user_id", P.bigint_field(F.col("_v"), "$.user.id"))
    )


def decode_messages(raw: DataFrame) -> DataFrame:
    """Every message with its kind; status fields are filled for statuses only."""
    d = decoded(raw)
    kind = (
        F.when(~F.col("_is_object"), "malformed")
        .when(F.col("_has_delete"), "delete")
        .when(F.col("_has_limit"), "limit")
        .when(F.col("_has_text_key"), "status")
        .otherwise("other")
    )
    is_status = kind == "status"
    return d.select(
        "kafka_partition",
        "msg_offset",
        kind.alias("kind"),
        F.when(is_status, F.col("status_id")).alias("status_id"),
        F.when(is_status, F.col("user_id")).alias("user_id"),
        F.when(is_status, F.col("text")).alias("text"),
        F.when(is_status, F.col("created_at_raw")).alias("created_at_raw"),
    )


def status_condition() -> Column:
    """Object with a ``text`` key (any value) and no ``delete`` key (any value)."""
    return F.col("_has_text_key") & ~F.col("_has_delete")


def text_status_condition() -> Column:
    """Object with a string ``text`` and no ``delete`` key."""
    return F.col("text").isNotNull() & F.col("_is_object") & ~F.col("_has_delete")


def topic_condition(topic: str) -> Column:
    """Lower-cased raw text holds the topic as a substring."""
    return F.contains(F.lower(F.col("text")), F.lit(topic.lower()))


def filter_statuses(raw: DataFrame) -> DataFrame:
    """Raw rows that are statuses, unchanged."""
    return decoded(raw).where(status_condition()).select("kafka_partition", "msg_offset", "value")


def text_messages(raw: DataFrame) -> DataFrame:
    """Messages that are JSON objects with a string ``text`` (delete notices included)."""
    return decoded(raw).where(F.col("text").isNotNull() & F.col("_is_object"))


def topic_statuses(raw: DataFrame, topic: str) -> DataFrame:
    """Decoded statuses with string text that mentions the topic."""
    return decoded(raw).where(text_status_condition() & topic_condition(topic))


def with_post_time(df: DataFrame) -> DataFrame:
    """Add ``created_at`` (parsed instant), ``minute`` and ``hour_ts`` from ``created_at_raw``."""
    return (
        df.withColumn("created_at", parse_post_time(F.col("created_at_raw")))
        .withColumn("minute", floor_minute(F.col("created_at")))
        .withColumn("hour_ts", hour_epoch(F.col("created_at")))
    )


def posts(raw: DataFrame, topic: str) -> DataFrame:
    """Archivable posts: topic statuses with a parseable created_at, repeats kept.

    Columns: the raw columns, ``status_id``, ``user_id``, ``tweet`` (text as received),
    ``sentence`` (cleaned text), ``posted_at`` (instant), ``created_at`` (cut to the minute), ``hour_ts``.
    Cleaning runs after the filters so rejected rows never pay for it.
    """
    df = with_post_time(topic_statuses(raw, topic)).where(F.col("created_at").isNotNull())
    return df.select(
        "kafka_partition",
        "msg_offset",
        "broker_ts",
        "status_id",
        "user_id",
        F.col("text").alias("tweet"),
        clean_text(F.col("text")).alias("sentence"),
        F.col("created_at").alias("posted_at"),
        F.col("minute").alias("created_at"),
        "hour_ts",
    )


def withdrawn_ids(raw: DataFrame) -> DataFrame:
    """The distinct post ids that delete notices name, as ``status_id``."""
    named = F.variant_get("_v", "$.delete.status.id", "variant")
    notices = decoded(raw).where(F.col("_has_delete") & (F.schema_of_variant(named) == "BIGINT"))
    return notices.select(F.variant_get(named, "$", "bigint").alias("status_id")).distinct()


def reject_reason(topic: str) -> Column:
    """The first reason a decoded message cannot be archived, or 'ok'.

    Reads ``created_at`` as added by ``with_post_time``.
    """
    created = F.col("created_at")
    return (
        F.when(~F.col("_is_object"), "not_json_object")
        .when(F.col("_has_delete"), "delete_notice")
        .when(F.col("text").isNull(), "no_text")
        .when(~topic_condition(topic), "off_topic")
        .when(created.isNull(), "bad_created_at")
        .otherwise("ok")
    )


def with_reject_reason(raw: DataFrame, topic: str) -> DataFrame:
    """Decoded rows with ``created_at``, ``minute``, ``hour_ts`` and their ``reason``."""
    return with_post_time(decoded(raw)).withColumn("reason", reject_reason(topic))


def reason_counts(reasons: DataFrame) -> DataFrame:
    """Row count per reason that occurs."""
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
