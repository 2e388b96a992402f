"""Repeats in the message log: redelivered records, producer retries, and texts posted many times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions.times import hour_epoch


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Messages, redelivered copies and producer retries per topic, partition and arrival hour.

    A record is a distinct offset.  It is a retry if an earlier offset of its partition has the same
    bytes, so each distinct value has one record that isn't: the first.  Counting those
    needs no comparison between records.  A record belongs to the hour of its first copy, and each
    later copy counts in its own hour.  Null and empty values are never retries.
    """
    source = ["topic", "kafka_partition"]
    hour = F.timestamp_seconds(hour_epoch(F.col("broker_ts"))).alias("hour")
    records = raw.groupBy(*source, "msg_offset").agg(
        F.timestamp_seconds(hour_epoch(F.min("broker_ts"))).alias("hour"),
        F.max(F.when(F.octet_length("value") > 0, F.sha2("value", 256))).alias("digest"),
    )
    firsts = (
        records.where("digest is not null")
        .groupBy(*source, "digest")
        .agg(F.min_by("hour", "msg_offset").alias("hour"))
        .groupBy(*source, "hour")
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    own = records.groupBy(*source, "hour").agg(F.count(F.lit(1)).alias("records"), F.count("digest").alias("valued"))
    messages = raw.groupBy(*source, hour).agg(F.count(F.lit(1)).alias("messages"))
    none = {c: F.coalesce(c, F.lit(0)) for c in ("records", "valued", "firsts")}
    joined = messages.join(own, [*source, "hour"], "left").join(firsts, [*source, "hour"], "left").withColumns(none)
    return joined.select(
        *source,
        "hour",
        "messages",
        (F.col("messages") - F.col("records")).alias("redelivered"),
        (F.col("valued") - F.col("firsts")).alias("retried"),
    )


def copied_posts(posts: DataFrame) -> DataFrame:
    """Cleaned, lower-cased texts that at least two different posts have, with their authors and time span.

    Posts are told apart by ``status_id``, so repeated messages count once and posts without an id
    are left out.
    """
    return (
        posts.where("status_id is not null")
        .groupBy(F.lower("sentence").alias("sentence"))
        .agg(
            F.count_distinct("status_id").alias("posts"),
            F.count_distinct("user_id").alias("authors"),
            F.min("posted_at").alias("first_at"),
            F.max("posted_at").alias("last_at"),
        )
        .where("posts >= 2")
    )
