"""Volume reports over posts: per hour, per arrival minute and hour, and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.times import floor_minute, hour_epoch


def hourly_volume(posts: DataFrame) -> DataFrame:
    """Posts (repeats counted) and distinct non-null authors per UTC hour of creation.

    The distinct count is planned as a two-level aggregation on (hour, author), so a
    prolific author is reduced map-side and does not load one task.
    """
    return posts.groupBy(F.col("hour_ts").alias("ts")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors")
    )


def arrivals_per_minute(posts: DataFrame) -> DataFrame:
    """Posts per one-minute arrival interval (``broker_ts`` floored), as a 60 s trigger sees them."""
    return posts.groupBy(floor_minute(F.col("broker_ts")).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def arrival_hours(posts: DataFrame) -> DataFrame:
    """Posts per UTC arrival hour."""
    return posts.groupBy(F.timestamp_seconds(hour_epoch(F.col("broker_ts"))).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("batch_posts")
    )


def running_totals(batches: DataFrame, order: str = "arrival_hour", size: str = "batch_posts") -> DataFrame:
    """Add ``total_posts``, the running sum of batch sizes in arrival order.

    Runs over the per-batch counts (one row per batch), never over the posts themselves.
    """
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return batches.withColumn("total_posts", F.sum(size).over(w))


def late_arrivals(posts: DataFrame, lookback_hours: int = 3) -> DataFrame:
    """Posts per creation hour and those arriving after hour + lookback, too late to publish."""
    late = F.col("broker_ts") > F.timestamp_seconds(F.col("hour_ts") + F.lit(lookback_hours * 3600))
    return posts.groupBy(F.col("hour_ts").alias("ts")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(late).alias("late_posts")
    )
