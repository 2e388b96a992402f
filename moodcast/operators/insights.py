"""Reports for readers and maintainers of the sentiment service.

They flag hours in which a keyword surges, sum up each local day, name the words behind a keyword's
sentiment, and measure how much of the scored wording the training data lacks.
"""

from __future__ import annotations

from collections.abc import Sequence
from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.text import clean_text, contains_any
from moodcast.functions.times import range_label, to_local, utc_wall_time
from moodcast.operators import features as FE
from moodcast.operators import keywords as KW

DAY_SECONDS = 24 * 3600


def keyword_surges(posts: DataFrame, keywords: Sequence[str], factor: int = 3) -> DataFrame:
    """Hours in which a keyword has at least ``factor`` times its mean hourly posts of the 24 hours before.

    Hours without posts count as 0 in the mean.  The first 24 hours of all posts are not judged, as
    nothing is known about the day before.  Posts are counted once per hour and keyword; both windows
    run over these counts.
    """
    tagged = posts.select(
        F.col("hour_ts").alias("ts"), "user_id", F.explode_outer(KW.matched_keywords(F.col("tweet"), keywords)).alias("keyword")
    )
    counts = tagged.groupBy("ts", "keyword").agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"))
    day_before = Window.partitionBy("keyword").orderBy("ts").rangeBetween(-DAY_SECONDS, -1)
    return (
        counts.withColumn("first_ts", F.min("ts").over(Window.partitionBy()))
        .where("keyword is not null")
        .withColumn("before", F.coalesce(F.sum("posts").over(day_before), F.lit(0)))
        .where((F.col("ts") >= F.col("first_ts") + DAY_SECONDS) & (24 * F.col("posts") >= factor * F.col("before")))
        .select("ts", "keyword", "posts", (F.col("before") / 24).alias("usual"), "authors")
    )


def daily_digest(published: DataFrame, keywords: Sequence[str], zone: str) -> DataFrame:
    """Posts, positive share and busiest hour of each keyword, for each date in the readers' time zone.

    An hour belongs to the local date on which it starts.  Two hours that share a label when clocks
    go back stay apart; of equally busy hours the earlier one is named.
    """
    if zone not in available_timezones():
        raise ValueError(f"unknown time zone {zone!r}")
    start = to_local(F.timestamp_seconds("ts"), zone)
    hours = KW.keyword_tally(published, keywords).select(
        F.to_date(utc_wall_time(start)).alias("day"),
        "keyword",
        (F.col("positive") + F.col("negative")).alias("posts"),
        "positive",
        (-F.col("ts")).alias("earlier"),
        start.alias("start"),
    )
    days = hours.groupBy("day", "keyword").agg(
        F.sum("posts").alias("posts"), F.sum("positive").alias("positive"), F.max(F.struct("posts", "earlier", "start")).alias("peak")
    )
    return days.select(
        "day",
        "keyword",
        "posts",
        F.try_divide(F.col("positive").cast("double"), "posts").alias("positive_share"),
        F.when(F.col("posts") > 0, range_label(F.unix_seconds("peak.start"))).alias("peak_hour"),
        F.col("peak.posts").alias("peak_posts"),
    )


def _words(df: DataFrame) -> DataFrame:
    """Add ``found``: the words of ``sentence`` without stop words and empty ones."""
    return FE.base_words(df).withColumn("found", F.array_remove("base_words", ""))


def sentiment_drivers(published: DataFrame, keywords: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` words that most set a keyword's positive posts apart from its negative ones, and the reverse.

    A word's lead is its share of the positive posts minus its share of the negative ones, each
    post counted once.  Leads are compared as whole numbers, so ties are exact.  A keyword needs posts of
    both kinds.
    """
    posts = published.where(contains_any(F.col("tweet"), list(keywords)))
    posts = _words(posts.withColumn("sentence", clean_text(F.col("tweet")))).select(
        (F.col("prediction") != 0).alias("is_positive"),
        KW.matched_keywords(F.col("tweet"), keywords).alias("keywords"),
        # The null stands for the post itself, so that posts and words are counted in one pass.
        F.array_append(F.array_distinct("found"), F.lit(None)).alias("words"),
    )
    counts = (
        posts.select("is_positive", F.explode("keywords").alias("keyword"), "words")
        .select("is_positive", "keyword", F.explode("words").alias("word"))
        .groupBy("keyword", "word")
        .agg(F.count_if("is_positive").alias("positive"), F.count_if(~F.col("is_positive")).alias("negative"))
    )
    totals = counts.where("word is null and positive > 0 and negative > 0").select(
        "keyword", F.col("positive").alias("all_positive"), F.col("negative").alias("all_negative")
    )

    def exact(name: str):
        return F.col(name).cast("decimal(18,0)")

    balance = exact("positive") * exact("all_negative") - exact("negative") * exact("all_positive")
    order = Window.partitionBy("keyword", "sentiment").orderBy(F.desc(F.abs("balance")), "word")
    return (
        counts.where("word is not null")
        .join(totals, "keyword")
        .withColumn("balance", balance)
        .where("balance != 0")
        .withColumn("sentiment", F.when(F.col("balance") > 0, "Positive").otherwise("Negative"))
        .withColumn("word_rank", F.row_number().over(order))
        .where(F.col("word_rank") <= n)
        .select(
            "keyword",
            "sentiment",
            "word_rank",
            "word",
            "positive",
            "negative",
            (F.col("positive") / F.col("all_positive") - F.col("negative") / F.col("all_negative")).alias("lead"),
        )
    )


def training_coverage(posts: DataFrame, training_rows: DataFrame) -> DataFrame:
    """For each UTC day, the share of the posts' words that no training row has.

    Words are counted per day before they meet the training vocabulary, so a frequent word is one row.
    """
    words = _words(posts).select(
        F.to_date(utc_wall_time(F.col("created_at"))).alias("day"),
        # The null stands for the post itself.
        F.explode(F.array_append("found", F.lit(None))).alias("word"),
    )
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    known = _words(training_rows).select(F.explode("found").alias("word")).distinct().withColumn("known", F.lit(True))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    is_word = F.col("word").isNotNull()
    return (
        counts.join(known, "word", "left")
        .groupBy("day")
        .agg(
            total(~is_word).alias("posts"),
            total(is_word).alias("words"),
            total(is_word & F.col("known").isNull()).alias("unknown_words"),
        )
        .withColumn("unknown_share", F.try_divide(F.col("unknown_words").cast("double"), "words"))
    )
