"""Keyword filters, matches and positive/negative tallies per hour.

Keywords are matched as literal substrings of lower-cased text.  The filter reads cleaned
text (so a hyphenated 're-call' passes) while the tallies read raw text (so it is counted
nowhere); both behaviours are intended.

Tallies are one wide aggregation per hour: two conditional counts per keyword, combined
map-side before the shuffle, then unpivoted to one row per hour and keyword.  Every keyword
gets a row for every hour, so the zero-filling needs no join.

Lists of more than ``WIDE_KEYWORDS`` keywords would make that row too wide.  They are matched through an index of
their first characters instead, with the same results.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.text import contains_any

WIDE_KEYWORDS = 100
INDEXED_CHARACTERS = 3


def filter_keywords(df: DataFrame, keywords: Sequence[str], column: str = "sentence") -> DataFrame:
    """Rows whose lower-cased ``column`` holds any keyword as a substring."""
    return df.where(contains_any(F.col(column), list(keywords)))


def keyword_array(keywords: Sequence[str]) -> Column:
    """The keyword list as an array literal."""
    return F.array(*[F.lit(k) for k in keywords])


def matched_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """The keywords the lower-cased text holds, once each, in list order."""
    low = F.lower(text)
    return F.filter(keyword_array(keywords), lambda k: F.contains(low, k))


def tag_keywords(df: DataFrame, keywords: Sequence[str], text: str = "tweet") -> DataFrame:
    """One row per input row and keyword found in its text (column ``keyword``)."""
    if len(keywords) > WIDE_KEYWORDS:
        return _tag_by_index(df, keywords, text)
    return df.withColumn("keyword", F.explode(matched_keywords(F.col(text), keywords)))


def _tag_by_index(df: DataFrame, keywords: Sequence[str], text: str) -> DataFrame:
    """Look up the characters at each position of a text among the first characters of all keywords.

    A keyword counts at its first place in the text, so once for each row.  The list comes from the caller's memory,
    so it is small enough to send to every task.
    """
    first = min(INDEXED_CHARACTERS, *map(len, keywords))
    index = df.sparkSession.createDataFrame([(k, k[:first]) for k in dict.fromkeys(keywords)], "keyword string, _start string")
    low = F.lower(F.col(text))
    places = df.withColumn("_at", F.explode(F.sequence(F.lit(1), F.greatest(F.char_length(low), F.lit(1)))))
    starts = places.withColumn("_start", F.substring(low, F.col("_at"), F.lit(first)))
    found = starts.join(F.broadcast(index), "_start").where(F.position(F.col("keyword"), low) == F.col("_at"))
    return found.select(*df.columns, "keyword")


def _tally_by_index(df: DataFrame, keywords: Sequence[str], group: list[str], text: str, is_negative: Column) -> DataFrame:
    all_keywords = F.from_json(F.lit(json.dumps(list(dict.fromkeys(keywords)))), "array<string>")
    zeros = df.select(*group).distinct().select(*group, F.explode(all_keywords).alias("keyword"))
    counts = [F.count_if(~is_negative).alias("positive"), F.count_if(is_negative).alias("negative")]
    found = _tag_by_index(df, keywords, text).groupBy(*group, "keyword").agg(*counts)
    both = found.unionByName(zeros.withColumns({"positive": F.lit(0), "negative": F.lit(0)}))
    return both.groupBy(*group, "keyword").agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))


def _counts_by_keyword(keywords: Sequence[str], text: str, is_negative: Column) -> list[Column]:
    low = F.lower(F.col(text))
    out = []
    for i, k in enumerate(keywords):
        hit = F.contains(low, F.lit(k))
        out.append(F.count_if(hit & ~is_negative).alias(f"_pos{i}"))
        out.append(F.count_if(hit & is_negative).alias(f"_neg{i}"))
    return out


def unpivot_counts(df: DataFrame, keys: list[str], keywords: Sequence[str]) -> DataFrame:
    """One row per keyword from a row with two counts for each keyword."""
    rows = F.array(
        *[
            F.struct(F.lit(k).alias("keyword"), F.col(f"_pos{i}").alias("positive"), F.col(f"_neg{i}").alias("negative"))
            for i, k in enumerate(keywords)
        ]
    )
    return df.select(*keys, F.inline(rows))


def keyword_tally(
    df: DataFrame,
    keywords: Sequence[str],
    group: Sequence[str] = ("ts",),
    text: str = "tweet",
    prediction: str = "prediction",
) -> DataFrame:
    """Positive and negative counts per group and keyword, zero rows included.

    A row is negative when ``prediction`` is 0 and positive otherwise; it counts once per
    keyword its lower-cased text holds.  Output: group columns, keyword, positive, negative.
    """
    is_negative = F.col(prediction) == 0
    if len(keywords) > WIDE_KEYWORDS:
        return _tally_by_index(df, keywords, list(group), text, is_negative)
    wide = df.groupBy(*group).agg(*_counts_by_keyword(keywords, text, is_negative))
    return unpivot_counts(wide, list(group), keywords)


def sentiment_share(tally: DataFrame) -> DataFrame:
    """Add the shares each pie chart shows; both are null when a keyword has no posts."""
    total = F.col("positive") + F.col("negative")
    return tally.withColumn("positive_share", F.try_divide(F.col("positive").cast("double"), total)).withColumn(
        "negative_share", F.try_divide(F.col("negative").cast("double"), total)
    )


def keyword_trend(tally: DataFrame) -> DataFrame:
    """Positive share per hour and keyword, and its change since the clock hour before.

    The previous share is null if that hour wasn't published or has no posts with the keyword.
    """
    share = F.try_divide(F.col("positive").cast("double"), F.col("positive") + F.col("negative"))
    hour_before = Window.partitionBy("keyword").orderBy("ts").rangeBetween(-3600, -3600)
    return (
        tally.select("ts", "keyword", share.alias("positive_share"))
        .withColumn("previous_share", F.max("positive_share").over(hour_before))
        .withColumn("change", F.col("positive_share") - F.col("previous_share"))
    )


def label_sentiment(prediction: Column) -> Column:
    """'Negative' for a prediction of 0, 'Positive' for anything else."""
    return F.when(prediction == 0, "Negative").otherwise("Positive")


def sliding_windows(df: DataFrame, hours: int = 3, ts: str = "ts") -> DataFrame:
    """Assign each hourly row to the ``hours`` windows [w, w + hours) that hold it.

    Adds ``window_start`` and ``window_end`` in epoch seconds.  Each row is copied ``hours``
    times, a fixed factor, so the work stays proportional to the input.
    """
    if hours <= 0:
        raise ValueError("hours must be positive")
    offsets = F.sequence(F.lit(0), F.lit(hours - 1))
    return (
        df.withColumn("_k", F.explode(offsets))
        .withColumn("window_start", F.col(ts) - F.col("_k") * 3600)
        .withColumn("window_end", F.col("window_start") + hours * 3600)
        .drop("_k")
    )


def spread_hours(df: DataFrame, hours: int, ts: str = "ts") -> DataFrame:
    """Copy each keyed hourly value to its own hour and the next ``hours - 1`` hours.

    ``hours <= 0`` gives no rows (``sequence(0, -1)`` would count down, so it is guarded).
    """
    if hours <= 0:
        return df.limit(0)
    offsets = F.sequence(F.lit(0), F.lit(hours - 1))
    return df.withColumn("_i", F.explode(offsets)).withColumn(ts, F.col(ts) + F.col("_i") * 3600).drop("_i")


def register_posts(posts: DataFrame, name: str = "tweets") -> None:
    """Expose posts (tweet, sentence, created_at, ...) to SQL as a temporary view."""
    posts.createOrReplaceTempView(name)


def recent_keyword_posts_sql(spark, keywords: Sequence[str], as_of, lookback_hours: int = 3, view: str = "tweets") -> DataFrame:
    """The refresh's selection in SQL: posts of recent hours whose cleaned text holds a keyword.

    Keywords and times are bound as named parameters, never spliced into the text, so a
    keyword is always a literal.  Catalyst plans it exactly like the DataFrame form.
    """
    args = {f"k{i}": k for i, k in enumerate(keywords)}
    matches = " OR ".join(f"contains(lower(sentence), :k{i})" for i in range(len(keywords))) or "false"
    args["cut"] = as_of
    query = (
        f"SELECT * FROM {view} "
        f"WHERE date_trunc('HOUR', created_at) >= :cut - make_interval(0, 0, 0, 0, {int(lookback_hours)}) "
        f"AND ({matches})"
    )
    return spark.sql(query, args=args)
