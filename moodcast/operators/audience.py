"""Who writes about the topic, and which hashtags they use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.text import mask_links
from moodcast.functions.times import utc_wall_time

# A '#' that doesn't end an entity's '&', then letters, combining marks, digits and underscores.
HASHTAG = r"(?<!&)#([\p{L}\p{M}\p{Nd}_]+)"


def author_concentration(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most active authors of each hour and their shares of the hour's posts.

    Posts without an author count in the hour's total only.  Ranks are taken over counts per
    author, and each task keeps its own top ``n`` before the shuffle.
    """
    counts = posts.groupBy(F.col("hour_ts").alias("ts"), "user_id").agg(F.count(F.lit(1)).alias("posts"))
    totals = counts.groupBy("ts").agg(F.sum("posts").alias("total"))
    ranked = (
        counts.where("user_id is not null")
        .withColumn("author_rank", F.row_number().over(Window.partitionBy("ts").orderBy(F.desc("posts"), "user_id")))
        .where(F.col("author_rank") <= n)
    )
    listed = F.sum("posts").over(Window.partitionBy("ts"))
    return ranked.join(totals, "ts").select(
        "ts",
        "author_rank",
        "user_id",
        "posts",
        (F.col("posts") / F.col("total")).alias("share"),
        (listed / F.col("total")).alias("top_share"),
    )


def suggest_keywords(posts: DataFrame, terms: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` hashtags of each UTC day with the most authors that hold none of ``terms``."""
    found = F.array_distinct(F.transform(F.regexp_extract_all(mask_links(F.col("tweet")), F.lit(HASHTAG), 1), F.lower))
    tags = posts.select(F.to_date(utc_wall_time(F.col("created_at"))).alias("day"), "user_id", F.explode(found).alias("hashtag"))
    tags = tags.where(F.col("hashtag").rlike(r"\p{L}"))
    for term in terms:
        tags = tags.where(~F.contains("hashtag", F.lit(term.lower())))
    counts = tags.groupBy("day", "hashtag").agg(
        F.count_distinct("user_id").alias("authors"), F.count(F.lit(1)).alias("posts")
    )
    order = Window.partitionBy("day").orderBy(F.desc("authors"), F.desc("posts"), "hashtag")
    ranked = counts.withColumn("tag_rank", F.row_number().over(order)).where(F.col("tag_rank") <= n)
    return ranked.select("day", "tag_rank", "hashtag", "authors", "posts")
