"""The network of accounts that mention each other, and each account's standing in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions import payload as P
from moodcast.functions.text import mask_links
from moodcast.operators import messages as M
from moodcast.session import written_down

MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
# Share of an account's standing that passes on along its links.
DAMPING = 0.85
# Steps between two stored results, which end the lineage.
STEPS = 8


def mention_links(raw: DataFrame, topic: str) -> DataFrame:
    """Who mentions whom in posts about the topic: distinct ``source`` and ``target``, both lower-cased.

    Posts without an author's name and mentions of oneself are left out.
    """
    posts = M.with_post_time(M.topic_statuses(raw, topic)).where(F.col("created_at").isNotNull())
    names = F.regexp_extract_all(mask_links(F.col("text")), F.lit(MENTION), 1)
    found = posts.select(F.lower(P.string_field(F.col("_v"), "$.user.screen_name")).alias("source"), F.explode(names).alias("name"))
    return found.select("source", F.lower("name").alias("target")).where("source != '' and source != target").distinct()


def account_standing(links: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """PageRank of every account in ``links``, and how many accounts link to it.

    Accounts without links of their own pass their standing to all accounts alike.  That adds the same to
    every account, so it is left out of the steps, and the result is scaled to the sum of 1 instead.  Values
    only rise from step to step; the steps end when a round of them raises none by more than ``tolerance`` of
    itself.
    """
    links = written_down(links, "mention-links")
    sizes = links.groupBy("source").agg((1 / F.count(F.lit(1))).alias("share"))
    accounts = links.select(F.explode(F.array("source", "target")).alias("source")).distinct()
    # A link of each account to itself that passes nothing on keeps accounts without mentions in every step.
    itself = accounts.select("source", F.col("source").alias("target"), F.lit(0.0).alias("share"))
    weighted = written_down(links.join(sizes, "source").select("source", "target", "share").unionByName(itself), "weighted-links")
    values = accounts.select("source", F.lit(1.0).alias("value"))
    while True:
        values = values.withColumn("start", F.col("value"))
        for _ in range(STEPS):
            values = (
                weighted.join(values, "source")
                .groupBy(F.col("target").alias("source"))
                .agg(
                    (1 + DAMPING * F.sum(F.col("share") * F.col("value"))).alias("value"),
                    F.max(F.when(F.col("source") == F.col("target"), F.col("start"))).alias("start"),
                )
            )
        values = written_down(values, "standing")
        rise, total = values.agg(F.max(1 - F.col("start") / F.col("value")), F.sum("value")).first()
        if rise is None or rise <= tolerance:
            break
        values = values.drop("start")
    mentioned = links.groupBy(F.col("target").alias("source")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    return values.join(mentioned, "source", "left").select(
        F.col("source").alias("account"),
        F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"),
        (F.col("value") / F.lit(total)).alias("standing"),
    )
