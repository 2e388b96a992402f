"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.documents import stored


def _to_smallest(edges: DataFrame, whole: bool) -> DataFrame:
    """Link neighbours to the smallest node next to each node.

    ``edges`` are (high, low) pairs.  With ``whole`` every node moves its higher neighbours to
    its smallest neighbour; otherwise it moves itself and its lower neighbours.
    """
    if whole:
        near = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("next"))
        )
        least = near.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("least"))
        moved = near.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low"))
    else:
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        moved = (
            edges.join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", F.col("least").alias("low")))
        )
    return moved.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``high`` > ``low``, both long) with its smallest reachable node.

    Returns ``node`` and ``root``, one row for each node that some link names.  Links are moved
    towards smaller nodes until only stars remain, in a number of rounds that grows with the
    logarithm of the longest path.  Each round is a written table, so nothing is recomputed
    after the loss of an executor, and no node's links are ever gathered in one place.
    """
    edges = stored(links.select("high", "low").where("high != low").distinct(), "links")
    digest = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, whole=True), whole=False), "links")
        before, digest = digest, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
