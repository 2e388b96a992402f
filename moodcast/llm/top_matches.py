"""Exact search for the vectors with the largest inner products.

Vectors are sparse lists of integer weights by term.  Each task holds one group of queries and reads one
part of the rows in blocks.  A block keeps the rows' weights as postings by term.  A query goes through its
terms and adds their weighted postings to an array with one score for each row of the block.
The best of each part are selected there, and merged for each query at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Queries that a task holds, and rows that it goes through; together they bound its memory and time.
GROUP_QUERIES = 1 << 16
PART_ROWS = 1 << 16
#: Rows whose scores are in memory at once, small enough for a processor's cache.
BLOCK_ROWS = 1 << 13
#: A posting list with more than this share of the rows is kept as one weight for each row.
DENSE_SHARE = 0.25


def quantised(vector: Column, scale: int) -> Column:
    """Whole-number components, rounded down after scaling.

    Null where the vector or a component is null, not finite, or beyond 32 bits after scaling.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < 2.0**31, F.lit(False)))
    return F.when(usable, scaled.cast("array<int>"))


class _Rows:
    """Vectors of an Arrow table with ids: the weights that are not 0, by row."""

    def __init__(self, ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> None:
        lists = vectors.combine_chunks()
        self.ids = ids.to_numpy()
        lengths = np.diff(lists.offsets.to_numpy())
        weights = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(lengths)), lengths)
        term = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        filled = weights != 0
        self.row, self.term, self.weight = row[filled], term[filled], weights[filled].astype(np.int64)
        self.bounds = np.searchsorted(self.row, np.arange(len(lengths) + 1))

    def length_bound(self) -> float:
        """The largest sum of squared weights of a row."""
        squares = np.bincount(self.row, self.weight.astype(float) ** 2, len(self.ids))
        return float(squares.max(initial=0))


class _Block:
    """Postings by term of some rows, and the scores of a query against them."""

    def __init__(self, rows: _Rows, kind: type) -> None:
        self.ids, self.scores = rows.ids, np.zeros(len(rows.ids), kind)
        order = np.argsort(rows.term, kind="stable")
        terms, starts = np.unique(rows.term[order], return_index=True)
        self.postings = {}
        for term, at in zip(terms, np.split(order, starts[1:])):
            where, weights = rows.row[at], rows.weight[at].astype(kind)
            if len(where) > DENSE_SHARE * len(self.ids):
                column = np.zeros(len(self.ids), kind)
                column[where] = weights
                where, weights = slice(None), column
            self.postings[term] = where, weights

    def best(self, query_id: int, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, and perhaps some more, without the query's own."""
        self.scores[:] = 0
        for term, weight in zip(terms, weights):
            if term in self.postings:
                where, column = self.postings[term]
                self.scores[where] += column * weight
        others = np.flatnonzero(self.ids != query_id)
        scores = self.scores[others]
        if len(others) > k:
            picked = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
            others, scores = others[picked], scores[picked]
        return _first(self.ids[others], scores.astype(np.int64), k)


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores; the smaller id goes first among equal ones."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _matches(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asked = _Rows(queries["vec_id"], queries["vector"])
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.ids)
        for start in range(0, rows.num_rows if len(asked.ids) else 0, BLOCK_ROWS):
            part = rows.slice(start, BLOCK_ROWS)
            found = _Rows(part["vec_id"], part["vector"])
            # No partial sum is larger than the product of both lengths.
            small = found.length_bound() * asked.length_bound() < 2.0**62
            kind = np.int32 if small else np.int64
            block = _Block(found, kind)
            for q, query_id in enumerate(asked.ids):
                own = slice(asked.bounds[q], asked.bounds[q + 1])
                new = block.best(query_id, asked.term[own].tolist(), asked.weight[own].astype(kind), k)
                best[q] = _first(*map(np.concatenate, zip(best[q], new)), k)
        sizes = [len(ids) for ids, _ in best]
        return pa.table(
            {
                "query_id": np.repeat(asked.ids, sizes),
                "vec_id": np.concatenate([ids for ids, _ in best] or [np.zeros(0, np.int64)]),
                "score": np.concatenate([scores for _, scores in best] or [np.zeros(0, np.int64)]),
            }
        )

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products with each query.

    Both tables have ``vec_id`` (long) and ``vector`` (whole numbers by term; missing terms count as 0); other
    columns do not matter.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores are
    ranked by ``vec_id``.  All rows but those with the query's own id are candidates, and each row
    counts once however often its id and vector are repeated.  Rows with a null id or vector, or a null in
    it, take no part.
    """
    spark = vectors.sparkSession
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    rows, asked = (df.select("vec_id", "vector").where(usable).distinct() for df in (vectors, queries))
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(spread, -(-vectors.count() // PART_ROWS))
    groups = -(-queries.count() // GROUP_QUERIES) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in one of ``n`` groups of its own kind, copied to all groups of the other kind."""
        place = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)
        return df.select("*", place).select("*", F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    cells = dealt(asked, "query_group", groups, "part", parts).groupBy("query_group", "part")
    against = dealt(rows, "part", parts, "query_group", groups).groupBy("query_group", "part")
    found = cells.cogroup(against).applyInArrow(_matches(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner products of components in steps of 1/64."""
    embeddings = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    vectors = embeddings.select("vec_id", quantised(F.col("embedding"), 64).alias("vector"))
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"), k=20)
