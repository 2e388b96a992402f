"""Exact search against all inner products."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from moodcast.llm import top_matches


@pytest.mark.parametrize("k,limit", [(1, 5), (7, 1 << 20), (500, 5)])
def test_matches_equal_all_products(spark, k, limit):
    r = random.Random(k)
    vectors = {i: [r.choice([0, 0, 0, r.randint(-limit, limit)]) for _ in range(r.randint(0, 12))] for i in range(200)}
    vectors |= {i: [3, 1, 2] for i in range(200, 260)}  # many ties
    rows = [*vectors.items(), (5, vectors[5]), (300, None), (None, [1, 2]), (301, [1, None])]
    df = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, vector array<int>, rank string")
    expected = []
    for q in range(0, 260, 10):
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    got = top_matches.top_matches(df, df.where("vec_id % 10 = 0"), k)
    assert sorted(map(tuple, got.collect())) == expected
    assert top_matches.top_matches(df, df.where("false"), k).count() == 0
    assert top_matches.top_matches(df.where("false"), df, k).count() == 0


def test_several_groups_and_parts(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "GROUP_QUERIES", 3)
    monkeypatch.setattr(top_matches, "PART_ROWS", 2)
    df = spark.range(40).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.lit(1)).alias("vector"))
    got = top_matches.top_matches(df, df.where("vec_id < 10"), 2).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got[:2]] == [1, 2] and [r.vec_id for r in got[12:14]] == [13, 20] and len(got) == 20


def test_unusable_components(spark):
    given = [([0.1, -0.1],), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([1e30],), ([],), (None,)]
    df = spark.createDataFrame(given, "v array<double>")
    assert [r[0] for r in df.select(top_matches.quantised(F.col("v"), 64)).collect()] == [[6, -7], None, None, None, None, [], None]
