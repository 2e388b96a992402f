"""Long keyword lists are matched through an index, with the results of short ones."""

from __future__ import annotations

import pytest

from moodcast.operators import keywords as KW
from moodcast.sources.tables import read_table
from tests.helpers import rows_of, same_multiset

ODD = [(1, None, 0.0), (1, "", 1.0), (2, "aa aaa AAA", None), (2, "Straße İzmir ferry", 1.0), (None, "a ferry", 0.0)]


@pytest.fixture(scope="module")
def posts(spark, sf0001):
    made = spark.createDataFrame(ODD, "ts bigint, tweet string, prediction double")
    return read_table(spark, sf0001, "published_posts").select("ts", "tweet", "prediction").limit(800).unionByName(made)


@pytest.mark.parametrize("keywords", [["ferry", "err", "ferry t", "aaa", "straße", "#", "no such"], ["ferry", "levy", "tunnel"], ["", "aa"]])
def test_both_ways_agree(posts, keywords, monkeypatch):
    wide = [rows_of(KW.tag_keywords(posts, keywords)), rows_of(KW.keyword_tally(posts, keywords))]
    monkeypatch.setattr(KW, "WIDE_KEYWORDS", 0)
    indexed = [rows_of(KW.tag_keywords(posts, keywords)), rows_of(KW.keyword_tally(posts, keywords))]
    for a, b in zip(wide, indexed):
        assert a and same_multiset(a, b)[0], same_multiset(a, b)


def test_ten_thousand_keywords(posts):
    texts = [row.tweet.lower() for row in posts.where("tweet is not null").collect()]
    pieces = {text[at : at + size] for text in texts for at in range(len(text) - 12) for size in (3, 7, 12)}
    keywords = sorted(pieces)[:10_000]
    assert len(keywords) > 5_000
    got = {(row.tweet, row.keyword) for row in KW.tag_keywords(posts, keywords).collect()}
    sample = posts.where("tweet is not null").limit(60).collect()
    for row in sample:
        low = row.tweet.lower()
        assert {k for t, k in got if t == row.tweet} == {k for k in keywords if k in low}
