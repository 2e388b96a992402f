"""Reports that explain published results, and jobs that follow a new keyword or model, against plain Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from moodcast.functions.text import clean_text
from moodcast.operators import features as FE
from moodcast.operators import insights as IN
from moodcast.plans import queries as Q
from moodcast.sources.tables import load_watch_terms, read_table
from tests.helpers import rows_of

HOUR = 3600


def test_surges_match_a_scan(spark, odd):
    terms = load_watch_terms(spark, odd).keywords
    posts = Q._posts(spark, odd).select("hour_ts", "user_id", "tweet").collect()
    counts, authors = Counter(), defaultdict(set)
    for ts, user, tweet in posts:
        for k in terms:
            if k in tweet.lower():
                counts[ts, k] += 1
                authors[ts, k] |= {user} - {None}
    first = min(p.hour_ts for p in posts)
    want = {}
    for (ts, k), n in counts.items():
        before = sum(counts.get((ts - h * HOUR, k), 0) for h in range(1, 25))
        if ts >= first + 24 * HOUR and 24 * n >= 3 * before:
            want[ts, k] = (n, before / 24, len(authors[ts, k]))
    assert want and {(r.ts, r.keyword): tuple(r)[2:] for r in Q.keyword_surges(spark, odd).collect()} == want


def test_surges_count_silent_hours(spark):
    # A made-up log: steady posts, then one more than usual, then silence.
    hours = [h for h in range(30) for _ in range(1 if h < 29 else 3)] + [60]
    rows = [(h * HOUR, None, "A FERRY") for h in hours] + [(0, 1, "other")]
    posts = spark.createDataFrame(rows, "hour_ts long, user_id long, tweet string")
    got = rows_of(IN.keyword_surges(posts, ["ferry"]))
    assert sorted(got) == [(29 * HOUR, "ferry", 3, 1.0, 0), (60 * HOUR, "ferry", 1, 0.0, 0)]
    assert IN.keyword_surges(posts.limit(0), ["ferry"]).count() == 0


def test_digest_follows_daylight_saving(spark):
    spring, autumn = 1772946000, 1793505600  # midnight in New York on 8 March and 1 November 2026, in summer time for the latter
    rows = [(spring + h * HOUR, "ferry", 1.0) for h in range(24)] + [(autumn + h * HOUR, "ferry", 0.0) for h in (1, 2, 2)]
    published = spark.createDataFrame(rows, "ts long, tweet string, prediction double")
    digest = IN.daily_digest(published, ["ferry"], "America/New_York").collect()
    assert {(str(r.day), r.posts, r.peak_hour, r.peak_posts) for r in digest} == {
        ("2026-03-08", 23, "08-Mar-2026 12:00AM", 1),
        ("2026-03-09", 1, "09-Mar-2026 12:00AM", 1),
        ("2026-11-01", 3, "01-Nov-2026 01:00AM", 2),
    }
    with pytest.raises(ValueError, match="unknown time zone"):
        IN.daily_digest(published, ["ferry"], "Mars/Olympus")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drivers_match_exact_fractions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    posts = read_table(spark, data_dir, "published_posts").withColumn("sentence", clean_text(F.col("tweet")))
    posts = FE.base_words(posts).select("tweet", "prediction", "base_words").collect()
    want = set()
    for keyword in load_watch_terms(spark, data_dir).keywords:
        found = [(p.prediction != 0, set(p.base_words) - {""}) for p in posts if keyword in p.tweet.lower()]
        sizes = Counter(kind for kind, _ in found)
        if len(sizes) < 2:
            continue
        counts = {kind: Counter(w for k, words in found if k == kind for w in words) for kind in (True, False)}
        shares = {kind: {w: Fraction(n, sizes[kind]) for w, n in counts[kind].items()} for kind in counts}
        lead = {w: shares[True].get(w, 0) - shares[False].get(w, 0) for w in {*shares[True], *shares[False]}}
        for name, sign in (("Positive", 1), ("Negative", -1)):
            ranked = sorted((w for w in lead if sign * lead[w] > 0), key=lambda w: (-sign * lead[w], w.encode()))[:10]
            want |= {(keyword, name, k, w, counts[True][w], counts[False][w]) for k, w in enumerate(ranked, 1)}
    got = Q.sentiment_drivers(spark, data_dir).collect()
    assert want and {tuple(r)[:6] for r in got} == want and len(got) == len(want)


def test_coverage_matches_a_scan(spark, odd):
    known = {w for r in Q.remove_stop_words(spark, odd).collect() for w in r.base_words}
    want = defaultdict(lambda: [0, 0, 0])
    posts = FE.base_words(Q.keyword_posts(spark, odd))
    for r in posts.select(F.date_format("created_at", "yyyy-MM-dd").alias("day"), "base_words").collect():
        words = [w for w in r.base_words if w]
        for k, n in enumerate((1, len(words), sum(w not in known for w in words))):
            want[r.day][k] += n
    got = {str(r.day): [r.posts, r.words, r.unknown_words] for r in Q.training_coverage(spark, odd).collect()}
    assert want and got == want
