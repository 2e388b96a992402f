"""Reports over the message log and published hours, against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

from moodcast.operators import audience as AU
from moodcast.operators import keywords as KW
from moodcast.operators import messages as M
from moodcast.operators import repeats as RP
from moodcast.plans import queries as Q
from moodcast.plans import service as SV
from moodcast.session import fresh_dir
from moodcast.sources.tables import RAW_MESSAGES
from tests.helpers import rows_of

NINE = dt.datetime(2026, 3, 9, 9, 0, tzinfo=dt.timezone.utc)


def _message(offset: int, value: bytes | None, minutes: int = 0, partition: int = 0):
    return (offset, partition, "posts_raw", NINE + dt.timedelta(minutes=minutes), value)


def _status(number, user, text, created="Mon Mar 09 09:10:11 +0000 2026") -> bytes:
    """A made-up post."""
    return json.dumps({"id": number, "user": {"id": user}, "text": text, "created_at": created}).encode()


@pytest.fixture(scope="module")
def log(spark):
    """A made-up log with retries, copies, a withdrawn post, and posts without id or author."""
    values = [
        _status(1, 7, "quillon Ferry at 7:30 https://s.example/a1 #BudgetVote! #1 &#39;"),
        _status(2, 8, "Quillon FERRY at 8 https://s.example/b2 #budgetvote #budgetVOTE #FerryLine"),
        _status(3, 7, "quillon alone #Été_2"),
        _status(None, 7, "quillon ferry at 9 https://s.example/c3"),
        _status(5, None, "quillon withdrawn"),
        json.dumps({"delete": {"status": {"id": 5}}}).encode(),
        json.dumps({"delete": {"status": {"id": "3"}}}).encode(),
        b"",
        b"",
        None,
    ]
    rows = [_message(i, v) for i, v in enumerate(values)]
    rows += [_message(0, values[0])] * 2 + [_message(20, values[0], 70), _message(20, values[0], 70), _message(3, values[0], 0, 1)]
    return spark.createDataFrame(rows, RAW_MESSAGES)


def test_duplicate_deliveries(log):
    got = {(r.kafka_partition, r.hour.hour): (r.messages, r.redelivered, r.retried) for r in RP.duplicate_deliveries(log).collect()}
    assert sorted(got.values()) == [(1, 0, 0), (2, 1, 1), (12, 2, 0)]


def test_copies_count_in_the_hour_they_arrive(spark):
    value = _status(1, 7, "quillon")
    log = spark.createDataFrame([_message(0, value), _message(0, value, 70), _message(1, value, 130)], RAW_MESSAGES)
    got = sorted((r.messages, r.redelivered, r.retried) for r in RP.duplicate_deliveries(log).collect())
    assert got == [(1, 0, 0), (1, 0, 1), (1, 1, 0)]


def test_only_whole_numbers_are_ids(spark):
    ids = ["5", "5.0", "5.7", '"5"', "true", "null", "9223372036854775807", "9223372036854775808"]
    values = [b'{"id": %s, "text": "a"}' % i.encode() for i in ids]
    log = spark.createDataFrame([_message(k, v) for k, v in enumerate(values)], RAW_MESSAGES)
    got = [r.status_id for r in M.decoded(log).orderBy("msg_offset").collect()]
    assert got == [5, None, None, None, None, None, 2**63 - 1, None]


def test_text_after_an_object_is_malformed(spark):
    tails = ["", " \n", ",", ',"end"', ',"end"] more', "]", " {}", "x"]
    log = spark.createDataFrame([_message(k, b'{"text": "a"}' + t.encode()) for k, t in enumerate(tails)], RAW_MESSAGES)
    got = [r._is_object for r in M.decoded(log).orderBy("msg_offset").collect()]
    assert got == [True, True] + [False] * 6


def test_duplicate_deliveries_match_a_scan(spark, sf0001):
    raw = Q._raw(spark, sf0001)
    want: dict = collections.defaultdict(lambda: [0, 0, 0])
    records, values = set(), set()
    for r in sorted(raw.collect(), key=lambda r: (r.topic, r.kafka_partition, r.msg_offset)):
        source = (r.topic, r.kafka_partition)
        hour = want[(*source, r.broker_ts.replace(minute=0, second=0, microsecond=0).isoformat())]
        hour[0] += 1
        if (*source, r.msg_offset) in records:
            hour[1] += 1
            continue
        records.add((*source, r.msg_offset))
        if r.value:
            hour[2] += (*source, bytes(r.value)) in values
            values.add((*source, bytes(r.value)))
    got = rows_of(Q.duplicate_deliveries(spark, sf0001))
    assert sorted(got) == sorted((*k, *v) for k, v in want.items())


def test_copied_posts(log):
    assert RP.copied_posts(M.posts(log, "quillon")).count() == 0  # repeats of one post are no copies
    texts = [(1, 7, "quillon Ferry at 7:30 https://s.example/a1"), (2, 8, "Quillon FERRY at 8 https://s.example/b2")]
    same = log.sparkSession.createDataFrame([_message(i, _status(*t)) for i, t in enumerate(texts)], RAW_MESSAGES)
    (row,) = RP.copied_posts(M.posts(same, "quillon")).collect()
    assert (row.sentence, row.posts, row.authors, row.first_at.second) == ("quillon ferry at link", 2, 2, 11)


def test_author_concentration(log):
    rows = AU.author_concentration(M.posts(log, "quillon"), n=1).collect()
    # One post is by author 8 and one has no author; all others, repeats too, are by author 7.
    assert [(r.author_rank, r.user_id) for r in rows] == [(1, 7)]
    total = M.posts(log, "quillon").count()
    assert rows[0].share == rows[0].top_share == rows[0].posts / total == (total - 2) / total


def test_suggest_keywords(log):
    rows = AU.suggest_keywords(M.posts(log, "quillon"), ["quillon", "ferry"]).collect()
    assert [(r.tag_rank, r.hashtag, r.authors) for r in rows] == [(1, "budgetvote", 2), (2, "été_2", 1)]


def test_purge_deleted_posts(spark, log):
    base = fresh_dir(spark, "purge-test")
    SV.purge_deleted(log, "quillon", f"{base}/a", f"{base}/r")
    kept = [r.status_id for r in spark.read.parquet(f"{base}/a").collect()]
    assert set(kept) == {1, 2, 3, None}
    assert spark.read.parquet(f"{base}/r").first()[0] == 1


def test_keyword_trend(spark):
    tally = spark.createDataFrame(
        [(0, "ferry", 1, 1), (3600, "ferry", 3, 1), (7200, "ferry", 0, 0), (14400, "ferry", 1, 0)],
        "ts bigint, keyword string, positive bigint, negative bigint",
    )
    got = [(r.ts, r.positive_share, r.previous_share, r.change) for r in KW.keyword_trend(tally).orderBy("ts").collect()]
    assert got == [(0, 0.5, None, None), (3600, 0.75, 0.5, 0.25), (7200, None, 0.75, None), (14400, 1.0, None, None)]


def test_batch_report_adds_up(spark, sf0001):
    rows = Q.ingest_batch_report(spark, sf0001).collect()
    rejects = {r.reason: r.messages for r in Q.ingest_rejects(spark, sf0001).collect()}
    assert sum(r.messages for r in rows) == sum(rejects.values())
    assert all(sum(r[reason] for r in rows) == rejects.get(reason, 0) for reason in M.REJECT_REASONS)


def test_quarantine_report(spark, sf0001):
    lines = Q._lines(spark, sf0001)
    headers = lines.where("line = 'row_id,mood,origin,body'").count()
    rejected = sum(r.lines for r in Q.quarantine_report(spark, sf0001).collect())
    assert rejected == lines.count() - headers - Q.training_rows_binary(spark, sf0001).count() > 0


def test_bootstrap_publishes_every_keyword_post(spark, sf0001):
    rows = Q.bootstrap_service(spark, sf0001).collect()
    assert sum(r.posts for r in rows) == Q.keyword_posts(spark, sf0001).count()
    assert all(r.file == f"topic_sentiment.txt-{r.ts}" and r.positive <= r.posts for r in rows)
