"""Raw-message queries against a plain-Python model of the same rules, on the odd-row tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from moodcast.plans import queries as Q
from tests.helpers import norm, rows_of, same_multiset
from tests.test_text import scanned_clean

UTC = dt.timezone.utc


def parse_time(c):
    if not isinstance(c, str) or not re.match(r"^[A-Za-z]{3} ", c):
        return None
    try:
        return dt.datetime.strptime(c[4:], "%b %d %H:%M:%S %z %Y").astimezone(UTC)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def model(odd):
    """Every raw message decoded with Python's json module."""
    topic = "quillon"
    keywords = [r["term"] for r in pq.read_table(f"{odd}/watch_terms.parquet").to_pylist() if r["kind"] == "keyword"]
    out = []
    for r in pq.read_table(f"{odd}/raw_messages.parquet").to_pylist():
        s = (r["value"] or b"").decode("utf-8", "replace")
        try:
            o = json.loads(s)
        except ValueError:
            o = None
        obj = isinstance(o, dict)
        text = o.get("text") if obj and isinstance(o.get("text"), str) else None
        created_raw = o.get("created_at") if obj and isinstance(o.get("created_at"), str) else None
        created = parse_time(created_raw)
        if not obj:
            reason = "not_json_object"
        elif "delete" in o:
            reason = "delete_notice"
        elif text is None:
            reason = "no_text"
        elif topic not in text.lower():
            reason = "off_topic"
        elif created is None:
            reason = "bad_created_at"
        else:
            reason = "ok"
        user = o.get("user") if obj else None
        out.append(
            dict(
                row=r, obj=obj, o=o, text=text, created_raw=created_raw, created=created, reason=reason,
                status=obj and "text" in o and "delete" not in o,
                uid=user.get("id") if isinstance(user, dict) and isinstance(user.get("id"), int) else None,
            )
        )
    return {"messages": out, "keywords": keywords}


def _posts(model):
    return [m for m in model["messages"] if m["reason"] == "ok"]


def _minute(t):
    return t.replace(second=0, microsecond=0)


def _hour(t):
    return int(t.replace(minute=0, second=0, microsecond=0).timestamp())


def test_filter_statuses(spark, odd, model):
    want = [(m["row"]["kafka_partition"], m["row"]["msg_offset"], m["row"]["value"]) for m in model["messages"] if m["status"]]
    ok, a, b = same_multiset(rows_of(Q.filter_statuses(spark, odd)), [tuple(norm(x) for x in w) for w in want])
    assert ok, (a, b)


def test_filter_topic(spark, odd, model):
    want = [
        (m["row"]["kafka_partition"], m["row"]["msg_offset"], m["o"].get("id"), m["text"])
        for m in model["messages"]
        if m["obj"] and m["text"] is not None and "delete" not in m["o"] and "quillon" in m["text"].lower()
    ]
    ok, a, b = same_multiset(rows_of(Q.filter_topic(spark, odd)), want)
    assert ok, (a, b)


def test_ingest_rejects(spark, odd, model):
    want = collections.Counter(m["reason"] for m in model["messages"])
    got = dict(rows_of(Q.ingest_rejects(spark, odd)))
    assert got == dict(want)
    assert sum(got.values()) == len(model["messages"])


def test_keyword_posts(spark, odd, model):
    want = [
        (m["text"], scanned_clean(m["text"]), norm(_minute(m["created"])))
        for m in _posts(model)
        if any(k in scanned_clean(m["text"]).lower() for k in model["keywords"])
    ]
    ok, a, b = same_multiset(rows_of(Q.keyword_posts(spark, odd)), want)
    assert ok, (a, b)


def test_hourly_topic_volume(spark, odd, model):
    posts, authors = collections.Counter(), collections.defaultdict(set)
    for m in _posts(model):
        h = _hour(m["created"])
        posts[h] += 1
        if m["uid"] is not None:
            authors[h].add(m["uid"])
    want = [(h, n, len(authors[h])) for h, n in posts.items()]
    ok, a, b = same_multiset(rows_of(Q.hourly_topic_volume(spark, odd)), want)
    assert ok, (a, b)


def test_late_arrivals(spark, odd, model):
    posts, late = collections.Counter(), collections.Counter()
    for m in _posts(model):
        if not any(k in scanned_clean(m["text"]).lower() for k in model["keywords"]):
            continue
        h = _hour(m["created"])
        posts[h] += 1
        broker = m["row"]["broker_ts"]
        broker = broker if broker.tzinfo else broker.replace(tzinfo=UTC)
        late[h] += broker.timestamp() > h + 3 * 3600
    want = [(h, n, late[h]) for h, n in posts.items()]
    ok, a, b = same_multiset(rows_of(Q.late_arrivals(spark, odd)), want)
    assert ok, (a, b)


def test_arrivals_and_accumulation(spark, odd, model):
    total = len(_posts(model))
    minutes = rows_of(Q.arrivals_per_minute(spark, odd))
    assert sum(r[1] for r in minutes) == total
    acc = rows_of(Q.accumulate_batches(spark, odd))
    acc.sort()
    assert [r[2] for r in acc] == sorted(r[2] for r in acc)
    assert acc[-1][2] == total
    assert sum(r[1] for r in acc) == total


def _kind(m):
    o = m["o"]
    if not m["obj"]:
        return "malformed"
    for key, kind in (("delete", "delete"), ("limit", "limit"), ("text", "status")):
        if key in o:
            return kind
    return "other"


def test_decode_messages(spark, odd, model):
    want = []
    for m in model["messages"]:
        k = _kind(m)
        st = k == "status"
        sid = m["o"].get("id") if st else None
        want.append(
            (
                m["row"]["kafka_partition"], m["row"]["msg_offset"], k,
                sid if isinstance(sid, int) else None, m["uid"] if st else None,
                m["text"] if st else None, m["created_raw"] if st else None,
            )
        )
    ok, a, b = same_multiset(rows_of(Q.decode_messages(spark, odd)), want)
    assert ok, (a, b)
    assert len(want) == Q.decode_messages(spark, odd).count()
