"""The network of mentions, against a plain scan and a direct solution of the equations."""

from __future__ import annotations

import json
import re

import numpy as np
import pytest

from moodcast.operators import mentions as MN
from moodcast.plans import queries as Q
from moodcast.sources.tables import load_watch_terms, read_table


def solved(links: set[tuple[str, str]]) -> dict[str, float]:
    names = sorted({name for link in links for name in link})
    n, at = len(names), {name: k for k, name in enumerate(names)}
    passed = np.zeros((n, n))
    for source, target in links:
        passed[at[target], at[source]] = 1
    size = passed.sum(axis=0)
    passed = np.where(size > 0, passed / np.maximum(size, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def check(rows, links):
    want = solved(links)
    assert {r.account: r.mentioned_by for r in rows} == {a: sum(t == a for _, t in links) for a in want}
    assert all(r.standing == pytest.approx(want[r.account], rel=1e-3) for r in rows)
    assert sum(r.standing for r in rows) == pytest.approx(1)


def test_standing_of_given_posts(spark, odd):
    topic, links = load_watch_terms(spark, odd).topic, set()
    posts = {(p.kafka_partition, p.msg_offset, p.tweet) for p in Q._posts(spark, odd).collect()}
    for r in read_table(spark, odd, "raw_messages").collect():
        try:
            value = json.loads(r.value)
            name = value["user"]["screen_name"]
        except (TypeError, KeyError, ValueError):
            continue
        if isinstance(name, str) and name and (r.kafka_partition, r.msg_offset, value.get("text")) in posts:
            text = re.sub(r"\S*https?://\S*", "LINK", value["text"])
            found = re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text)
            links |= {(name.lower(), other.lower()) for other in found if other.lower() != name.lower()}
    got = {tuple(r) for r in MN.mention_links(read_table(spark, odd, "raw_messages"), topic).collect()}
    assert links and got == links
    check(Q.rank_accounts(spark, odd).collect(), links)


def test_standing_in_closed_circles(spark):
    # Made-up accounts: a circle that standing enters but never leaves, and one that links to nobody.
    links = {("a", "b"), ("b", "a"), ("c", "a"), ("d", "c"), ("d", "e"), ("f", "e")}
    given = spark.createDataFrame(sorted(links), "source string, target string")
    check(MN.account_standing(given).collect(), links)
    assert MN.account_standing(given.limit(0)).count() == 0
