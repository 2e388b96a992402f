"""The conversation trie against a plain dictionary of prefixes.  All chat turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from moodcast.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node long, depth string"


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    r = random.Random(4)
    made = []
    for conv_id in range(60):
        shared = r.randint(0, 9)
        for turn in range(r.randint(1, 14)):
            text = f"common turn {turn}" if turn < shared else r.choice(["yes", "no  maybe\tso", "", None])
            made.append((conv_id, turn if turn else None, ("user", "assistant", None)[turn % 3], text, 1, "x"))
    made += [(70, turn, "user", "again " * (turn % 2), 1, "x") for turn in range(75)]
    return [*made, made[5], (3, 1, "user", "a second turn of this number", 1, "x"), (None, 0, "user", "lost", 1, "x")]


def plain_trie(turns: list[tuple], ids: set[int]) -> list[tuple]:
    conversations = {i: [] for i in ids}
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for conv_id, said in conversations.items():
        said = conversations[conv_id] = tuple(t[2:] for t in sorted(said))
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(conv_id)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in below if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(n) == len(node) + 1 for n in below),
                sum(n not in inner for n in below),
                saved,
                sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


@pytest.mark.parametrize("height", [3, 8])
def test_trie_equals_plain_prefixes(spark, turns, height):
    # Turns of one number have no given order; here their hashes decide it, so the expected rows leave them out.
    clear = [t for t in turns if t[:2] != (3, 1)]
    df = spark.createDataFrame(clear, SCHEMA).repartition(7)
    ids = {t[0] for t in clear if t[0] is not None} | {81, 82}
    conversations = spark.createDataFrame([(i,) for i in [*ids, None, 81]], "conv_id long")
    got = conversation_trie(df, conversations, height=height).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_trie(clear, ids)))


def test_odd_tables(spark, turns):
    df = spark.createDataFrame(turns, SCHEMA)
    root = conversation_trie(df).where("depth = 0").first()
    assert (root.n_convs, root.conv_id, root.parent_conv_id) == (61, 0, None)
    assert conversation_trie(df.where("false")).count() == 0
    only_empty = conversation_trie(df.where("false"), df.where("conv_id < 2").select("conv_id")).collect()
    assert [tuple(r)[:7] for r in only_empty] == [(0, 0, None, 2, 0, 1, 0)]
