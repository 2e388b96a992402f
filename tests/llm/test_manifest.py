"""Manifest and proofs against a plain tree over lists.  All documents are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from moodcast.llm.manifest import build_manifest, folded, prove, row_digest, verify_received

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, before string"


def joined(digests) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def digest(doc_id, text, lang, source, n_chars, *_) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return joined("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each node, the siblings before and after it on every level."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for m in members[at]:
                    proofs[m].append(("".join(nodes[run.start : at]), "".join(nodes[at + 1 : run.stop])))
        members = [[m for at in run for m in members[at]] for run in runs]
        nodes = [joined(nodes[at] for at in run) for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    made = [(k, f"ligne é {k}\n", "fr", "large", k, "x", "y") for k in range(1500)]
    made += [(k, "alone", None, f"s{k}", 5, None, None) for k in range(2000, 2004)]
    made += [(3000, None, None, None, None, None, None), (None, "", "", None, 0, None, None), (3001, "a b" * 40000, "en", "", 1, "", "")]
    return [*made, made[7], (8, "another text", "fr", "large", 1, "x", "y")]


def test_proofs_equal_a_plain_tree(spark, rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    leaves = [[d for _, d in sorted(((r[0] is not None, r[0] or 0), digest(*r)) for r in by_source[s])] for s in order]
    trees = [tree(nodes) for nodes in leaves]
    root, tops = tree([subroot for subroot, _ in trees])
    expected = sorted(
        (leaf, subroot, proof + top)
        for nodes, (subroot, proofs), top in zip(leaves, trees, tops)
        for leaf, proof in zip(nodes, proofs)
    )
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert manifest.root == root
    proofs = prove(manifest, manifest.leaves)
    assert sorted((r.leaf, r.subroot, list(zip(r.before, r.after))) for r in proofs.collect()) == expected
    some = prove(manifest, manifest.leaves.where("rank = 3")).select(folded(F.col("leaf"), F.col("before"), F.col("after")))
    assert [r[0] for r in some.collect()] == [root]


def test_changed_rows_are_found(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    received = row_digest(text=F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit(" "))).otherwise(F.col("text")))
    checked = verify_received(documents.withColumn("received", received), "received").collect()
    assert len(checked) == len(rows)
    for r in checked:
        changed = r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id != 3000
        assert r.verified is not changed and (r.folded_root == r.root) is not changed
    nothing = verify_received(documents.where("false").withColumn("received", F.lit("")), "received")
    assert nothing.count() == 0
