"""A Merkle manifest of a document table: one digest that vouches for every row, and proofs for single rows.

Each source has a tree over its rows, and one more tree stands over the sources.  Inner nodes are
stored as records that map a digest to its children's digests.  A proof is found by descending
from the root to a row by the digits of its rank, and collecting the siblings on the way.

Records are kept in pages of ``PAGE_LEVELS`` levels.  Requests for rows below the same page take their
common way once, so no record is read by more requests than its page has nodes, whatever the number
of rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.documents import stored
from moodcast.llm.ordering import in_order, positions

FANOUT = 3
PAGE_LEVELS = 6
PAGE_NODES = FANOUT**PAGE_LEVELS

RECORDS = "tree string, page long, digest string, children array<string>, levels int"
ROUTES = "start string, before array<string>, after array<string>"
#: In the order in which they enter a row's digest.
DIGEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's five columns, each with its length in bytes; ``-`` stands for null.

    ``replaced`` gives other values for some of the columns.
    """
    values = [replaced.get(c, F.col(c)).cast("string") for c in DIGEST_COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


class Tree(NamedTuple):
    """Trees over ranked nodes: their records, page level by page level from the leaves up, and their roots."""

    records: list[DataFrame]
    roots: DataFrame


class Manifest(NamedTuple):
    """``leaves`` are the rows with ``leaf``, ``tree`` and ``rank``; ``sources`` names each tree and its rank.

    ``root`` is None for an empty table.
    """

    leaves: DataFrame
    sources: DataFrame
    by_source: Tree
    over_sources: Tree
    root: str | None


def _joined(digests: Iterable[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _page(nodes: pd.DataFrame) -> pd.DataFrame:
    """The records above up to ``PAGE_NODES`` neighbouring nodes; the last is the page's top and has ``levels``.

    A tree that is complete has no more levels, and its root becomes a record without children.
    """
    nodes = nodes.sort_values("rank")
    first, row = nodes.iloc[0], nodes["digest"].tolist()
    levels = min(PAGE_LEVELS, int(first["levels"]))
    records = {} if levels else {row[0]: []}
    for _ in range(levels):
        runs = [row[k : k + FANOUT] for k in range(0, len(row), FANOUT)]
        row = [_joined(run) for run in runs]
        records |= zip(row, runs)
    made = pd.DataFrame({"digest": list(records), "children": list(records.values())})
    made["tree"], made["page"] = first["tree"], first["rank"] // PAGE_NODES
    made["levels"] = pd.array([None] * (len(made) - 1) + [levels], dtype="Int32")
    return made[["tree", "page", "digest", "children", "levels"]]


def _grow(nodes: DataFrame) -> Tree:
    """Build trees over ``tree``, ``rank`` and ``digest``."""
    powers = F.array(*[F.lit(FANOUT**k) for k in range(40)])
    levels = F.size(F.filter(powers, lambda power: power < F.col("count")))
    # One key for tree and page: rows joined by tree would otherwise stay together, a large tree in one task.
    page = F.concat_ws(" ", F.expr(f"rank div {PAGE_NODES}"), "tree")
    sizes, tables = nodes.groupBy("tree").count().select("tree", levels.alias("levels")), []
    while True:
        left = sizes.select("tree", F.greatest(F.col("levels") - PAGE_LEVELS * len(tables), F.lit(0)).alias("levels"))
        pages = nodes.join(left, "tree").groupBy(page)
        tables.append(stored(pages.applyInPandas(_page, RECORDS), "records"))
        tops = tables[-1].where("levels is not null")
        if tops.where("page > 0").isEmpty():
            return Tree(tables, tops.select("tree", "digest"))
        nodes = tops.select("tree", F.col("page").alias("rank"), "digest")


def build_manifest(documents: DataFrame) -> Manifest:
    """Build the trees over all rows of a document table.

    Rows of a source ascend by ``doc_id`` and sources by their bytes, nulls first.  Rows that share a
    ``doc_id`` ascend by their digest; equal rows are leaves of their own.  Other columns of the
    table do not enter the digests and stay with the leaves, unless they are called ``leaf``, ``tree``
    or ``rank``; ``text`` does not stay.  An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    kept = [c for c in documents.columns if c not in ("text", "leaf", "tree", "rank")]
    rows = stored(documents.select(F.struct(*kept).alias("given"), "doc_id", tree.alias("tree"), row_digest().alias("leaf")), "leaves")
    leaves = stored(positions(in_order(rows, "tree", "doc_id", "leaf"), "tree", "rank").select("given.*", "leaf", "tree", "rank"), "leaves")
    by_source = _grow(leaves.select("tree", "rank", F.col("leaf").alias("digest")))
    subroots = in_order(by_source.roots.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest"), "tree", "source_tree")
    sources = positions(subroots, "tree", "rank").select("tree", "rank", "source_tree", "digest")
    over_sources = _grow(sources.select("tree", "rank", "digest"))
    root = over_sources.roots.first()
    return Manifest(leaves, sources.select("tree", "rank", "source_tree"), by_source, over_sources, root and root.digest)


def _descend(key: tuple, requests: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
    """Go from a page's top to each requested rank, and add the siblings on the way to the page's own route."""
    children = dict(zip(page["digest"], page["children"]))
    route = page[page["before"].notna()]
    top = page[page["levels"].notna()]
    if requests.empty or route.empty or top.empty:
        return requests.assign(start=None, before=None, after=None)[:0]
    route, top = route.iloc[0], top.iloc[0]
    befores, afters = [], []
    for rank in requests["rank"]:
        node, before, after = top["digest"], list(route["before"]), list(route["after"])
        for level in reversed(range(int(top["levels"]))):
            run, digit = children[node], rank // FANOUT**level % FANOUT
            before.append("".join(run[:digit]))
            after.append("".join(run[digit + 1 :]))
            node = run[digit]
        befores.append(before)
        afters.append(after)
    return requests.assign(start=route["start"] or top["digest"], before=befores, after=afters)


def _routes(tree: Tree, requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Lead requests for ``tree`` and ``rank`` from the roots to their nodes, one table of records after the other."""
    for k in reversed(range(len(tree.records))):
        wanted = requests
        if k:
            wanted = requests.select("tree", F.expr(f"rank div {PAGE_NODES**k}").alias("rank")).distinct()
        pages = tree.records[k].unionByName(routes.withColumnRenamed("rank", "page"), allowMissingColumns=True)
        asked = wanted.groupBy("tree", F.expr(f"rank div {PAGE_NODES}").alias("page"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema)
        routes = asked.cogroup(pages.groupBy("tree", "page")).applyInPandas(_descend, f"{schema}, {ROUTES}")
    return routes


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Proofs for rows given by ``tree`` and ``rank``, as ``manifest.leaves`` has them.

    Adds ``subroot``, the root of the row's source, and ``before`` and ``after``: for each level, from the
    row up to the root, the joined digests of the siblings on either side.  Both are empty where a
    node is an only child.  Columns of these names, or called ``start``, are replaced.  Requests
    must name existing rows; repeated ones are answered each.
    """
    first = requests.sparkSession.createDataFrame([("", 0, None, [], [])], f"tree string, rank long, {ROUTES}")
    to_sources = _routes(manifest.over_sources, manifest.sources, first)
    routes = to_sources.select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("rank"), F.lit(None).cast("string").alias("start"), "before", "after")
    found = _routes(manifest.by_source, requests.drop("start", "subroot", "before", "after"), routes)
    upwards = {c: F.reverse(c) for c in ("before", "after")}
    return found.withColumns(upwards).withColumnRenamed("start", "subroot")


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(before: Column, after: Column) -> Column:
    """One digest over all siblings of a proof, from the row up to the root and from left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), ""), 256)


def verify_received(documents: DataFrame, received: str) -> DataFrame:
    """Check the digests of received copies, in column ``received``, against the manifest of ``documents``.

    Returns for each row ``doc_id``, its digest ``leaf``, the ``subroot`` of its source, the ``root``, the
    proof's digest ``proof_sha256``, the ``folded_root`` that follows from the received digest and the
    proof, and whether it is the root (``verified``).  A null digest is never verified.
    """
    manifest = build_manifest(documents)
    proofs = prove(manifest, manifest.leaves.select("tree", "rank", "doc_id", "leaf", F.col(received).alias("received")))
    root = F.lit(manifest.root).cast("string")
    checked = proofs.withColumn("folded_root", folded(F.col("received"), F.col("before"), F.col("after")))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        siblings_digest(F.col("before"), F.col("after")).alias("proof_sha256"),
        "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )
