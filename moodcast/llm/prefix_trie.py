"""A trie of conversations by their common first turns, with totals for each subtree.

It shows which openings many conversations share, and how many words need not be processed again
if each shared opening is processed once.

Subtree totals are rolled up in bands of fixed height.  Inside a band each node is exploded only to its
ancestors there.  The tops of the bands form a smaller trie, whose totals are found in the same way
and then added to the band above each.  So a node is copied at most ``height`` times at each step, and
the number of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.documents import stored
from moodcast.llm.ordering import in_order, positions, running

BAND_HEIGHT = 8
NODE = ("node", "node2")
UPPER = ("upper", "upper2")
SUMS = ("n_leaves", "saved_tokens")


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's way through the trie: a row for each of its nodes, from the root down.

    A node is named by two 64-bit hashes of the turns up to it.  They combine hashes of the single turns,
    each with its position, so that they are running totals.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("hash"),
        F.xxhash64(F.lit(1), role, text).alias("hash2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = positions(in_order(hashed, "conv_id", "turn", "hash", "hash2"), "conv_id").withColumns(
        {"own": F.xxhash64("position", "hash", "hash2"), "own2": F.xxhash64("hash2", "position", "hash")}
    )
    placed = running(placed, "conv_id", dict(zip(NODE, (F.bit_xor("own"), F.bit_xor("own2")))), F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    up = [F.col(node).bitwiseXOR(F.col(own)) for node, own in zip(NODE, ("own", "own2"))]
    below = placed.select("conv_id", F.col("position") + 1, *NODE, *up, "words")
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    root = conversations.select("conv_id", zero, zero, zero, none, none, zero)
    return stored(below.union(root).toDF("conv_id", "depth", *NODE, *UPPER, "words"), "steps")


def subtree_sums(steps: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
    """Sum the columns ``SUMS`` of each node and all nodes below it.

    ``steps`` has the nodes of each conversation by ``depth``.  ``nodes`` has each node once, with its depth and
    the ``conv_id`` of a conversation that goes through it.
    """
    band = F.expr(f"depth div {height}")
    place = F.struct("depth", *NODE)
    chains = steps.groupBy("conv_id", band.alias("band")).agg(F.sort_array(F.collect_list(place)).alias("chain"))

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*[F.col(f"top.{n}").alias(n) for n in NODE]).agg(*[F.sum(s).alias(s) for s in SUMS])

    above = F.explode(F.slice("chain", 1, (F.col("depth") % height + 1).cast("int")))
    within = stored(added(nodes.withColumn("band", band).join(chains, ["conv_id", "band"]).select(above.alias("top"), *SUMS)), "sums")
    if nodes.where(F.col("depth") >= height).isEmpty():
        return within
    tops = (F.col("depth") % height == 0, F.expr(f"depth div {height}"))
    band_tops = stored(nodes.where(tops[0]).withColumn("depth", tops[1]).drop(*SUMS).join(within, [*NODE]), "band_tops")
    complete = subtree_sums(steps.where(tops[0]).withColumn("depth", tops[1]), band_tops, height)
    carried = band_tops.drop(*SUMS).join(complete, [*NODE]).withColumn("band", F.col("depth") - 1).join(chains, ["conv_id", "band"])
    lower = carried.select(F.explode("chain").alias("top"), *SUMS)
    return added(lower.union(within.select(F.struct(F.lit(0).alias("depth"), *NODE).alias("top"), *SUMS)))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from rows sorted by node and id."""
    node, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({NODE[0]: [node[0]], NODE[1]: [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        done = []
        for *at, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
            if at == node:
                digest.update(b",%d" % conv_id)
            else:
                if node is not None:
                    done.append(result())
                node, digest = at, sha256(b"%d" % conv_id)
        yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else ()
    if node is not None:
        yield result()


def _ends(steps: DataFrame) -> DataFrame:
    """For each node at which conversations end, a digest of their ids.

    SHA-256 takes its input in order, so the ids of one node pass through one task, as a stream.
    """
    last = steps.groupBy("conv_id").agg(*[F.max_by(n, "depth").alias(n) for n in NODE])
    dealt = last.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return dealt.mapInArrow(_list_digests, "node long, node2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (the order, nulls first), ``role`` and ``text``.  ``conversations`` has the
    ``conv_id`` of all conversations, for those without turns; by default the ones with turns count.
    A null role or text equals an empty one, turns of one number follow each other in a fixed
    order, and repeated rows are repeated turns.  Rows without ``conv_id`` are left out.  Without
    conversations there are no nodes.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (for the subtree, the words of
    each node's last turn times its members but one) and ``ends_sha256`` (of the ids of the members
    that end here, ascending and joined by commas).
    """
    ids = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    steps = _steps(turns, ids)
    nodes = steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", "words", *UPPER)]
    )
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(*[F.col(u).alias(n) for u, n in zip(UPPER, NODE)]).agg(F.count(F.lit(1)).alias("n_children"))
    valued = nodes.join(children, [*NODE], "left").select(
        *NODE,
        "conv_id",
        "depth",
        *UPPER,
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    valued = stored(valued, "nodes")
    sums = subtree_sums(steps.select("conv_id", "depth", *NODE), valued.select("conv_id", "depth", *NODE, *SUMS), height)
    parents = nodes.select(*[F.col(n).alias(u) for u, n in zip(UPPER, NODE)], F.col("conv_id").alias("parent_conv_id"))
    return (
        valued.drop(*SUMS)
        .join(sums, [*NODE])
        .join(_ends(steps), [*NODE], "left")
        .join(parents, [*UPPER], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS,
            F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        )
    )
