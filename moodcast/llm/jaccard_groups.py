"""Exact Jaccard self-join of documents over word shingles, with a token-group matrix.

Two documents link when their shingle sets have a Jaccard similarity of ``percent`` / 100 or
more.  The join returns connected components and finds every link:

1. Documents with equal sets share a node, so copies never meet again.
2. Nodes are partitioned so that linked nodes always meet.  A set's shingles are dealt over
   ranges of their hash values.  At the required similarity two sets differ in a bounded number
   of shingles, hence in at most as many ranges, and they have more ranges than that.  So
   linked sets agree on a whole range, whose hash is their common signature.  Shingles that very
   many documents have are left out of the ranges, which takes nothing from the argument and keeps
   unrelated sets apart.
3. Sets with a common signature are kept together only if their tallies allow a link.  A tally
   counts a set's shingles in a few buckets, and two tallies differ by no more than their sets do.
4. Within a partition, similar sets form small groups.  The union of each group's shingles is a
   row of the token-group matrix.  A set's overlap with that union bounds its overlap with
   every member, and only groups whose bound suffices are opened and compared.

A partition is a connected part of the graph of these pairs.  Where chance agreements have
chained very many sets, the sets of each single signature are compared instead.  Cells
beyond a block size are cut into blocks, and every pair of blocks is compared by itself.  Texts are shuffled for that and not their shingles, which take far more room.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm.components import connected_components
from moodcast.llm.documents import read_documents, stored
from moodcast.llm.word_hashes import BLANK_SEPARATED, mixed, text_slices, windows, words_of

# Sets of similar size share the cuts of the hash range; bands of size grow by this ratio.
BAND_RATIO = 1.3
# Most sets, and most shingles, that one block of a large partition should hold.
BLOCK_SETS, BLOCK_SHINGLES = 4096, 3_000_000
# Blocks up to which a part is compared block by block.
PART_BLOCKS = 16
# Most sets with a common signature whose tallies are compared; more are kept together as they are.
TALLIED_SETS = 512
# Sets in one row of the token-group matrix.
GROUP_SETS = 32
# A shingle is common if about this share of the sets has it.  There can't be more common
# shingles than the average set has, divided by this share, so they fit on every executor.
COMMON_SHARE = 0.0005
# Bits of the filter that keeps most texts that no comparison needs out of the shuffle (2 MB).
FILTER_BITS = 1 << 24


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words, but not none, has its whole word sequence as its only
    shingle.  A null text or one without words has none.
    """
    for _, _, data, offsets in text_slices(texts):
        words = words_of(data, offsets, BLANK_SEPARATED)
        for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
            yield np.unique(windows(words.hashes[a:b], max(1, min(size, int(b - a)))))


class Cuts(NamedTuple):
    """How the sets of one band of sizes are cut into ranges of hash values."""

    band: int
    bounds: np.ndarray
    least: int


def _first_size(band: int) -> int:
    return math.ceil(BAND_RATIO**band)


def _most_differing(a: int, b: int, percent: int) -> int:
    """The most shingles in which linked sets of these sizes can differ."""
    return (100 - percent) * (a + b) // (100 + percent)


@lru_cache(maxsize=None)
def _cuts(band: int, percent: int) -> Cuts:
    """Enough ranges that nearly all sets of the band have more full ones than they may differ in.

    A range is full if it holds ``least`` shingles or more.  The larger that number, the rarer
    are chance agreements.
    """
    low, high = max(1, math.floor(_first_size(band) * percent / 100)), max(_first_size(band), _first_size(band + 1) - 1)
    ends = [(n, _most_differing(n, min(high, n * 100 // percent), percent)) for n in (low, high)]

    def full(n: int, ranges: int, least: int) -> float:
        mean = n / ranges
        return ranges * (1 - math.exp(-mean) * sum(mean**k / math.factorial(k) for k in range(least)))

    for least in (3, 2, 1):
        for ranges in range(1, 2 * high + 2):
            if all(full(n, ranges, least) >= 1.03 * differing + 1 for n, differing in ends):
                width = (1 << 64) / ranges
                return Cuts(band, np.array([min(int(k * width), (1 << 64) - 1) for k in range(1, ranges)], np.uint64), least)
            if ranges * least > high:
                break
    return Cuts(band, np.zeros(0, np.uint64), 1)


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of which linked sets have at least one in common, given the sorted common shingles.

    Of two linked sets, at least one full range of either is untouched by their differences if
    that set has more full ranges than shingles it may differ in.  The few sets that don't are
    also given their first shingles in an order that has common ones last; two linked sets
    share one of these.
    """
    n = len(shingles)
    if not n:
        return shingles
    usual = np.zeros(n, bool)
    if len(common):
        usual = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
    rare = shingles[~usual]
    band = max(0, int(math.log(n) / math.log(BAND_RATIO)) - 1)
    while _first_size(band + 1) <= n:
        band += 1
    sums = np.zeros(len(rare) + 1, np.uint64)
    np.cumsum(mixed(rare), out=sums[1:])
    out = []
    for own in (band, band + 1):
        if own > band and 100 * n < percent * _first_size(own):
            break
        cuts = _cuts(own, percent)
        at = np.concatenate([[0], np.searchsorted(rare, cuts.bounds), [len(rare)]])
        full = np.flatnonzero(np.diff(at) >= cuts.least)
        tag = np.uint64(own << 32)
        out.append(mixed(sums[at[full + 1]] - sums[at[full]] + mixed(full.astype(np.uint64) + tag + np.uint64(1))))
        if len(full) <= _most_differing(n, n * 100 // percent, percent):
            first = n - -(-percent * n // 100) + 1
            ordered = np.concatenate([rare, shingles[usual]])[:first]
            out.append(mixed(ordered ^ mixed(np.array([tag], np.uint64))))
    return np.concatenate(out)


def _node(shingles: np.ndarray) -> int:
    """One number for a set; equal sets get the same."""
    return int(mixed(mixed(shingles).sum(dtype=np.uint64) + np.array([len(shingles)], np.uint64)).view(np.int64)[0])


def tally(shingles: np.ndarray) -> bytes | None:
    """How many shingles fall into each of a power of two of buckets, one byte each; null if a count is too large."""
    buckets = 1 << max(0, math.ceil(math.log2(max(1, len(shingles)) / 8)))
    counts = np.bincount((mixed(shingles) & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def alike(pairs: tuple[np.ndarray, np.ndarray], tallies: list[bytes | None], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each pair of numbered sets, whether their tallies allow a link.

    The larger tally is folded to the buckets of the smaller one.  A missing tally allows every link.
    """
    levels = np.array([len(t or b"") for t in tallies])
    place, matrices = np.zeros(len(tallies), np.int64), {}
    for level in np.unique(levels[levels > 0]):
        rows = np.flatnonzero(levels == level)
        place[rows] = np.arange(len(rows))
        matrices[level] = np.frombuffer(b"".join(tallies[k] for k in rows), np.uint8).reshape(-1, level)

    def folded(rows: np.ndarray, buckets: int) -> np.ndarray:
        out = np.empty((len(rows), buckets), np.int32)
        for level in np.unique(levels[rows]):
            own = levels[rows] == level
            out[own] = matrices[level][place[rows[own]]].reshape(-1, level // buckets, buckets).sum(axis=1, dtype=np.int32)
        return out

    a, b = pairs
    possible = np.ones(len(a), bool)
    shared = np.minimum(levels[a], levels[b])
    for buckets in np.unique(shared[shared > 0]):
        at = np.flatnonzero(shared == buckets)
        for part in np.array_split(at, 1 + len(at) * int(buckets) // 4_000_000):
            apart = np.abs(folded(a[part], buckets) - folded(b[part], buckets)).sum(axis=1)
            possible[part] = (100 + percent) * apart <= (100 - percent) * (sizes[a[part]] + sizes[b[part]])
    return possible


def _possible_links(percent: int):
    """Link the sets of each signature whose tallies allow it; rows come sorted by signature."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        signature, node, sizes = (rows[c].to_numpy() for c in ("signature", "node", "n"))
        tallies = rows["tally"].to_pylist()
        left, right, step = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
        while len(a := np.flatnonzero(signature[step:] == signature[:-step])):
            near = alike((a, a + step), tallies, sizes, percent)
            left.append(a[near])
            right.append(a[near] + step)
            step += 1
        low = node[_roots(len(node), np.concatenate(left), np.concatenate(right))]
        return pa.RecordBatch.from_arrays([np.maximum(node, low)[node != low], np.minimum(node, low)[node != low]], names=["high", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            if not len(rows):
                continue
            signature = rows["signature"].to_numpy()
            whole = int(np.searchsorted(signature, signature[-1]))
            if whole:
                yield links(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None:
            yield links(rest)

    return run


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_node(s), len(s), tally(s)) if len(s) else (None, 0, None) for s in shingle_sets(batch["text"], size)]
            nodes, counts, tallies = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()), pa.array(tallies, pa.binary())],
                names=["doc_id", "text_hash", "node", "n_shingles", "tally"],
            )

    return run


def _frequent(size: int):
    """The shingles that many sets of a batch have, and in how many; 0 counts all sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list({_node(s): s for s in shingle_sets(batch["text"], size) if len(s)}.values())
            values, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            many = counts >= max(3, COMMON_SHARE * len(sets))
            columns = [np.append(values[many].view(np.int64), 0), np.append(counts[many], len(sets))]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "sets"])

    return run


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """The shingles that about ``COMMON_SHARE`` of the distinct sets or more have, sorted."""
    counts = texts.select("text").mapInArrow(_frequent(size), "shingle long, sets long").groupBy("shingle").agg(F.sum("sets").alias("sets"))
    counts = stored(counts, "frequent-shingles")
    total = counts.where("shingle = 0").agg(F.max("sets")).first()[0] or 0
    found = counts.where((F.col("shingle") != 0) & (F.col("sets") >= max(3, COMMON_SHARE * total))).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def _signed(size: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, nodes, rows = [], [], 0
            for s in shingle_sets(batch["text"], size):
                if not len(s) or (node := _node(s)) in seen:
                    continue
                seen.add(node)
                keys.append(signatures(s, percent, common))
                nodes.append(np.full(len(keys[-1]), node))
                rows += len(keys[-1])
                if rows > 500_000:
                    yield _pairs(keys, nodes)
                    keys, nodes, rows = [], [], 0
            if keys:
                yield _pairs(keys, nodes)

    def _pairs(keys: list, nodes: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([np.concatenate(keys).view(np.int64), np.concatenate(nodes)], names=["signature", "node"])

    return run


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the distinct rows whose signature several nodes have; rows come sorted by signature and node."""
    last, told = np.zeros((2, 0), np.int64), False
    for batch in batches:
        new = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("signature", "node")])
        rows = np.concatenate([last, new], axis=1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
        same = rows[0, 1:] == rows[0, :-1]
        keep = np.append(False, same) | np.append(same, False)
        last_told = bool(keep[-1]) or (told and rows.shape[1] == 1)
        keep[0] &= not told
        last, told = rows[:, -1:], last_told
        yield pa.RecordBatch.from_arrays([rows[0, keep], rows[1, keep]], names=["signature", "node"])


def _groups(met: DataFrame) -> DataFrame:
    """One ``signature`` for each group of nodes that have one in common, with its size and lowest node."""
    return (
        met.groupBy("signature")
        .agg(F.count("*").alias("nodes"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"), F.min("node").alias("low"))
        .groupBy("nodes", "members")
        .agg(F.min(F.struct("signature", "low")).alias("first"))
        .select("first.*", "nodes")
    )


def _cells(met: DataFrame, firsts: DataFrame, tallies: DataFrame, percent: int) -> DataFrame:
    """For each node, the cells in which it is compared, and into how many blocks each is cut.

    A cell is a connected part of the graph of possible links.  A part of more than
    ``PART_BLOCKS`` blocks is replaced by the nodes of each signature in it, where equal groups are taken once.
    """
    grouped = stored(met.join(_groups(met), "signature"), "groups")
    links = (
        grouped.where(F.col("nodes") <= TALLIED_SETS)
        .join(tallies, "node")
        .select("signature", "node", "n", "tally")
        .repartition("signature")
        .sortWithinPartitions("signature")
        .mapInArrow(_possible_links(percent), "high long, low long")
        .union(grouped.where(F.col("nodes") > TALLIED_SETS).select(F.col("node").alias("high"), "low"))
    )
    parts = stored(connected_components(links).withColumnRenamed("root", "cell"), "parts")
    large = parts.groupBy("cell").count().where(F.col("count") > PART_BLOCKS * BLOCK_SETS).select(F.col("cell").alias("large"))
    spread = grouped.select("signature", "node").join(parts.join(large, F.col("cell") == F.col("large")).select("node"), "node")
    cells = parts.join(large, F.col("cell") == F.col("large"), "left_anti").select("node", "cell").union(
        spread.join(_groups(spread), "signature").select("node", F.col("signature").alias("cell"))
    )
    members = stored(cells.join(firsts, "node"), "cells")
    blocks = members.groupBy("cell").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks")
    )
    return (
        members.join(blocks, "cell")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.collect_list(F.struct("cell", "blocks")).alias("cells"))
    )


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` numbered items that each can reach over the links a-b."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set of its component among ``sets``."""
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, [s[0] for s in sets]))
    sizes = sizes[order]
    codes = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    width = int(codes.max()) + 1
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = np.zeros(width, np.int64)
    left, right = [], []
    for first in range(0, len(sets), GROUP_SETS):
        end = min(first + GROUP_SETS, len(sets))
        union = np.zeros(width, bool)
        union[codes[starts[first] : starts[end]]] = True
        bound = np.add.reduceat(union[codes[starts[first] :]].astype(np.int32), starts[first:-1] - starts[first])
        opened = first + np.flatnonzero(100 * bound >= percent * sizes[first:])
        if len(opened) == 1:
            continue
        named = np.flatnonzero(union)
        column[named] = np.arange(len(named))
        rows = np.full(len(sets), -1)
        rows[opened] = np.arange(len(opened))
        common = np.zeros((end - first, len(opened)), np.float32)
        use = (rows[owner] >= 0) & union[codes]
        row, col = rows[owner[use]], column[codes[use]]
        inside = owner[use] < end
        for a in range(0, len(named), 4096):
            part = (col >= a) & (col < a + 4096)
            queries = np.zeros((len(opened), min(4096, len(named) - a)), np.float32)
            queries[row[part], col[part] - a] = 1
            members = np.zeros((end - first, queries.shape[1]), np.float32)
            mine = part & inside
            members[owner[use][mine] - first, col[mine] - a] = 1
            common += members @ queries.T
        i, j = np.nonzero((100 + percent) * common.astype(np.int64) >= percent * (sizes[first:end, None] + sizes[opened][None, :]))
        left.append(first + i)
        right.append(opened[j])
    if not left:
        return np.arange(len(sets))
    root = _roots(len(sets), np.concatenate(left), np.concatenate(right))
    out = np.empty(len(sets), np.int64)
    least = np.full(len(sets), len(sets))
    np.minimum.at(least, root, order)
    out[order] = least[root]
    return out


def _compared(size: int, percent: int):
    """Compare the sets of each cell, or of each pair of its blocks; rows come sorted by these."""

    def links(nodes: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(nodes, np.int64)
        low = ids[linked_sets(sets, percent)] if len(sets) > 1 else ids
        return np.maximum(ids, low)[ids != low], np.minimum(ids, low)[ids != low]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, nodes, sets, found = None, [], [], []
        for batch in batches:
            cells = list(zip(*(batch[c].to_pylist() for c in ("cell", "block_a", "block_b")), strict=True))
            for key, node, shingles in zip(cells, batch["node"].to_pylist(), shingle_sets(batch["text"], size), strict=True):
                if not len(shingles) or _node(shingles) != node:
                    continue
                if key != cell:
                    if len(nodes) > 1:
                        found.append(links(nodes, sets))
                    cell, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(shingles)
            if found:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found, strict=True)], names=["high", "low"])
                found = []
        if len(nodes) > 1:
            yield pa.RecordBatch.from_arrays(list(links(nodes, sets)), names=["high", "low"])

    return run


def _needed(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop most rows of ``texts`` whose ``doc_id`` is no ``first_id`` of ``wanted``; the others all stay.

    The ids are told apart by a bit for each hash.  Their number does not change the filter's size; with very many
    ids it only lets more rows pass.
    """

    def place(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))

    position = place("first_id") + 1  # Spark numbers the bits from 1
    maps = wanted.groupBy(F.bitmap_bucket_number(position).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    width = 4096
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.collect():
        bits[(row["at"] - 1) * width : row["at"] * width] = np.frombuffer(row["bits"], np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy()
            yield batch.filter(pa.array((bits[at >> 3] >> (at & 7)) & 1 == 1)).select(["doc_id", "text"])

    return texts.select("doc_id", "text", place("doc_id").alias("place")).mapInArrow(run, "doc_id long, text string")


def jaccard_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are similar.

    Words are separated by ASCII white space, and A-Z equal a-z.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach, one row for
    each row of ``documents``.  ``text_hash`` and ``root`` tell rows and components apart where different
    texts share a ``doc_id``; ``root`` is null without shingles.

    A null text, or one without words, has no shingles and is linked with nothing; its component
    is its own ``doc_id``.  Repeated rows are copies of each other.  A null ``doc_id`` stays null and
    never names a component that has another id.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    profiles = stored(
        hashed.mapInArrow(_profiles(shingle_words), "doc_id long, text_hash long, node long, n_shingles long, tally binary"), "shingle-sets"
    )

    signed = texts.select("text").mapInArrow(
        _signed(shingle_words, percent, common_shingles(texts, shingle_words)), "signature long, node long"
    )
    met = signed.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(_met, "signature long, node long")
    firsts = profiles.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    tallies = profiles.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("tally").alias("tally"))
    wanted = stored(_cells(stored(met, "common-signatures"), firsts, tallies, percent), "wanted")

    needed = _needed(texts, wanted)
    cells = (
        needed.join(wanted, needed["doc_id"].eqNullSafe(wanted["first_id"]))
        .select("text", "node", F.inline("cells"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cell", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"), "node", "text")
        .repartition("cell", "block_a", "block_b")
        .sortWithinPartitions("cell", "block_a", "block_b", "node")
    )
    roots = connected_components(cells.mapInArrow(_compared(shingle_words, percent), "high long, low long"))

    placed = profiles.drop("tally").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "text_hash",
        "root",
    )


def one_of_each(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row of each component, one with the smallest ``doc_id``, with all columns of ``documents``.

    ``components`` is the result of ``jaccard_components``.  Of repeated rows one stays.  Different texts
    that share a ``doc_id`` are judged by themselves.  Rows with a null ``doc_id`` stay.
    """
    kept = (
        components.where("component_id = doc_id")
        .groupBy(F.col("doc_id").alias("kept_id"), F.coalesce("root", "text_hash").alias("component"))
        .agg(F.min("text_hash").alias("kept_hash"), F.count("*").alias("times"))
    )
    same = (documents["doc_id"] == kept["kept_id"]) & (F.xxhash64(documents["text"]) == kept["kept_hash"])
    once = documents.join(kept.where("times = 1"), same, "left_semi")
    repeated = documents.join(kept.where("times > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).unionByName(documents.where("doc_id is null"))


def word_shingle_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table: four-word shingles, similarity 0.85 or more."""
    return jaccard_components(read_documents(spark, data_dir), shingle_words=4, percent=85).select("doc_id", "n_shingles", "component_id")
