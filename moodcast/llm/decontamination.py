"""Find benchmark passages in documents with suffix arrays, and remove affected documents.

The words of each batch of documents form a shard with its own suffix array: the sorted word
positions from which a benchmark passage could still follow.  Positions near a word that no
benchmark item has are left out beforehand, which loses nothing and leaves few.  Every suffix of
every benchmark item is then located in the shard by binary search.  Neighbouring hits on the
same item join into the longest verbatim matches.  Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm.documents import read_documents, stored
from moodcast.llm.word_hashes import ALPHANUMERIC, text_slices, words_of

# Benchmark text that is sent to the executors at once.  A larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20
# Suffixes that a shard collects before it is sorted and searched.
SHARD_SUFFIXES = 500_000

MATCHES = "array<struct<start: long, length: long, item_ids: array<string>, item_start: long>>"


class Suffixes(NamedTuple):
    """The benchmark suffixes whose first ``length`` words must match."""

    length: int
    keys: np.ndarray  # sorted distinct first words of the suffixes
    begins: np.ndarray  # where the suffixes of each key begin in the two arrays below
    item: np.ndarray
    position: np.ndarray


class Block(NamedTuple):
    """Some benchmark items, ready to be searched for."""

    vocabulary: np.ndarray
    ids: list[list[str]]
    suffixes: list[Suffixes]


def _keys(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The words from each position as byte strings whose order is that of the word numbers."""
    rows = words[at[:, None] + np.arange(length)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * length}").ravel()


def _block(items: dict[str, list[str]], window: int) -> Block:
    """Index distinct item texts; each maps to the ids of the items that have it."""
    ids, lists = list(items.values()), []
    for _, _, data, offsets in text_slices(pa.array(list(items), pa.string())):
        words = words_of(data, offsets, ALPHANUMERIC)
        lists += [words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
    sizes = np.array([len(x) for x in lists], np.int64)
    hashes = np.concatenate([*lists, np.zeros(0, np.uint64)])
    vocabulary, words = np.unique(hashes, return_inverse=True)
    item, first = np.repeat(np.arange(len(lists)), sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
    position = np.arange(len(words)) - first
    suffixes = []
    for length in np.unique(np.minimum(sizes[sizes > 0], window)):
        at = np.flatnonzero((np.minimum(sizes, window)[item] == length) & (position + length <= sizes[item]))
        keys = _keys(words + 1, at, length)
        order = np.argsort(keys, kind="stable")
        distinct, begins = np.unique(keys[order], return_index=True)
        suffixes.append(Suffixes(int(length), distinct, np.append(begins, len(at)), item[at[order]], position[at[order]]))
    return Block(vocabulary, ids, suffixes)


def _located(keys: np.ndarray, at: np.ndarray, test: Suffixes) -> tuple[np.ndarray, ...]:
    """Search a shard's suffix array for every benchmark suffix: training position, item, item position."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    low, high = np.searchsorted(keys, test.keys, "left"), np.searchsorted(keys, test.keys, "right")
    found = np.flatnonzero(high > low)
    times = high[found] - low[found]
    here = at[np.repeat(low[found] - np.cumsum(times) + times, times) + np.arange(times.sum())]
    which = np.repeat(found, times)
    uses = test.begins[which + 1] - test.begins[which]
    entry = np.repeat(test.begins[which] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
    return np.repeat(here, uses), test.item[entry], test.position[entry]


def _matches(here: np.ndarray, item: np.ndarray, position: np.ndarray, length: int) -> np.ndarray:
    """Join hits that continue each other: rows of start, length, item and item start."""
    order = np.lexsort((here, here - position, item))
    here, item, position = here[order], item[order], position[order]
    new = np.ones(len(here), bool)
    new[1:] = (item[1:] != item[:-1]) | (here[1:] != here[:-1] + 1) | (position[1:] != position[:-1] + 1)
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, len(here))) + length - 1
    return np.stack([here[first], runs, item[first], position[first]], axis=1)


def _searched(block: Block, keep_text: bool):
    def shard_matches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word offsets of the texts, and all matches by training word position."""
        offsets, found = [np.zeros(1, np.int64)], [np.zeros((0, 4), np.int64)]
        waiting: dict[int, list] = {k: [] for k in range(len(block.suffixes))}

        def search(k: int) -> None:
            if waiting[k]:
                keys, at = (np.concatenate(x) for x in zip(*waiting[k], strict=True))
                found.append(_matches(*_located(keys, at, block.suffixes[k]), block.suffixes[k].length))
                waiting[k] = []

        for _, _, data, byte_offsets in text_slices(texts):
            words = words_of(data, byte_offsets, ALPHANUMERIC)
            base = offsets[-1][-1]
            offsets.append(words.offsets[1:] + base)
            if not len(words.hashes) or not len(block.vocabulary):
                continue
            number = np.minimum(np.searchsorted(block.vocabulary, words.hashes), len(block.vocabulary) - 1)
            known = block.vocabulary[number] == words.hashes
            number = np.where(known, number + 1, 0)
            unknown = np.concatenate([[0], np.cumsum(~known)])
            text_end = np.repeat(words.offsets[1:], np.diff(words.offsets))
            for k, test in enumerate(block.suffixes):
                n = max(0, len(known) - test.length + 1)
                at = np.flatnonzero((unknown[test.length :] == unknown[:n]) & (np.arange(n) + test.length <= text_end[:n]))
                if len(at):
                    waiting[k].append((_keys(number, at, test.length), at + base))
                    if sum(len(x) for _, x in waiting[k]) > SHARD_SUFFIXES:
                        search(k)
        for k in waiting:
            search(k)
        return np.concatenate(offsets), np.concatenate(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, found = shard_matches(batch["text"])
            row = np.searchsorted(offsets, found[:, 0], "right") - 1
            matches = batch["matches"].to_pylist()
            for r, (start, length, item, item_start) in zip(row.tolist(), found.tolist(), strict=True):
                matches[r].append(
                    {"start": start - int(offsets[r]), "length": length, "item_ids": block.ids[item], "item_start": item_start}
                )
            out = {name: batch[name] for name in batch.schema.names if name != "text" or keep_text}
            out |= {"n_words": pa.array(np.diff(offsets)), "matches": pa.array(matches, batch.schema.field("matches").type)}
            yield pa.RecordBatch.from_pydict(out)

    return run


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Block]:
    """Read the benchmark piece by piece, so that neither the driver nor a task holds more than two blocks."""
    items: dict[str, list[str]] = {}
    size = 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where("text is not null")
    for item_id, text in rows.toLocalIterator():
        items.setdefault(text, []).append(item_id)
        size += len(text.encode())
        if size >= BLOCK_BYTES:
            yield _block(items, window)
            items, size = {}, 0
    yield _block(items, window)


def covered_words(matches: Column) -> Column:
    """How many words lie in at least one match."""

    def end(m: Column) -> Column:
        return m["start"] + m["length"]

    return F.aggregate(
        F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["length"].alias("length")))),
        F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("reach")),
        lambda a, m: F.struct(
            (a["covered"] + F.greatest(F.lit(0), end(m) - F.greatest(a["reach"], m["start"]))).alias("covered"),
            F.greatest(a["reach"], end(m)).alias("reach"),
        ),
        lambda a: a["covered"],
    )


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Verbatim matches of ``window`` words or more between documents and benchmark items.

    An item with fewer words, but not none, must match as a whole.  Words are runs of ASCII
    letters, digits and characters beyond ASCII; A-Z equal a-z.  Returns ``doc_id``, ``n_words``,
    ``matches`` (word start, length in words, the ids of the items with this text, start in the
    item), ``n_hit`` (words inside a match) and ``items`` (sorted distinct item ids), one row for
    each row of ``documents``.

    Null texts have no words.  Items with a null or wordless text match nothing, a null
    ``item_id`` is reported as an empty string, and equal items are reported together.
    """
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    blocks = _blocks(benchmark, window)
    block = next(blocks)
    while following := next(blocks, None):
        searched = found.mapInArrow(_searched(block, True), f"doc_id {id_type}, text string, n_words long, matches {MATCHES}")
        found, block = stored(searched, "benchmark-matches"), following
    found = found.mapInArrow(_searched(block, False), f"doc_id {id_type}, n_words long, matches {MATCHES}")
    return found.withColumns(
        {
            "n_hit": covered_words(F.col("matches")),
            "items": F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["item_ids"])))),
        }
    )


def contaminated(percent: int = 5) -> Column:
    """Whether at least this share of a document's words lies in benchmark matches."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Remove documents of which at least ``percent`` of the words lie in benchmark matches.

    All columns of ``documents`` stay.  If several rows share a ``doc_id``, one affected row removes
    them all; rows with a null ``doc_id`` stay.
    """
    affected = benchmark_matches(documents, benchmark, window).where(contaminated(percent)).select("doc_id").distinct()
    return documents.join(affected, "doc_id", "left_anti").select(documents.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and whether that makes it contaminated."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_matches(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
