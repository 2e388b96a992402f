"""Find passages that repeat across documents, and keep only their first occurrence.

A passage is a run of words that stands earlier in the order of ``doc_id`` and position.  Words are
compared without case, punctuation and spacing, so it does not matter how a passage is wrapped, or
where in a sentence it begins and ends.

Every run of the least length has an anchor: of the shorter runs inside it, the one with the smallest
hash.  Equal runs have equal anchors, so they meet when anchors are shuffled.  Neighbouring
runs mostly share their anchor and travel in one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodcast.llm.documents import read_documents
from moodcast.llm.word_hashes import ALPHANUMERIC, long_windows, text_slices, words_of

#: One run of words: part of its hash, and its first and end character, counted from those of the row's first run.
RUN = np.dtype([("hash", "<u4"), ("start", "<u2"), ("end", "<u2")])
# Runs in one row, at most.  It bounds the distances that a row can hold.
MAX_RUNS = 256


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - size + reach], values[size - reach :]) if reach < size else values


def _anchored(min_words: int):
    """Rows of runs: the anchor's hash, the first run's word position, start and end, and all runs."""
    short = min_words // 3 + 1
    per_window = min_words - short + 1
    farthest = 0xFFFF // MAX_RUNS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch["text"]):
                words = words_of(data, offsets, ALPHANUMERIC)
                n = len(words.hashes) - min_words + 1
                if n <= 0:
                    continue
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
                inside = np.flatnonzero(row[:n] == row[min_words - 1 :])
                if not len(inside):
                    continue
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                begins = characters[words.starts]
                # A run ends where the next word begins, or with its text.
                ends = np.append(begins[1:], 0)
                last = words.offsets[1:][np.diff(words.offsets) > 0] - 1
                ends[last] = characters[offsets[1:]][row[last]]

                anchor = _least(long_windows(words.hashes, short), per_window)[inside]
                row, start, end = row[inside], begins[inside], ends[inside + min_words - 1]
                new = np.ones(len(inside), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(row) != 0) | (np.diff(start) > farthest) | (np.diff(end) > farthest)
                at = np.flatnonzero(new)
                new |= (np.arange(len(inside)) - at[np.cumsum(new) - 1]) % MAX_RUNS == 0
                at = np.flatnonzero(new)
                sizes = np.diff(np.append(at, len(inside)))
                runs = np.empty(len(inside), RUN)
                runs["hash"] = long_windows(words.hashes, min_words)[inside] >> np.uint64(32)
                runs["start"], runs["end"] = start - np.repeat(start[at], sizes), end - np.repeat(end[at], sizes)
                bounds = np.append(at, len(inside)) * RUN.itemsize
                text_start = characters[offsets[row[at]]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(first + row[at])),
                        pa.array(anchor[at].view(np.int64)),
                        pa.array(inside[at] - words.offsets[row[at]], pa.int64()),
                        pa.array(start[at] - text_start, pa.int64()),
                        pa.array(end[at] - text_start, pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(runs)]),
                    ],
                    names=["doc_id", "anchor", "word", "start", "end", "runs"],
                )

    return run


def _repeats(min_words: int):
    """Stretches of runs that occur earlier; rows come sorted by anchor, document and position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # First occurrences under the last anchor so far, which the next batch may continue.
        known = None
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.diff(np.frombuffer(batch["runs"].buffers()[1], np.int32)[batch["runs"].offset :][: batch.num_rows + 1]) // RUN.itemsize
            runs = np.frombuffer(b"".join(batch["runs"].to_pylist()), RUN)
            of = np.repeat(np.arange(batch.num_rows), sizes)
            within = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            word, start, end = (batch[c].to_numpy() for c in ("word", "start", "end"))
            anchor = batch["anchor"].to_numpy()
            now = {
                "anchor": anchor[of],
                "hash": runs["hash"],
                "word": word[of] + within,
                "start": start[of] + runs["start"],
                "id": batch["doc_id"].take(pa.array(of)),
            }
            old = 0
            if known is not None and known["anchor"][0] == anchor[0]:
                old = len(known["hash"])
                now = {k: pa.concat_arrays([known[k], v]) if k == "id" else np.concatenate([known[k], v]) for k, v in now.items()}
            order = np.lexsort((now["hash"], now["anchor"]))
            a, h = now["anchor"][order], now["hash"][order]
            new = np.ones(len(order), bool)
            new[1:] = (a[1:] != a[:-1]) | (h[1:] != h[:-1])
            kept = np.empty(len(order), np.int64)
            kept[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]

            codes = now["id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            later = (codes != codes[kept]) | (now["word"] >= now["word"][kept] + min_words)
            later[:old] = False
            hits = np.flatnonzero(later)
            if len(hits):
                row = of[hits - old]
                opens = np.ones(len(hits), bool)
                opens[1:] = (np.diff(hits) != 1) | (np.diff(row) != 0)
                firsts = np.flatnonzero(opens)
                lasts = hits[np.append(firsts[1:], len(hits)) - 1]
                firsts = hits[firsts]
                yield pa.RecordBatch.from_arrays(
                    [
                        now["id"].take(pa.array(firsts)),
                        pa.array(now["word"][firsts]),
                        pa.array(now["word"][lasts] + min_words),
                        pa.array(now["start"][firsts]),
                        pa.array(end[of[lasts - old]] + runs["end"][lasts - old]),
                        now["id"].take(pa.array(kept[firsts])),
                        pa.array(now["start"][kept[firsts]]),
                    ],
                    names=["doc_id", "word", "end_word", "start", "end", "kept_doc_id", "kept_start"],
                )
            keep = np.unique(kept[now["anchor"] == anchor[-1]])
            known = {k: v.take(pa.array(keep)) if k == "id" else v[keep] for k, v in now.items()}

    return run


def repeated_passages(documents: DataFrame, min_words: int = 25) -> DataFrame:
    """Passages of ``min_words`` words or more that occur earlier, in another or in the same document.

    Returns ``doc_id``, ``start`` and ``end`` (characters in the original text), ``n_words``, and where
    the passage's first ``min_words`` words were seen first: ``kept_doc_id`` and ``kept_start``.  One row is
    one passage, and passages that touch or overlap are one; documents without any have no row.
    Within a document, a repeat begins after the end of the first occurrence.

    Null texts have no passages.  Rows that share a ``doc_id`` count as one document and are not
    compared position by position, so a row repeated whole stays.  A null ``doc_id`` comes first in
    the order.  Other columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    runs = documents.select("doc_id", "text").mapInArrow(
        _anchored(min_words), f"doc_id {id_type}, anchor long, word long, start long, end long, runs binary"
    )
    found = (
        runs.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "word")
        .mapInArrow(
            _repeats(min_words),
            f"doc_id {id_type}, word long, end_word long, start long, end long, kept_doc_id {id_type}, kept_start long",
        )
    )
    order = Window.partitionBy("doc_id").orderBy("word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("opens", F.coalesce(F.col("word") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("end_word") - F.min("word")).alias("n_words"),
            F.min_by(F.struct("kept_doc_id", "kept_start"), "word").alias("kept"),
        )
        .select("doc_id", "start", "end", "n_words", "kept.kept_doc_id", "kept.kept_start")
    )


def without_repeated_passages(documents: DataFrame, min_words: int = 25) -> DataFrame:
    """Remove the passages that ``repeated_passages`` finds; all columns stay, and null texts stay null."""
    cuts = (
        repeated_passages(documents, min_words)
        .groupBy(F.col("doc_id").alias("cut_id"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    )
    given = documents.select("doc_id", "text", F.struct("*").alias("given"))
    kept = F.aggregate(
        "cuts",
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda a, c: F.struct(
            F.concat(a["text"], F.substring(F.col("text"), (a["at"] + 1).cast("int"), (c["start"] - a["at"]).cast("int"))).alias("text"),
            c["end"].alias("at"),
        ),
        lambda a: F.concat(a["text"], F.substring(F.col("text"), (a["at"] + 1).cast("int"), F.char_length("text"))),
    )
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(kept).alias("text")
    return given.join(cuts, F.col("doc_id").eqNullSafe(F.col("cut_id")), "left").select(
        *[text if c == "text" else F.col("given")[c].alias(c) for c in documents.columns]
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents table that repeats an earlier one."""
    return repeated_passages(read_documents(spark, data_dir))
