"""A quality classifier whose scores are sums of table entries.

The model is a generalised additive model with pairwise interactions.  Boosting goes round the
features again and again; each step fits a shallow tree to one feature and adds it to that
feature's lookup table.  The pairs of features that explain most of what is left get tables of
their own.  A document's score is the sum of the entries for its bins.

Features come from whole texts only.  All documents are measured on Spark once; the tables are
fitted on a bounded sample of the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm.documents import read_documents, stored
from moodcast.llm.word_hashes import BLANK_SEPARATED, text_slices, windows, words_of

FEATURES = (
    "log_words",
    "word_bytes",
    "distinct_words",
    "distinct_triples",
    "line_words",
    "capitals",
    "digits",
    "markup",
    "exclamations",
    "punctuation",
)
# Labelled documents that a fit uses, about: those with the smallest hash of their id.
MAX_LABELLED = 20_000
ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 60, 30, 4, 0.2
BINS, PAIR_BINS = 32, 8

_BYTES = np.arange(256)
_CLASSES = {
    "capitals": np.isin(_BYTES, range(65, 91)),
    "digits": np.isin(_BYTES, range(48, 58)),
    "markup": np.isin(_BYTES, list(b"#*$%&|<>{}[]\\^~_=+@/")),
    "exclamations": np.isin(_BYTES, list(b"!?")),
    "punctuation": np.isin(_BYTES, list(b".,;:()'\"-`")),
}


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a null or wordless text has only zeros."""
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    for first, _, data, offsets in text_slices(texts):
        words = words_of(data, offsets, BLANK_SEPARATED)
        for row, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
            n = int(b - a)
            if not n:
                continue
            seen = np.bincount(data[offsets[row] : offsets[row + 1]], minlength=256)
            size = int((words.ends[a:b] - words.starts[a:b]).sum())
            triples = windows(words.hashes[a:b], 3)
            shares = [seen[members].sum() / size for members in _CLASSES.values()]
            out[first + row] = [
                np.log1p(n),
                size / n,
                len(np.unique(words.hashes[a:b])) / n,
                len(np.unique(triples)) / len(triples) if len(triples) else 1,
                n / (seen[10] + 1),
                *shares,
            ]
    return out


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch["text"])
            offsets = pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))], names=["doc_id", "features"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, features array<float>")


class AdditiveModel(NamedTuple):
    """Bin edges and tables of single features and of pairs."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.start)
        for column, edges, table in zip(features.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, column, "right")]
        for i, j, table in self.pairs:
            total += table[tuple(np.searchsorted(self.pair_edges[k], features[:, k], "right") for k in (i, j))]
        return 1 / (1 + np.exp(-total))


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int, int]:
    """The cut of a table along one axis that lowers the loss most: gain, axis and position."""
    best = (0.0, 0, 0)
    total = slope.sum() ** 2 / (weight.sum() + 1)
    for axis in range(slope.ndim):
        others = tuple(k for k in range(slope.ndim) if k != axis)
        s, w = slope.sum(axis=others).cumsum()[:-1], weight.sum(axis=others).cumsum()[:-1]
        if len(s):
            gain = s**2 / (w + 1) + (slope.sum() - s) ** 2 / (weight.sum() - w + 1) - total
            best = max(best, (float(gain.max()), axis, int(gain.argmax()) + 1))
    return best


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps that a tree of at most ``depth`` cuts along a path takes for each bin of a table."""
    gain, axis, at = _best_cut(slope, weight) if depth else (0.0, 0, 0)
    if gain <= 1e-9:
        return np.full(slope.shape, slope.sum() / (weight.sum() + 1))
    halves = zip(np.split(slope, [at], axis), np.split(weight, [at], axis), strict=True)
    return np.concatenate([shallow_tree(s, w, depth - 1) for s, w in halves], axis)


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables by cyclic boosting of the logistic loss.  Without both labels every score is their share."""
    share = min(max((labels.sum() + 0.5) / (len(labels) + 1), 1e-3), 1 - 1e-3)
    start = float(np.log(share / (1 - share)))

    def edges(column: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)

    fine, coarse = ([edges(c, n) for c in features.T] for n in (BINS, PAIR_BINS))
    total = np.full(len(labels), start)

    def boost(bins: np.ndarray, table: np.ndarray) -> None:
        p = 1 / (1 + np.exp(-total))
        slope, weight = (np.bincount(bins, v, table.size).reshape(table.shape) for v in (labels - p, p * (1 - p)))
        step = RATE * shallow_tree(slope, weight)
        table += step
        total[:] += step.ravel()[bins]

    bins = [np.searchsorted(e, c, "right") for e, c in zip(fine, features.T, strict=True)]
    tables = [np.zeros(len(e) + 1) for e in fine]
    for _ in range(ROUNDS):
        for b, table in zip(bins, tables, strict=True):
            boost(b, table)
    low = [np.searchsorted(e, c, "right") for e, c in zip(coarse, features.T, strict=True)]
    p = 1 / (1 + np.exp(-total))
    ranked = []
    for i, j in combinations(range(features.shape[1]), 2):
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        both = low[i] * shape[1] + low[j]
        slope, weight = (np.bincount(both, v, shape[0] * shape[1]).reshape(shape) for v in (labels - p, p * (1 - p)))
        ranked.append((float((shallow_tree(slope, weight) * slope).sum()), i, j, both, np.zeros(shape)))
    chosen = sorted(ranked, key=lambda r: -r[0])[:PAIRS]
    for _ in range(PAIR_ROUNDS):
        for *_, both, table in chosen:
            boost(both, table)
    return AdditiveModel(start, fine, tables, coarse, [(i, j, table) for _, i, j, _, table in chosen])


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the checksum of an id puts its document in the part that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Score the quality of every document with a model learned from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    A third of the documents, by the checksum of their id, is held out from learning.  About
    ``max_labelled`` of the others are used.  Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher for
    label 1) and ``predicted``, one row for each row of ``documents``.

    Null, empty and wordless texts have all features zero and get the score of such a text.  Rows
    with other labels, a null label or a null ``doc_id`` are not learned from.  Without labels every
    score is 0.5.  Other columns are ignored.
    """
    features = stored(measured(documents), "quality-features")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    known = known.where(~held_out(F.col("doc_id"), 3, 1))
    share = min(1.0, max_labelled / max(1, known.count()))
    known = known.where(F.xxhash64("doc_id") <= min(int(share * 2.0**64) - 2**63, 2**63 - 1))
    sample = features.join(known, "doc_id").select("doc_id", "features", "label").toPandas()
    sample = sample.sort_values(["doc_id", "label"], kind="stable")
    x = np.array(sample["features"].tolist(), np.float32).reshape(len(sample), len(FEATURES))
    model = fit(x, sample["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(rows))], names=["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document in the documents table, learned from the labels table."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return quality_scores(read_documents(spark, data_dir), labels)
