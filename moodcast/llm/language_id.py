"""Language identification by a sparse linear model over character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three letters.  Document frequencies are counted
over all learning documents.  A multinomial logistic regression is trained online with
follow-the-regularised-leader and an elastic-net penalty, which leaves most weights zero.  Its
scores are then calibrated with a temperature on documents that the weights were not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm.documents import read_documents
from moodcast.llm.quality_model import held_out

FEATURE_BITS = 15
# About how many documents of each language a fit uses.
PER_LANGUAGE = 1000
EPOCHS, ALPHA, BETA, L1, L2 = 4, 1.0, 1.0, 0.02, 0.001
# TF-IDF vectors are scaled to this size, so that weights of about 1 suffice.
SCALE = 10.0
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """Hashed runs of one to three letters of a whole text; other characters count as one blank.

    Empty if the text is null or has no letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.uint32)
    codes = np.where(letter, codes, np.uint32(32))
    codes = codes[letter | np.append(True, letter[:-1])]
    codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]]).astype(np.uint32)
    shift, step = np.uint32(32 - FEATURE_BITS), np.uint32(0x9E3779B1)
    single = codes * step
    double = (single[:-1] ^ (single[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + single[1:]
    triple = (double[:-1] ^ (double[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE35) + single[2:]
    return np.concatenate([(h * step) >> shift for h in (single ^ np.uint32(77), double, triple)])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of this task have each feature; the feature -1 counts the documents."""
    count, documents = np.zeros(1 << FEATURE_BITS, np.int64), 0
    present = np.zeros(1 << FEATURE_BITS, bool)
    for batch in batches:
        for text in batch["text"].to_pylist():
            present[:] = False
            present[ngrams(text)] = True
            count += present
            documents += 1
    found = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays(
        [np.append(found, -1), np.append(count[found], documents)], names=["feature", "documents"]
    )


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of each feature over all ``documents``."""
    rows = (
        documents.select("text").mapInArrow(_frequencies, "feature long, documents long").groupBy("feature").agg(F.sum("documents")).toPandas()
    )
    count = dict(rows.itertuples(index=False))
    total = count.pop(-1, 0)
    out = np.full(1 << FEATURE_BITS, np.log((1 + total) / 1) + 1)
    out[list(count)] = np.log((1 + total) / (1 + np.array(list(count.values()), float))) + 1
    return out


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel(NamedTuple):
    """Languages, the weights of each feature times its inverse document frequency, and a temperature."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or languages."""
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        p = _softmax(SCALE * self.weights[grams].mean(axis=0) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def train(examples: list[tuple[np.ndarray, np.ndarray, str]], idf: np.ndarray) -> LanguageModel:
    """Fit a model to examples of features, their counts and the language; every fifth one calibrates it."""
    languages = sorted({language for *_, language in examples})
    number = {language: k for k, language in enumerate(languages)}
    data = [(f, SCALE * idf[f] * c / c.sum(), number[language]) for f, c, language in examples if len(f)]
    fitted, kept = ([d for k, d in enumerate(data) if (k % 5 == 4) == last] for last in (False, True))
    z, n = np.zeros((len(idf), len(languages))), np.zeros((len(idf), len(languages)))
    random = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for k in random.permutation(len(fitted)):
            f, x, y = fitted[k]
            w = _weights(z[f], n[f])
            error = _softmax(x @ w)
            error[y] -= 1
            g = x[:, None] * error
            z[f] += g - (np.sqrt(n[f] + g**2) - np.sqrt(n[f])) / ALPHA * w
            n[f] += g**2
    w = _weights(z, n)
    temperature = 1.0
    if kept:
        scores, truth = np.array([x @ w[f] for f, x, _ in kept]), [y for *_, y in kept]
        tried = np.geomspace(0.05, 20, 60)
        loss = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in tried]
        temperature = float(tried[int(np.argmin(loss))])
    return LanguageModel(languages, (w * idf[:, None]).astype(np.float32), temperature)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.unique(ngrams(t), return_counts=True) for t in batch["text"].to_pylist()]
        columns = [pa.array([c[k].astype(np.int32) for c in counts], pa.list_(pa.int32())) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch["place"], batch["lang"], *columns], names=["place", "lang", "features", "counts"])


def fit_languages(documents: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of ``documents``.

    Frequencies cover all rows.  The weights are fitted on about ``per_language`` rows of each
    language, those with the smallest hash of their id and text.
    """
    known = documents.where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    place = F.xxhash64("doc_id", "text")
    chosen = F.lit(False)
    for language, count in sizes.items():
        limit = int(min(1.0, per_language / count) * 2.0**64) - 2**63
        chosen |= (F.col("lang") == language) & (F.col("place") <= min(limit, 2**63 - 1))
    rows = (
        known.withColumn("place", place)
        .where(chosen)
        .select("place", "lang", "text")
        .mapInArrow(_counted, "place long, lang string, features array<int>, counts array<int>")
        .toPandas()
        .sort_values(["place", "lang"])
    )
    examples = [(np.array(f, int), np.array(c, float), lang) for _, lang, f, c in rows.itertuples(index=False)]
    return train(examples, inverse_frequencies(known))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its calibrated probability) for each row of ``documents``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in batch["text"].to_pylist()]
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document with a model that never saw a fifth of them."""
    documents = read_documents(spark, data_dir)
    out = held_out(F.col("doc_id"), 5, 0)
    model = fit_languages(documents.where(~out).select("doc_id", "text", "lang"))
    return predict_languages(documents, model).select("doc_id", out.alias("held_out"), "lang_pred", "score")
