"""Text features with MLlib stages: tokens, stop words, hashed term counts, word vectors.

All stages but the word vectors run in the JVM.  Sparse vectors are opened into (index, value) rows through
their JSON form, which keeps the work proportional to the non-zero entries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.operators.word_vectors import WordVectors, learn_vectors, neighbours

# The JSON form of a sparse vector in a field v.
_SPARSE = "struct<v: struct<type: tinyint, size: int, indices: array<int>, values: array<double>>>"


def tokenizer(input_col: str = "sentence", output_col: str = "words") -> Tokenizer:
    """Lower-case (Unicode rules) and split on white space."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(input_col: str = "words", output_col: str = "base_words") -> StopWordsRemover:
    """Drop the default English stop words, ignoring case."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col)


def hashing_tf(num_features: int = 6000, input_col: str = "base_words", output_col: str = "features") -> HashingTF:
    """Hashed term counts (MurmurHash3, seed 42), no inverse document frequency."""
    return HashingTF(numFeatures=num_features, inputCol=input_col, outputCol=output_col)


def tokenize(df: DataFrame, input_col: str = "sentence") -> DataFrame:
    """Add ``words``."""
    return tokenizer(input_col).transform(df)


def remove_stop_words(df: DataFrame) -> DataFrame:
    """Add ``base_words`` from ``words``."""
    return stop_words_remover().transform(df)


def base_words(df: DataFrame, input_col: str = "sentence") -> DataFrame:
    """Add ``words`` and ``base_words``."""
    return remove_stop_words(tokenize(df, input_col))


def sparse_entries(df: DataFrame, vector_col: str, keys: list[str]) -> DataFrame:
    """One row per non-zero entry of a vector column: keys, ``feature`` and ``count``."""
    parsed = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), _SPARSE).getField("v")
    entries = F.arrays_zip(parsed.getField("indices").alias("feature"), parsed.getField("values").alias("count"))
    return df.select(*keys, F.inline(entries)).where(F.col("count") != 0)


#: Passes over the counts of near words, each of which fits every word's vectors anew.
FIT_ROUNDS = 8


def fit_word2vec(
    df: DataFrame,
    input_col: str = "base_words",
    vector_size: int = 100,
    min_count: int = 100,
    seed: int = 1291,
    rounds: int = FIT_ROUNDS,
) -> WordVectors | None:
    """Skip-gram word vectors learned from the word lists of all rows; None if no word is frequent enough.

    The vectors depend on the rows, the seed and the number of rounds, not on the cluster.
    """
    counts = df.select(F.explode(input_col).alias("word")).groupBy("word").count().where(F.col("count") >= min_count)
    frequent = counts.orderBy(F.desc("count"), "word").collect()
    if not frequent:
        return None
    words = [r["word"] for r in frequent]
    near = neighbours(df, input_col, words)
    return WordVectors(words, learn_vectors(near, np.array([r["count"] for r in frequent], float), vector_size, seed, rounds))


def mean_word_vectors(
    df: DataFrame,
    model: WordVectors | None,
    input_col: str = "base_words",
    output_col: str = "vector",
    vector_size: int = 100,
) -> DataFrame:
    """Add the mean vector of the words that have one (repeats weigh in), zeros when none has.

    Without a model no word has a vector.
    """
    if model is None:
        return df.withColumn(output_col, F.array_repeat(F.lit(0.0), vector_size))
    counter = CountVectorizerModel.from_vocabulary(model.words, inputCol=input_col, outputCol="_known")
    known = F.from_json(F.to_json(F.struct(F.col("_known").alias("v"))), _SPARSE).getField("v")
    # A generator makes the counts, as they would otherwise be parsed anew for each use.
    counted = counter.transform(df).select(*df.columns, F.explode(F.array(known)).alias("_known"))
    mean = _weighted_mean(model.vectors)(F.col("_known.indices"), F.col("_known.values"))
    return counted.withColumn(output_col, mean).drop("_known")


def _weighted_mean(vectors: np.ndarray) -> Callable:
    """A function of places in ``vectors`` and their weights: the mean of those vectors, zeros without any."""

    def mean(places: pa.Array, weights: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(places).to_numpy()
        filled, weight = lengths > 0, weights.flatten().to_numpy()[:, None]
        out = np.zeros((len(lengths), vectors.shape[1]))
        if filled.any():
            starts = (np.cumsum(lengths) - lengths)[filled]
            total = np.add.reduceat(vectors[places.flatten().to_numpy()] * weight, starts)
            out[filled] = total / np.add.reduceat(weight, starts)
        ends = np.arange(0, out.size + 1, vectors.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, out.ravel())

    return F.arrow_udf(mean, "array<double>")
