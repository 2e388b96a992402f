"""Word vectors, the linear SVM and model selection, on rows with known structure."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from moodcast.operators import features as FE
from moodcast.operators.linear_svm import fit_linear_svm
from moodcast.operators.training_data import BINARY_HEADER
from moodcast.plans import models as MD
from moodcast.plans import selection as SL
from moodcast.session import fresh_dir


def test_related_words_have_closer_vectors(spark):
    r = random.Random(2)
    topics = [[f"{topic}{k}" for k in range(6)] for topic in ("sea", "road", "law")]
    rows = [(i, r.choices(topics[i % 3], k=8)) for i in range(3000)]
    df = spark.createDataFrame(rows, "line_no long, base_words array<string>")
    model = FE.fit_word2vec(df, vector_size=20, min_count=10)
    vectors = {v.word: v.vector.toArray() / np.linalg.norm(v.vector.toArray()) for v in model.getVectors().collect()}
    same = [vectors[a] @ vectors[b] for t in topics for a in t for b in t if a < b]
    other = [vectors[a] @ vectors[b] for a in topics[0] for b in topics[1] + topics[2]]
    assert min(same) > max(other)
    mean = FE.mean_word_vectors(spark.createDataFrame([(["sea1", "sea1", "law2", "new"],), ([],)], "base_words array<string>"), model, vector_size=20)
    raw = {v.word: v.vector.toArray() for v in model.getVectors().collect()}
    got = [row.vector for row in mean.collect()]
    assert np.allclose(got[0], (2 * raw["sea1"] + raw["law2"]) / 3, atol=1e-6) and got[1] == [0.0] * 20
    # Known words are counted once a row, not once for each of the vector's values.
    assert mean._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_rare_words_have_no_vector(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],)], "base_words array<string>")
    assert FE.fit_word2vec(df, min_count=2) is None
    assert [r.vector for r in FE.mean_word_vectors(df, None, vector_size=3).collect()] == [[0.0] * 3] * 2


def test_near_words_are_counted_by_distance(spark):
    r = random.Random(5)
    known = ["a", "b", "c", "d"]
    rows = [r.choices([*known, "rare"], k=r.randint(0, 12)) for _ in range(200)]
    want = Counter()
    for row in ([w for w in row if w in known] for row in rows):
        for i, word in enumerate(row):
            for j in range(max(0, i - 5), min(len(row), i + 6)):
                want[word, row[j]] += (6 - abs(i - j)) * (i != j)
    df = spark.createDataFrame([(row,) for row in [*rows, None]], "base_words array<string>")
    got = Counter()
    for near in FE.neighbours(df, "base_words", known).collect():
        for other, weight in zip(near.others, near.weights):
            got[known[near.word], known[other]] += weight
    assert got == want


def test_learning_reads_counts_instead_of_rows(spark):
    r = random.Random(4)
    df = spark.createDataFrame([(r.choices("abcdefgh", k=6),) for _ in range(500)], "base_words array<string>")
    once = FE.fit_word2vec(df, vector_size=10, min_count=1)
    # Ten times the rows have the same shares of near words, in whatever order and partitions they come.
    often = FE.fit_word2vec(df.crossJoin(spark.range(10)).repartition(7), vector_size=10, min_count=1)
    vectors = [dict(zip(m.words, m.vectors)) for m in (once, often)]
    assert all(np.allclose(vectors[0][w], vectors[1][w]) for w in "abcdefgh")


def test_svm_errs_as_rarely_as_a_full_optimiser(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(4000, 10)) * np.logspace(-3, 1, 10)
    y = (x / np.logspace(-3, 1, 10) @ r.normal(size=10) + r.normal(size=4000) > 0.5).astype(int)
    df = spark.createDataFrame([(i, int(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))], "line_no long, label int, vector array<double>")
    df = df.repartition(8, "line_no").persist()
    ours = df.where(fit_linear_svm(df).predicted("vector") != F.col("label")).count()
    full = LinearSVC(maxIter=100, regParam=0.001).fit(df.withColumn("features", array_to_vector("vector")))
    theirs = full.transform(df.withColumn("features", array_to_vector("vector"))).where("prediction != label").count()
    assert ours <= theirs + 40  # one per cent of the rows
    assert fit_linear_svm(df.where("false")).weights == []


@pytest.fixture(scope="module")
def lines(spark):
    r = random.Random(3)
    rows = [(0, "a", BINARY_HEADER)]
    for k in range(1, 1500):
        mood = r.randint(0, 1)
        body = " ".join(r.choices([["grim", "awful", "bad"], ["fine", "great", "good"]][mood] + ["road", "the"], k=9))
        rows.append((k, "a", f"{k},{mood},web,{body}"))
    return spark.createDataFrame(rows, "line_no long, file_name string, line string")


def test_best_model_is_saved(spark, lines):
    path = fresh_dir(spark, "chosen")
    report = {r.model: r for r in SL.select_model(lines, path).collect()}
    assert set(report) == {"hash_logistic", "linear_svm", "random_forest", "vector_logistic"}
    assert all(r.accuracy > 0.9 and r.error_rate == 1 - r.accuracy for r in report.values())
    best = max(r.accuracy for r in report.values())
    chosen = min(name for name, r in report.items() if r.accuracy == best)
    assert [name for name, r in report.items() if r.chosen] == [chosen]
    text = spark.createDataFrame([("great good fine",), ("awful grim bad",)], "body string")
    assert [r.prediction for r in SL.load_text_model(spark, path).score(text).collect()] == [1.0, 0.0]


def test_forest_rows_are_spread_over_partitions(spark, lines, monkeypatch):
    monkeypatch.setattr(MD, "ROWS_PER_FIT_PARTITION", 300)
    scored = MD.train_random_forest(lines.coalesce(1))
    assert scored.select(F.spark_partition_id()).distinct().count() == 5


@pytest.mark.parametrize("kind", list(SL.CANDIDATES))
def test_saved_models_predict_the_same(spark, lines, kind):
    rows = lines.where("line_no > 0").select("line_no", F.split("line", ",")[1].cast("int").alias("label"), F.split("line", ",")[3].alias("body"))
    model, path = SL.CANDIDATES[kind](rows), fresh_dir(spark, "candidate")
    model.save(spark, path)
    assert SL.accuracy(SL.load_text_model(spark, path), rows) == SL.accuracy(model, rows) > 0.9


def test_tokens_and_stop_words(spark):
    texts = ["The ROAD is\tGood", "  two  blanks", "", "Again AND again"]
    got = FE.base_words(spark.createDataFrame([(t,) for t in texts], "sentence string")).collect()
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    for text, row in zip(texts, got):
        words = re.split(r"\s", text.lower())
        assert [w for w in row.words if w] == [w for w in words if w]
        assert [w for w in row.base_words if w] == [w for w in words if w and w not in stop]
