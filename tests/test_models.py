"""Model jobs: invariants that hold whatever the fitted values are."""

from __future__ import annotations

from moodcast.plans import queries as Q


def test_roundtrip_and_history(spark, sf0001):
    rows = Q.model_roundtrip(spark, sf0001).collect()
    assert rows and all(r.prediction_fitted == r.prediction_loaded for r in rows)
    hist = Q.training_history(spark, sf0001).orderBy("iteration").collect()
    assert 1 <= len(hist) <= 11
    assert [h.iteration for h in hist] == list(range(len(hist)))
    assert not hist[0].converged


def test_word_vectors(spark, sf0001):
    rows = Q.embed_words(spark, sf0001).collect()
    assert rows and all(len(r.vector) == 100 for r in rows)


def test_label_index(spark, sf001):
    rows = sorted(Q.index_labels(spark, sf001).collect(), key=lambda r: r.label_index)
    assert [r.label_index for r in rows] == [float(i) for i in range(len(rows))]
    assert [r.rows for r in rows] == sorted((r.rows for r in rows), reverse=True)


def test_polarity_tree_recall(spark, sf001):
    rows = Q.train_polarity_tree(spark, sf001).collect()
    assert {r.label for r in rows} <= {0, 2, 4}
    assert all(0.0 <= r.recall <= 1.0 for r in rows)


def test_tuning_flags_one_best(spark, sf0001):
    rows = Q.tune_hashing_logistic(spark, sf0001).collect()
    assert len(rows) == 6 and sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: r.mean_auc)
    assert best.is_best
