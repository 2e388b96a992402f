"""The corpus pipeline from raw documents on.  All documents are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from moodcast.session import fresh_dir


def text(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeiou", k=r.randint(3, 8))) for _ in range(n))


def test_stages_drop_what_they_should(spark):
    footer = "Subscribe to our newsletter for more stories like this one."
    passage = text(500, 40)
    texts = {k: f"{text(k, 120)}\n{footer}" for k in range(1, 41)}
    texts |= {41: text(7, 120), 42: text(8, 120) + " more", 43: "too short", 44: None, 45: f"{text(45, 60)} {passage}", 46: "same words " * 90}
    rows = [(k, t, "en", "web", len(t or ""), 1, 2, 3, "x") for k, t in texts.items()]
    rows += [rows[2], (None, None, None, None, None, 1, 2, 3, "x")]
    clashing = "kept_id long, kept_hash long, times long, component string"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {clashing}")
    folder = fresh_dir(spark, "pipeline-input")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(kept) and set(kept) <= set(range(1, 41))
    assert len(kept) >= 36  # nearly all clean documents stay
    assert all((footer in t) == (k == 40) for k, t in kept.items())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), folder).count() == 0
