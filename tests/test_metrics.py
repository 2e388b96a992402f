"""Exact ROC area against pair counting, on made-up scores with many ties."""

from __future__ import annotations

import random

import pytest

from moodcast.operators import metrics as MT


def pair_auc(rows):
    pos = [s for lbl, s in rows if lbl == 1]
    neg = [s for lbl, s in rows if lbl == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_auc_equals_pair_count(spark, ranges):
    rnd = random.Random(ranges)
    data = []
    for tag in ("a", "b"):
        for _ in range(400):
            label = rnd.randint(0, 1)
            data.append((tag, label, round(rnd.random() * 0.6 + 0.3 * label, 2)))
    data += [("c", 1, 0.5), ("c", 1, 0.7)]  # one class only: no area
    df = spark.createDataFrame(data, "model_tag string, label bigint, score double")
    got = {r.model_tag: r for r in MT.area_under_roc(df, ranges=ranges).collect()}
    for tag in ("a", "b"):
        want = pair_auc([(lbl, s) for t, lbl, s in data if t == tag])
        assert got[tag].auc == pytest.approx(want, abs=1e-12)
    assert got["c"].auc is None and got["c"].positives == 2
