"""A linear support vector machine, fitted inside partitions and averaged after each round.

An optimiser that needs all rows for one step runs one Spark job a step.  Here each
partition makes many steps on its own rows, so some tens of jobs are enough.  This is one of the few places
where the sentiment jobs run Python on the executors: NumPy on whole Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 64


@dataclass(frozen=True)
class LinearModel:
    """Weights and intercept of a two-class model."""

    weights: list[float]
    intercept: float

    def predicted(self, vector: str) -> Column:
        """1.0 where the weighted sum of an array column and the intercept is positive, else 0.0."""
        products = F.zip_with(vector, F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return (F.aggregate(products, F.lit(self.intercept), lambda total, x: total + x) > 0).cast("double")


def _local_steps(weights: np.ndarray, scale: np.ndarray, reg: float, done: int, passes: int) -> Callable:
    """Take sub-gradient steps over a partition's rows; yields the mean of the weights times the rows.

    ``done`` is the number of passes made so far, as steps get shorter over all rounds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["vector"].flatten().to_numpy(), b["label"].to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        y = np.concatenate([labels for _, labels in parts]) * 2.0 - 1
        x = np.concatenate([values for values, _ in parts]).reshape(len(y), -1) * scale
        x = np.column_stack([x, np.ones(len(y))])
        w, total, steps = weights.copy(), np.zeros_like(weights), 0
        per_pass = -(-len(y) // BATCH_ROWS)
        for k in range(passes):
            order = np.random.default_rng(done + k).permutation(len(y))
            for at in range(per_pass):
                rows = order[at * BATCH_ROWS : (at + 1) * BATCH_ROWS]
                wrong = rows[y[rows] * (x[rows] @ w) < 1]
                slope = -(y[wrong] @ x[wrong]) / len(rows)
                slope[:-1] += reg * w[:-1]
                # The first steps would be far too long without the constant.
                w -= slope / (reg * ((done + k) * per_pass + at) + 10)
                total, steps = total + w, steps + 1
        yield pa.RecordBatch.from_pydict(
            {"position": np.arange(len(w)), "total": total / steps * len(y), "rows": np.full(len(w), float(len(y)))}
        )

    return run


def fit_linear_svm(rows: DataFrame, reg_param: float = 0.001, rounds: int = 10, passes: int = 5) -> LinearModel:
    """Fit ``label`` (0 or 1) to ``vector`` (arrays of one length) by hinge loss and a squared penalty on scaled weights.

    The rows should be spread over partitions by a hash and persisted.  Without rows the model is empty.
    """
    if rows.isEmpty():
        return LinearModel([], 0.0)
    spread = rows.select(Summarizer.std(array_to_vector("vector"))).first()[0].toArray()
    scale = np.divide(1.0, spread, out=np.zeros(len(spread)), where=spread > 0)
    weights = np.zeros(len(scale) + 1)
    for k in range(rounds):
        steps = _local_steps(weights, scale, reg_param, k * passes, passes)
        local = rows.select("vector", F.col("label").cast("double")).mapInArrow(steps, "position long, total double, rows double")
        mean = local.groupBy("position").agg((F.sum("total") / F.sum("rows")).alias("mean")).orderBy("position").collect()
        weights = np.array([r["mean"] for r in mean])
    return LinearModel((weights[:-1] * scale).tolist(), float(weights[-1]))
