"""Evaluation of scored rows: accuracy, error, per-class recall, ROC area, scorecards.

Inputs carry a true ``label`` and a ``prediction``; a row is correct when the two are equal
as numbers.  Every metric divides by the real row count and is computed per model with one
partially aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _correct() -> Column:
    return F.col("prediction") == F.col("label").cast("double")


def accuracy_by_model(scored: DataFrame, group: str = "model_tag") -> DataFrame:
    """rows, correct and accuracy per model."""
    return (
        scored.groupBy(group)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_correct()).alias("correct"))
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))
    )


def error_rate_by_model(scored: DataFrame, group: str = "model_tag") -> DataFrame:
    """rows, wrong and error_rate per model."""
    return (
        scored.groupBy(group)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~_correct()).alias("wrong"))
        .withColumn("error_rate", F.try_divide(F.col("wrong").cast("double"), F.col("rows")))
    )


def class_recall(scored: DataFrame, group: tuple[str, ...] = ("model_tag",)) -> DataFrame:
    """rows, hits and recall per model and true label; absent classes give no row."""
    return (
        scored.groupBy(*group, "label")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_correct()).alias("hits"))
        .withColumn("recall", F.try_divide(F.col("hits").cast("double"), F.col("rows")))
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: rows, correct and accuracy over the whole frame."""
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(_correct()).alias("correct")).withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows"))
    )


def test_error(scored: DataFrame) -> DataFrame:
    """One row: rows and the share of wrong predictions (null without rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.count_if(~_correct()).cast("double"), F.count(F.lit(1))).alias("test_error"),
    )


def scorecard(scored: DataFrame, group: str = "model_tag") -> DataFrame:
    """Accuracy against the majority-class share of each model's own rows."""
    per_label = scored.groupBy(group, "label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_correct()).alias("hits")
    )
    return (
        per_label.groupBy(group)
        .agg(F.sum("n").alias("rows"), F.sum("hits").alias("correct"), F.max("n").alias("top"))
        .select(
            group,
            "rows",
            (F.col("correct") / F.col("rows")).alias("accuracy"),
            (F.col("top") / F.col("rows")).alias("majority_share"),
        )
        .withColumn("lift", F.col("accuracy") - F.col("majority_share"))
    )


def first_rows(df: DataFrame, n: int, group: str = "model_tag", order: str = "score_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` per group.

    The row_number filter lets Spark limit each group inside every partition before the
    shuffle, so no task receives more than n rows per group from each partition.
    """
    w = Window.partitionBy(group).orderBy(F.col(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def area_under_roc(scored: DataFrame, score: str = "score", group: str = "model_tag", ranges: int = 256) -> DataFrame:
    """Exact ROC area per group: P(score of a positive > score of a negative), ties half.

    Rows are reduced to one (positives, negatives) pair per distinct score.  Each score then
    needs the number of negatives with a lower score, a running sum in score order.  To keep
    that sum distributed, distinct scores are cut into ``ranges`` score ranges per group at
    approximate quantiles; the sum runs inside each range, plus an offset summed over the
    (few) ranges below it.  Approximate cut points only affect balance, never the result.
    """
    counts = scored.groupBy(group, score).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    if ranges <= 1:
        tagged = counts.withColumn("_r", F.lit(0))
    else:
        cuts = [i / ranges for i in range(1, ranges)]
        bounds = counts.groupBy(group).agg(F.percentile_approx(score, cuts, 10_000).alias("_cuts"))
        tagged = (
            counts.join(bounds, group)
            .withColumn("_r", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(score))))
            .drop("_cuts")
        )
    below_range = Window.partitionBy(group).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(group, "_r")
        .agg(F.sum("neg").alias("_range_neg"))
        .withColumn("_offset", F.coalesce(F.sum("_range_neg").over(below_range), F.lit(0)))
        .drop("_range_neg")
    )
    below_in_range = Window.partitionBy(group, "_r").orderBy(F.col(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        tagged.withColumn("_inside", F.coalesce(F.sum("neg").over(below_in_range), F.lit(0)))
        .join(offsets, [group, "_r"])
        .withColumn("neg_below", F.col("_offset") + F.col("_inside"))
    )
    return (
        ranked.groupBy(group)
        .agg(
            F.sum("pos").alias("positives"),
            F.sum("neg").alias("negatives"),
            F.sum(F.col("pos") * F.col("neg_below") + F.col("pos") * F.col("neg") * 0.5).alias("_wins"),
        )
        .withColumn(
            "auc",
            F.when(
                (F.col("positives") > 0) & (F.col("negatives") > 0),
                F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
            ),
        )
        .drop("_wins")
    )
