"""Model training jobs: the production hashed logistic model and the experiments.

Training rows come from labelled CSV lines (``operators.training_data``).  Samples and
splits are keyed hashes of the line number, so a fit is repeatable on any cluster layout.
Training inputs are persisted once and reused by every pass of the optimiser.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions.text import clean_text
from moodcast.operators import features as FE
from moodcast.operators import training_data as TD
from moodcast.operators.linear_svm import fit_linear_svm

# Settings of the production model.
MAX_TRAINING_ROWS = 500_000
SAMPLE_SEED = 20170607
SPLIT_SALT = "1291"
TRAIN_SHARE = 0.6


def sentiment_pipeline(
    num_features: int = 6000, max_iter: int = 10, reg_param: float = 0.05, elastic_net: float = 0.025
) -> Pipeline:
    """Tokenizer -> stop words -> hashed term counts -> binomial logistic regression."""
    lr = LogisticRegression(
        maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net, family="binomial"
    )
    return Pipeline(stages=[FE.tokenizer(), FE.stop_words_remover(), FE.hashing_tf(num_features), lr])


@dataclass
class TrainingReport:
    """Outcome of a training job."""

    model: PipelineModel
    train_rows: int
    test_rows: int
    accuracy: float | None
    objective_history: list[float] = field(default_factory=list)
    train: DataFrame | None = None
    test: DataFrame | None = None


# Rows per partition for iterative fits.  Every optimiser pass is one job over the
# partitions; small inputs in many partitions pay scheduling costs on each of hundreds of
# passes, large inputs in few partitions leave cores idle.
ROWS_PER_FIT_PARTITION = 50_000


def spread(df: DataFrame, key: str = "line_no") -> DataFrame:
    """Hash-partition rows for iterative fitting: one partition per 50,000 rows.

    Placement by key is deterministic, so a fit sees the same partitions on every run.
    """
    n = max(1, -(-df.count() // ROWS_PER_FIT_PARTITION))
    return df.repartition(n, key)


def sample_and_split(rows: DataFrame, max_rows: int, seed: int, train_share: float, salt: str = SPLIT_SALT):
    """Uniform sample of at most ``max_rows`` rows, split by a keyed hash into train and test."""
    sample = TD.random_sample(rows, max_rows, seed)
    tagged = TD.keyed_split(sample, train_share, salt)
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    return train, test


def train_sentiment_model(
    lines: DataFrame,
    model_path: str | None = None,
    quarantine_path: str | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = SAMPLE_SEED,
    train_share: float = TRAIN_SHARE,
) -> TrainingReport:
    """Parse, sample, split, fit, evaluate and save the production model.

    Rejected lines (too few fields, bad labels) go to ``quarantine_path`` with their reason.
    Held-out accuracy divides by the real number of test rows.
    """
    parsed = TD.binary_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    if quarantine_path:
        TD.rejected_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    rows = TD.training_rows_from(parsed, clean_text)
    train, test = sample_and_split(rows, max_rows, seed, train_share)
    train = spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    test = spread(test).persist(StorageLevel.MEMORY_AND_DISK)
    model = sentiment_pipeline().fit(train)
    lr_model = model.stages[-1]
    history = list(lr_model.summary.objectiveHistory) if lr_model.hasSummary else []
    scored = model.transform(test)
    acc = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("ok")
    ).first()
    n_train = train.count()
    if model_path:
        model.write().overwrite().save(model_path)
    parsed.unpersist()
    return TrainingReport(
        model=model,
        train_rows=n_train,
        test_rows=acc.n,
        accuracy=(acc.ok / acc.n) if acc.n else None,
        objective_history=history,
        train=train,
        test=test,
    )


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline model."""
    return PipelineModel.load(path)


def predict(df: DataFrame, model: PipelineModel, keep: list[str]) -> DataFrame:
    """Score ``sentence`` with the model; keep the given columns plus probability and prediction."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability").alias("probability"), "prediction")


def model_weights(model: PipelineModel) -> list[tuple[int, float]]:
    """(feature, weight) of every hashed feature and (-1, intercept)."""
    lr = model.stages[-1]
    coef = lr.coefficients.toArray()
    return [(i, float(w)) for i, w in enumerate(coef)] + [(-1, float(lr.intercept))]


# ---------------------------------------------------------------------------------------
# Experiments
# ---------------------------------------------------------------------------------------


def train_polarity_tree(
    lines: DataFrame, quarantine_path: str | None = None, max_rows: int = MAX_TRAINING_ROWS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Decision tree on 10,000 hashed terms of three-class rows; returns scored test rows.

    Rejected lines go to ``quarantine_path`` with their reason.
    """
    parsed = TD.polarity_lines(lines)
    if quarantine_path:
        TD.rejected_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    rows = TD.training_rows_from(parsed).withColumn("label_d", F.col("label").cast("double"))
    train, test = sample_and_split(rows, max_rows, seed, TRAIN_SHARE)
    train = spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    tree = DecisionTreeClassifier(labelCol="label_d", featuresCol="features", seed=seed)
    model = Pipeline(stages=[FE.tokenizer(), FE.stop_words_remover(), FE.hashing_tf(10_000), tree]).fit(train)
    return model.transform(test)


def word_vector_rows(rows: DataFrame, min_count: int = 100, seed: int = SAMPLE_SEED) -> DataFrame:
    """Rows with ``base_words`` and their mean word vector ``vector`` (array of 100 doubles).

    Only words that occur ``min_count`` times have a vector; a small input may need a smaller number.
    """
    words = FE.base_words(rows).persist(StorageLevel.MEMORY_AND_DISK)
    return FE.mean_word_vectors(words, FE.fit_word2vec(words, min_count=min_count, seed=seed))


def train_word2vec_logistic(lines: DataFrame, max_rows: int = 5000, min_count: int = 100, seed: int = SAMPLE_SEED):
    """Logistic regression (100 iterations, reg 0.001, mixing 0.0001) on mean word vectors.

    Returns (train_rows, test_rows, train_accuracy, test_accuracy, test majority share).
    """
    rows = TD.random_sample(TD.binary_training_rows(lines), max_rows, seed)
    vec = word_vector_rows(rows, min_count, seed).withColumn("features", array_to_vector("vector"))
    train, test = TD.seeded_split(vec, (0.6, 0.4), seed)
    train = spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0001, family="binomial")
    model = lr.fit(train)

    def acc(df):
        r = model.transform(df).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("ok"),
            F.count_if(F.col("label") == 1).alias("ones"),
        ).first()
        share = max(r.ones, r.n - r.ones) / r.n if r.n else None
        return r.n, (r.ok / r.n if r.n else None), share

    n_train, train_acc, _ = acc(train)
    n_test, test_acc, majority = acc(test)
    return n_train, n_test, train_acc, test_acc, majority


def train_linear_svm(lines: DataFrame, max_rows: int = 10_000, min_count: int = 100, seed: int = SAMPLE_SEED):
    """Linear SVM (hinge loss, reg 0.001) on mean word vectors.

    Works on sentences with white space squeezed only.  Returns (rows, training_error).
    """
    rows = TD.random_sample(TD.squeezed_binary_rows(lines), max_rows, seed)
    vectors = word_vector_rows(rows, min_count, seed).select("line_no", "label", "vector")
    vectors = spread(vectors).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_linear_svm(vectors, reg_param=0.001)
    r = vectors.agg(F.count(F.lit(1)).alias("n"), F.count_if(model.predicted("vector") != F.col("label")).alias("bad")).first()
    return r.n, (r.bad / r.n if r.n else None)


def train_random_forest(lines: DataFrame, seed: int = SAMPLE_SEED, num_trees: int = 10):
    """Indexed labels and features, 1,000 hashed terms, a ten-tree forest, restored labels.

    The label and feature indexers are fitted on all rows; the forest on a 70/30 split.
    Returns the scored test rows with ``predicted_label``.
    """
    rows = FE.base_words(TD.binary_training_rows(lines).withColumn("label_s", F.col("label").cast("string")))
    # The forest keeps a value for every feature of a row, so its partitions must not grow with the input's files.
    rows = spread(FE.hashing_tf(1000).transform(rows).drop("words", "base_words")).persist(StorageLevel.MEMORY_AND_DISK)
    label_indexer = StringIndexer(inputCol="label_s", outputCol="indexed_label").fit(rows)
    feature_indexer = VectorIndexer(
        inputCol="features", outputCol="indexed_features", maxCategories=4, handleInvalid="keep"
    ).fit(rows)
    forest = RandomForestClassifier(
        labelCol="indexed_label", featuresCol="indexed_features", numTrees=num_trees, seed=seed
    )
    restore = IndexToString(inputCol="prediction", outputCol="predicted_label_s", labels=label_indexer.labels)
    train, test = TD.seeded_split(rows, (0.7, 0.3), seed)
    model = Pipeline(stages=[label_indexer, feature_indexer, forest, restore]).fit(train)
    return model.transform(test).withColumn("predicted_label", F.col("predicted_label_s").cast("int"))


def tune_hashing_logistic(lines: DataFrame, seed: int = SAMPLE_SEED, folds: int = 3, parallelism: int = 3):
    """Three-fold cross-validation of hashed logistic regression over six settings.

    Folds come from a keyed hash of the line number.  Returns (rows, test_auc) where rows are
    (num_features, reg_param, mean_auc); the best setting is refitted on the whole training
    part and scored on the test part.
    """
    # Texts are split into words once; only the hashing differs between settings.
    rows = FE.base_words(TD.keyed_split(TD.binary_training_rows(lines), TRAIN_SHARE, SPLIT_SALT))
    rows = rows.select("line_no", "label", "split", "base_words")
    train = rows.where(F.col("split") == "train").withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), F.col("line_no")), F.lit(folds)).cast("int")
    )
    train = spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where(F.col("split") == "test")
    hashing = FE.hashing_tf()
    lr = LogisticRegression(maxIter=10, elasticNetParam=0.025, family="binomial")
    pipeline = Pipeline(stages=[hashing, lr])
    grid = ParamGridBuilder().addGrid(hashing.numFeatures, [10, 100, 1000]).addGrid(lr.regParam, [0.1, 0.01]).build()
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold", parallelism=parallelism
    )
    cv_model = cv.fit(train)
    out = []
    for params, metric in zip(grid, cv_model.avgMetrics):
        out.append((int(params[hashing.numFeatures]), float(params[lr.regParam]), float(metric)))
    test_auc = evaluator.evaluate(cv_model.bestModel.transform(test))
    return out, test_auc
