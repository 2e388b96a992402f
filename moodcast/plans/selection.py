"""Choose the sentiment model: fit four kinds on the same rows, compare them on the same held-out rows, keep the best."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.text import clean_text, squeeze_whitespace
from moodcast.operators import features as FE
from moodcast.operators import training_data as TD
from moodcast.operators.linear_svm import LinearModel, fit_linear_svm
from moodcast.operators.word_vectors import WordVectors, load_word_vectors
from moodcast.plans import models as MD
from moodcast.session import path_exists

CLEANERS = {"clean": clean_text, "squeeze": squeeze_whitespace}


@dataclass(frozen=True)
class TextModel:
    """A two-class model of raw texts: either a pipeline, or word vectors with a linear model."""

    cleaner: str
    pipeline: PipelineModel | None = None
    words: WordVectors | None = None
    linear: LinearModel | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` (0.0 or 1.0) for the text in ``body``."""
        prepared = rows.withColumn("sentence", CLEANERS[self.cleaner](F.col("body")))
        if self.pipeline:
            scored = self.pipeline.transform(prepared)
            label = "predicted_label" if "predicted_label" in scored.columns else "prediction"
            return scored.select(*[rows[c] for c in rows.columns], F.col(label).cast("double").alias("prediction"))
        vectors = FE.mean_word_vectors(FE.base_words(prepared), self.words)
        return vectors.select(*rows.columns, self.linear.predicted("vector").alias("prediction"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model in a folder of its own."""
        if self.pipeline:
            self.pipeline.save(f"{path}/pipeline")
        if self.words:
            self.words.save(f"{path}/words")
        linear = self.linear or LinearModel([], 0.0)
        settings = [(self.cleaner, linear.weights, linear.intercept)]
        spark.createDataFrame(settings, "cleaner string, weights array<double>, intercept double").write.parquet(f"{path}/settings")


def load_text_model(spark: SparkSession, path: str) -> TextModel:
    """Load what ``TextModel.save`` stored."""
    settings = spark.read.parquet(f"{path}/settings").first()
    if path_exists(spark, f"{path}/pipeline"):
        return TextModel(settings.cleaner, PipelineModel.load(f"{path}/pipeline"))
    words = load_word_vectors(spark, f"{path}/words") if path_exists(spark, f"{path}/words") else None
    return TextModel(settings.cleaner, words=words, linear=LinearModel(settings.weights, settings.intercept))


def _with_sentence(train: DataFrame, cleaner: str) -> DataFrame:
    return train.withColumn("sentence", CLEANERS[cleaner](F.col("body")))


def _hash_logistic(train: DataFrame) -> TextModel:
    return TextModel("clean", MD.sentiment_pipeline().fit(_with_sentence(train, "clean")))


def _word_vectors(train: DataFrame, cleaner: str, min_count: int = 100) -> tuple[WordVectors | None, DataFrame]:
    words = FE.base_words(_with_sentence(train, cleaner)).persist(StorageLevel.MEMORY_AND_DISK)
    model = FE.fit_word2vec(words, min_count=min_count, seed=MD.SAMPLE_SEED)
    vectors = FE.mean_word_vectors(words, model).select("line_no", "label", "vector").persist(StorageLevel.MEMORY_AND_DISK)
    vectors.count()
    words.unpersist()
    return model, vectors


def _vector_logistic(train: DataFrame) -> TextModel:
    words, vectors = _word_vectors(train, "clean")
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0001, family="binomial")
    model = lr.fit(vectors.withColumn("features", array_to_vector("vector")))
    vectors.unpersist()
    return TextModel("clean", words=words, linear=LinearModel(model.coefficients.toArray().tolist(), float(model.intercept)))


def _linear_svm(train: DataFrame) -> TextModel:
    words, vectors = _word_vectors(train, "squeeze")
    model = fit_linear_svm(vectors, reg_param=0.001)
    vectors.unpersist()
    return TextModel("squeeze", words=words, linear=model)


def _random_forest(train: DataFrame) -> TextModel:
    """Labels numbered by frequency, few-valued features as categories, ten trees, and the label restored."""
    text = PipelineModel([FE.tokenizer(), FE.stop_words_remover(), FE.hashing_tf(1000)])
    hashed = text.transform(_with_sentence(train, "clean")).select(F.col("label").cast("string").alias("label_s"), "features")
    # The indexers and the forest read all rows several times.
    hashed = hashed.persist(StorageLevel.MEMORY_AND_DISK)
    labels = StringIndexer(inputCol="label_s", outputCol="indexed_label").fit(hashed)
    categories = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=4, handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="indexed_label", featuresCol="indexed_features", numTrees=10, seed=MD.SAMPLE_SEED
    )
    restored = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels)
    fitted = Pipeline(stages=[categories, forest, restored]).fit(labels.transform(hashed))
    hashed.unpersist()
    return TextModel("clean", PipelineModel([text, fitted]))


CANDIDATES: dict[str, Callable[[DataFrame], TextModel]] = {
    "hash_logistic": _hash_logistic,
    "linear_svm": _linear_svm,
    "random_forest": _random_forest,
    "vector_logistic": _vector_logistic,
}


def accuracy(model: TextModel, rows: DataFrame) -> float | None:
    """Share of rows whose ``label`` the model predicts; None without rows."""
    return model.score(rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def select_model(lines: DataFrame, path: str) -> DataFrame:
    """Fit all candidates on the training part of labelled lines, and save the most accurate one at ``path``.

    Returns ``model``, ``test_rows``, ``accuracy``, ``error_rate`` and ``chosen`` for each.  The first name wins a
    tie.  There must be rows of both labels to learn from.
    """
    rows = TD.keyed_split(TD.training_rows_from(TD.binary_lines(lines), lambda body: body).withColumnRenamed("sentence", "body"))
    train, test = (rows.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    train, test = (MD.spread(part).persist(StorageLevel.MEMORY_AND_DISK) for part in (train, test))
    models = {name: fit(train) for name, fit in CANDIDATES.items()}
    scores = {name: accuracy(model, test) for name, model in models.items()}
    best = min(scores, key=lambda name: (-(scores[name] or 0.0), name))
    models[best].save(lines.sparkSession, path)
    n_test = test.count()
    train.unpersist(), test.unpersist()
    report = [(name, n_test, score, None if score is None else 1 - score, name == best) for name, score in scores.items()]
    return lines.sparkSession.createDataFrame(
        report, "model string, test_rows bigint, accuracy double, error_rate double, chosen boolean"
    )
