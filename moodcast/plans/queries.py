"""Named queries over a folder of tables, each a function of (spark, data_dir).

Each query reads the tables it needs from ``data_dir`` with declared schemas and returns a
DataFrame.  Jobs that write (archives, published tables, models, stream sinks) write under
the session's shared work folder (see ``moodcast.session``), each run in a fresh folder,
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from moodcast.functions import text as TX
from moodcast.functions.times import BUCKET_WIDTHS
from moodcast.operators import audience as AU
from moodcast.operators import features as FE
from moodcast.operators import insights as IN
from moodcast.operators import keywords as KW
from moodcast.operators import mentions as MN
from moodcast.operators import messages as M
from moodcast.operators import metrics as MT
from moodcast.operators import repeats as RP
from moodcast.operators import training_data as TD
from moodcast.operators import volume as VO
from moodcast.plans import models as MD
from moodcast.plans import schedule as SC
from moodcast.plans import selection as SL
from moodcast.plans import service as SV
from moodcast.session import fresh_dir
from moodcast.sources.tables import (
    RAW_MESSAGES,
    load_watch_terms,
    read_table,
    read_table_stream,
    table_path,
)
from moodcast.streaming import jobs as SJ

# Defaults of the scheduled jobs.
REFRESH_AS_OF = dt.datetime(2026, 3, 15, 23, 20, tzinfo=dt.timezone.utc)
LOOKBACK_HOURS = 3
INDEX_SINCE = 1773090000
CHOSEN_HOUR = 1773090000
PREVIEW_ROWS = 5
SPREAD_HOURS = 3
WINDOW_HOURS = 3
LOG_SLICES = 4
MESSAGES_PER_LOG_FILE = 25_000
RANDOM_SAMPLE_SEED = 424242
READERS_ZONE = "America/New_York"
NEW_KEYWORD = "bridge"


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "raw_messages")


def _terms(spark, data_dir):
    return load_watch_terms(spark, data_dir)


def _posts(spark, data_dir):
    return M.posts(_raw(spark, data_dir), _terms(spark, data_dir).topic)


def _published(spark, data_dir):
    return read_table(spark, data_dir, "published_posts")


def _lines(spark, data_dir, name="training_lines"):
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------------------------------
# Raw messages, statuses and posts
# ---------------------------------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message with its kind and, for statuses, id, author, text and created_at."""
    return M.decode_messages(_raw(spark, data_dir))


def filter_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages that are statuses (text key present, delete key absent), unchanged."""
    return M.filter_statuses(_raw(spark, data_dir))


def filter_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses whose raw text mentions the topic, ignoring case."""
    topic = _terms(spark, data_dir).topic
    return M.topic_statuses(_raw(spark, data_dir), topic).select(
        "kafka_partition", "msg_offset", "status_id", "text"
    )


def parse_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status's created_at parsed (offset honoured) with its minute and hour."""
    d = M.decoded(_raw(spark, data_dir)).where(M.status_condition())
    return M.with_post_time(d).select(
        "kafka_partition", "msg_offset", "status_id", "created_at_raw", "created_at", "minute", "hour_ts"
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the ingest cannot archive, counted by first reason; rejects are quarantined.

    The log is parsed once, for the quarantine write.  Reject counts are read back from the
    quarantine table, and the 'ok' count is the log's row count (from Parquet metadata)
    minus the rejects.
    """
    topic = _terms(spark, data_dir).topic
    reasons = M.with_reject_reason(_raw(spark, data_dir), topic)
    rejected = reasons.where(F.col("reason") != "ok").select("kafka_partition", "msg_offset", "value", "reason")
    path = fresh_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    quarantined = spark.read.schema("kafka_partition int, msg_offset bigint, value binary, reason string").parquet(path)
    counts = [(r.reason, r.messages) for r in M.reason_counts(quarantined).collect()]
    total = read_table(spark, data_dir, "raw_messages").count()
    ok = total - sum(n for _, n in counts)
    rows = ([("ok", ok)] if ok else []) + counts
    return spark.createDataFrame(rows, "reason string, messages bigint")


def hourly_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-topic posts and distinct authors per UTC hour."""
    return VO.hourly_volume(_posts(spark, data_dir))


def arrivals_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts per one-minute arrival interval."""
    return VO.arrivals_per_minute(_posts(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword posts per hour and those arriving too late for a three-hour refresh."""
    terms = _terms(spark, data_dir)
    kept = KW.filter_keywords(M.posts(_raw(spark, data_dir), terms.topic), terms.keywords)
    return VO.late_arrivals(kept, LOOKBACK_HOURS)


def keyword_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts whose cleaned, lower-cased text holds a tracked keyword."""
    terms = _terms(spark, data_dir)
    posts = M.posts(_raw(spark, data_dir), terms.topic)
    return KW.filter_keywords(posts, terms.keywords).select("tweet", "sentence", "created_at")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered records and producer retries per partition and arrival hour."""
    return RP.duplicate_deliveries(_raw(spark, data_dir))


def copied_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that several posts share once cleaned, which shows templated campaigns."""
    return RP.copied_posts(_posts(spark, data_dir))


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active authors of each hour and their shares of its posts."""
    return AU.author_concentration(_posts(spark, data_dir))


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading hashtags of each day that no watched term covers."""
    terms = _terms(spark, data_dir)
    return AU.suggest_keywords(M.posts(_raw(spark, data_dir), terms.topic), [terms.topic, *terms.keywords])


def keyword_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with at least three times a keyword's usual posts, and how many authors wrote them."""
    return IN.keyword_surges(_posts(spark, data_dir), _terms(spark, data_dir).keywords)


def rank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by their standing in the network of mentions."""
    return MN.account_standing(MN.mention_links(_raw(spark, data_dir), _terms(spark, data_dir).topic))


def training_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many words of the keyword posts the training data lacks."""
    return IN.training_coverage(keyword_posts(spark, data_dir), _binary_rows(spark, data_dir))


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts without those that delete notices withdraw."""
    base = fresh_dir(spark, "purged")
    SV.purge_deleted(_raw(spark, data_dir), _terms(spark, data_dir).topic, f"{base}/archive", f"{base}/report")
    return spark.read.schema("status_id bigint, tweet string, sentence string, created_at timestamp").parquet(f"{base}/archive")


# ---------------------------------------------------------------------------------------
# Text cleaning steps over message texts
# ---------------------------------------------------------------------------------------


def _text_step(spark, data_dir, fn) -> DataFrame:
    msgs = M.text_messages(_raw(spark, data_dir))
    return msgs.select("status_id", fn(F.col("text")).alias("out"))


def mask_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts with link tokens replaced by LINK."""
    return _text_step(spark, data_dir, TX.mask_links)


def mask_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts with mentions replaced by SCREENNAME."""
    return _text_step(spark, data_dir, TX.mask_mentions)


def mark_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts with '#' replaced by 'HASHTAG '."""
    return _text_step(spark, data_dir, TX.mark_hashtags)


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts with four HTML entities decoded."""
    return _text_step(spark, data_dir, TX.decode_entities)


def strip_punctuation_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts without ASCII punctuation and decimal digits."""
    return _text_step(spark, data_dir, TX.strip_punctuation_digits)


def squeeze_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts with white space squeezed and trimmed."""
    return _text_step(spark, data_dir, TX.squeeze_whitespace)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts through the production cleaner."""
    return _text_step(spark, data_dir, TX.clean_text)


def clean_text_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts through the experimental markup cleaner."""
    return _text_step(spark, data_dir, TX.clean_text_markup)


# ---------------------------------------------------------------------------------------
# Published buckets and the dashboard
# ---------------------------------------------------------------------------------------


def keyword_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative posts per published hour and keyword, zero-filled."""
    terms = _terms(spark, data_dir)
    return KW.keyword_tally(_published(spark, data_dir), terms.keywords)


def keyword_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tally with positive and negative shares."""
    terms = _terms(spark, data_dir)
    return KW.sentiment_share(KW.keyword_tally(_published(spark, data_dir), terms.keywords))


def keyword_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tallies over three-hour windows sliding by one hour."""
    terms = _terms(spark, data_dir)
    hours = KW.keyword_tally(_published(spark, data_dir), terms.keywords)
    windows = KW.sliding_windows(hours, WINDOW_HOURS).groupBy("window_start", "window_end", "keyword")
    return windows.agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each keyword's positive share from one published hour to the next."""
    return KW.keyword_trend(KW.keyword_tally(_published(spark, data_dir), _terms(spark, data_dir).keywords))


def keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published posts tagged with every keyword their raw text holds."""
    terms = _terms(spark, data_dir)
    return KW.tag_keywords(_published(spark, data_dir), terms.keywords).select("ts", "tweet", "prediction", "keyword")


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword's posts, positive share and busiest hour per local day."""
    return IN.daily_digest(_published(spark, data_dir), _terms(spark, data_dir).keywords, READERS_ZONE)


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each keyword's positive and negative posts apart."""
    return IN.sentiment_drivers(_published(spark, data_dir), _terms(spark, data_dir).keywords)


def spread_keyword_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed hourly keyword counts copied to their own and the next two hours."""
    terms = _terms(spark, data_dir)
    tagged = KW.tag_keywords(_published(spark, data_dir), terms.keywords)
    values = tagged.groupBy("keyword", "ts").agg(F.count(F.lit(1)).alias("value"))
    return KW.spread_hours(values, SPREAD_HOURS).select("keyword", "ts", "value")


def tweet_sentiment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published post with a Positive or Negative label."""
    pub = _published(spark, data_dir)
    return pub.select("ts", "tweet", KW.label_sentiment(F.col("prediction")).alias("sentiment"))


def hour_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published posts of one hour."""
    return _published(spark, data_dir).where(F.col("ts") == CHOSEN_HOUR)


# ---------------------------------------------------------------------------------------
# Bucket index
# ---------------------------------------------------------------------------------------


def _index(spark, data_dir):
    return read_table(spark, data_dir, "bucket_index")


# ---------------------------------------------------------------------------------------
# Flagship, scoring and refresh
# ---------------------------------------------------------------------------------------


def bootstrap_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the whole service from empty storage; one row per published hour."""
    raw = read_table_stream(spark, data_dir, "raw_messages")
    return SV.bootstrap(spark, raw, _lines(spark, data_dir), _terms(spark, data_dir), fresh_dir(spark, "service"))


# ---------------------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------------------


def _ingested(spark, data_dir) -> str:
    """Run the ingest job, and return the folder with its ``archive`` and its ``batches`` report."""
    base = fresh_dir(spark, "ingest")
    raw = read_table_stream(spark, data_dir, "raw_messages")
    with SJ.recorded_batches(spark, SJ.INGEST_METRICS, f"{base}/batches"):
        SJ.run_to_end(SJ.ingest(raw, _terms(spark, data_dir).topic, f"{base}/archive", f"{base}/_checkpoint"))
    return base


def ingest_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the ingest job recorded for each micro-batch: messages, posts, and rejects by reason."""
    counts = ["posts", *M.REJECT_REASONS]
    batches = SJ.read_batches(spark, f"{_ingested(spark, data_dir)}/batches", counts)
    return batches.select("batch_id", sum(F.col(c) for c in counts).alias("messages"), *counts)


def publish_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log through the topic filter into a keyless message sink."""
    topic = _terms(spark, data_dir).topic
    base = fresh_dir(spark, "producer")
    raw = read_table_stream(spark, data_dir, "raw_messages")
    with SJ.recorded_batches(spark, SJ.PUBLISH_METRICS, f"{base}/batches"):
        SJ.run_to_end(SJ.publish_topic(raw, topic, f"{base}/topic", f"{base}/_checkpoint"))
    return spark.read.schema("key binary, value binary").parquet(f"{base}/topic")


def accumulate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate micro-batches of posts; report posts and running total per arrival hour."""
    topic = _terms(spark, data_dir).topic
    base = fresh_dir(spark, "accumulated")
    q = SJ.accumulate(read_table_stream(spark, data_dir, "raw_messages"), topic, f"{base}/table", f"{base}/_checkpoint")
    SJ.run_to_end(q)
    table = SJ.read_accumulated(spark, f"{base}/table")
    return VO.running_totals(VO.arrival_hours(table)).select("arrival_hour", "batch_posts", "total_posts")


# ---------------------------------------------------------------------------------------
# Training data
# ---------------------------------------------------------------------------------------


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines without every copy of the first line."""
    lines = _lines(spark, data_dir)
    return TD.drop_lines_equal_to(lines, TD.first_line(lines)).select("line_no", "line")


def training_rows_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary training rows; rejected lines are quarantined with their reason."""
    parsed = TD.binary_lines(_lines(spark, data_dir))
    TD.rejected_lines(parsed).write.mode("overwrite").parquet(fresh_dir(spark, "training-quarantine"))
    return TD.training_rows_from(parsed)


def training_rows_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class training rows; rejected lines are quarantined with their reason."""
    parsed = TD.polarity_lines(_lines(spark, data_dir, "polarity_lines"))
    TD.rejected_lines(parsed).write.mode("overwrite").parquet(fresh_dir(spark, "polarity-quarantine"))
    return TD.training_rows_from(parsed)


def _binary_rows(spark, data_dir):
    return TD.binary_training_rows(_lines(spark, data_dir))


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 500,000 training rows with the smallest keyed md5 unit."""
    return TD.keyed_sample(_binary_rows(spark, data_dir), MD.MAX_TRAINING_ROWS).select("line_no", "label", "sentence", "u")


def random_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded uniform sample of at most 500,000 training rows."""
    return TD.random_sample(_binary_rows(spark, data_dir), MD.MAX_TRAINING_ROWS, RANDOM_SAMPLE_SEED)


def split_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows tagged 'train' or 'test' by a keyed md5 unit."""
    return TD.keyed_split(_binary_rows(spark, data_dir), MD.TRAIN_SHARE, MD.SPLIT_SALT)


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased white-space words of each training sentence."""
    return FE.tokenize(_binary_rows(spark, data_dir)).select("line_no", "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each training sentence without English stop words."""
    return FE.base_words(_binary_rows(spark, data_dir)).select("line_no", "base_words")


def hash_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero hashed term counts (6,000 features) per training row."""
    rows = FE.hashing_tf(6000).transform(FE.base_words(_binary_rows(spark, data_dir)))
    return FE.sparse_entries(rows, "features", ["line_no"]).select(
        "line_no", F.col("feature").cast("int").alias("feature"), F.col("count").cast("double").alias("count")
    )


# ---------------------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------------------


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that the training job rejected, per file and reason."""
    path = fresh_dir(spark, "training-quarantine")
    MD.train_sentiment_model(_lines(spark, data_dir), quarantine_path=path)
    return TD.quarantine_report(spark.read.schema("file_name string, reason string").parquet(path))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective per iteration of the production fit, flagging falls below 0.001."""
    report = MD.train_sentiment_model(_lines(spark, data_dir))
    hist = report.objective_history
    rows = [(i, float(v), bool(i > 0 and (hist[i - 1] - v) < 1e-3)) for i, v in enumerate(hist)]
    return spark.createDataFrame(rows, "iteration int, objective double, converged boolean")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted model and of its saved-and-loaded copy on the test rows."""
    path = fresh_dir(spark, "roundtrip-model")
    report = MD.train_sentiment_model(_lines(spark, data_dir), model_path=path)
    loaded = MD.load_model(path)
    first = report.model.transform(report.test).select("line_no", "sentence", F.col("prediction").alias("prediction_fitted"))
    second = loaded.transform(first).select("line_no", "prediction_fitted", F.col("prediction").alias("prediction_loaded"))
    return second


def train_polarity_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out recall per class of the three-class decision tree."""
    scored = MD.train_polarity_tree(_lines(spark, data_dir, "polarity_lines"), fresh_dir(spark, "polarity-quarantine"))
    return (
        scored.groupBy(F.col("label").cast("bigint").alias("label"))
        .agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("prediction") == F.col("label_d")).alias("hits"))
        .select("label", "test_rows", (F.col("hits") / F.col("test_rows")).alias("recall"))
    )


def embed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean skip-gram word vector (size 100) of each training row."""
    return MD.word_vector_rows(_binary_rows(spark, data_dir)).select("line_no", "vector")


def labeled_feature_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row (white space squeezed only) as a label and a dense feature array."""
    rows = TD.squeezed_binary_rows(_lines(spark, data_dir))
    return MD.word_vector_rows(rows).select(
        "line_no", F.col("label").cast("double").alias("label"), F.col("vector").alias("features")
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity labels numbered by falling frequency (ties by label text)."""
    rows = TD.polarity_training_rows(_lines(spark, data_dir, "polarity_lines")).withColumn(
        "label_s", F.col("label").cast("string")
    )
    indexer = StringIndexer(inputCol="label_s", outputCol="label_index", stringOrderType="frequencyDesc").fit(rows)
    order = spark.createDataFrame(
        [(lbl, float(i)) for i, lbl in enumerate(indexer.labels)], "label string, label_index double"
    )
    counts = rows.groupBy(F.col("label_s").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(F.broadcast(order), "label").select("label", "rows", "label_index")


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed features (1,000) treated as categorical, with the code of each of their values."""
    rows = FE.hashing_tf(1000).transform(FE.base_words(_binary_rows(spark, data_dir)))
    model = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=4, handleInvalid="keep").fit(rows)
    out = [
        (int(f), float(v), int(code))
        for f, mapping in sorted(model.categoryMaps.items())
        for v, code in sorted(mapping.items())
    ]
    return spark.createDataFrame(out, "feature int, value double, category int")


def train_word2vec_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out accuracy of logistic regression on mean word vectors."""
    n_train, n_test, train_acc, test_acc, _ = MD.train_word2vec_logistic(_lines(spark, data_dir))
    return spark.createDataFrame(
        [(n_train, n_test, train_acc, test_acc)],
        "train_rows bigint, test_rows bigint, train_accuracy double, test_accuracy double",
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the ten-tree forest with their restored predicted labels; the test error is stored beside them."""
    scored = MD.train_random_forest(_lines(spark, data_dir))
    errors = MT.test_error(scored.select("label", F.col("predicted_label").alias("prediction")))
    errors.write.parquet(fresh_dir(spark, "forest-error"))
    return scored.select("line_no", "label", "predicted_label")


def select_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of four kinds of model; the best is saved."""
    return SL.select_model(_lines(spark, data_dir), fresh_dir(spark, "chosen-model"))


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error of a linear SVM on mean word vectors."""
    n, err = MD.train_linear_svm(_lines(spark, data_dir))
    return spark.createDataFrame([(n, err)], "rows bigint, training_error double")


def tune_hashing_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated ROC area of six hashed logistic settings; the best is flagged.

    The refitted best model's area on the test rows is stored beside them.
    """
    rows, test_auc = MD.tune_hashing_logistic(_lines(spark, data_dir))
    spark.createDataFrame([(test_auc,)], "test_auc double").write.parquet(fresh_dir(spark, "tuned-test-area"))
    best = max(r[2] for r in rows)
    flagged, seen = [], False
    for nf, rp, auc in rows:
        is_best = auc == best and not seen
        seen = seen or is_best
        flagged.append((nf, rp, auc, is_best))
    return spark.createDataFrame(flagged, "num_features int, reg_param double, mean_auc double, is_best boolean")


# ---------------------------------------------------------------------------------------
# Stored predictions
# ---------------------------------------------------------------------------------------


def _scores(spark, data_dir):
    return read_table(spark, data_dir, "eval_scores")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy per stored model."""
    return MT.accuracy_by_model(_scores(spark, data_dir))


def model_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of wrong predictions per stored model."""
    return MT.error_rate_by_model(_scores(spark, data_dir))


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall per stored model and true class."""
    return MT.class_recall(_scores(spark, data_dir)).select("model_tag", "label", "rows", "hits", "recall")


def multiclass_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the three-class model."""
    return MT.test_error(_scores(spark, data_dir).where(F.col("model_tag") == lit("tree_polarity")))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of every binary stored model."""
    s = _scores(spark, data_dir)
    binary = s.groupBy("model_tag").agg(F.bool_and(F.col("label").isin(0, 1)).alias("b")).where("b").select("model_tag")
    score = F.coalesce(F.get(F.col("probability"), 1), F.get(F.col("raw_prediction"), 1))
    scored = s.join(binary, "model_tag", "left_semi").withColumn("score", score)
    return MT.area_under_roc(scored).select("model_tag", "positives", "negatives", "auc")


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, majority-class share and lift per stored model."""
    return MT.scorecard(_scores(spark, data_dir))


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stored predictions of each model."""
    return MT.first_rows(_scores(spark, data_dir), PREVIEW_ROWS).select("score_id", "model_tag", "label", "prediction")
