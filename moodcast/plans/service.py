"""Jobs around the whole service: first start, repair, new keywords, new models, and withdrawal of deleted posts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.text import clean_text, contains_any, squeeze_whitespace
from moodcast.operators import bucket_index as BI
from moodcast.operators import keywords as KW
from moodcast.operators import messages as M
from moodcast.plans import jobs as J
from moodcast.plans import models as MD
from moodcast.session import exclusive_writer, written_down
from moodcast.sources import published as PB
from moodcast.sources.tables import WatchTerms, read_topic_stream
from moodcast.sources.upserts import read_upserts, upsert
from moodcast.streaming import jobs as SJ


WATCH_TERMS = "term_id bigint, term string, kind string, added_at timestamp"


def bootstrap(spark: SparkSession, raw_stream: DataFrame, lines: DataFrame, terms: WatchTerms, base: str) -> DataFrame:
    """Start the service with empty stores under ``base``, and report each published hour.

    Publishes the topic, archives what was published, trains the model, scores the keyword posts of
    all hours and writes these with their index.  On stores left by an earlier run, the streams go on
    from their checkpoints and the hours are written again.
    """
    SJ.run_to_end(SJ.publish_topic(raw_stream, terms.topic, f"{base}/topic", f"{base}/_topic_checkpoint"))
    topic = read_topic_stream(spark, f"{base}/topic")
    SJ.run_to_end(SJ.ingest(topic, terms.topic, f"{base}/archive", f"{base}/_archive_checkpoint"))
    MD.train_sentiment_model(lines, model_path=f"{base}/model", quarantine_path=f"{base}/quarantine")
    model = MD.load_model(f"{base}/model")
    J.refresh(spark, f"{base}/archive", f"{base}/published", f"{base}/index", model, terms)
    hours = PB.read_published(spark, f"{base}/published").groupBy("ts").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("prediction") != 0).alias("positive")
    )
    return hours.join(PB.read_index(spark, f"{base}/index"), "ts").select("ts", "file", "date_range", "posts", "positive")


def republish_late_hours(
    spark: SparkSession, raw: DataFrame, published_path: str, index_path: str, model: PipelineModel, terms: WatchTerms
) -> None:
    """Score and replace the hours with keyword posts that arrived after the hour was last published.

    Hours with keyword posts but no index entry are published too.  New entries are dated no earlier
    than the newest message, so a second run without new messages changes nothing.
    """
    with exclusive_writer(spark, published_path) as lease:
        posts = M.posts(raw, terms.topic).withColumn("ts", F.col("hour_ts"))
        posts = KW.filter_keywords(posts, terms.keywords)
        written = PB.read_index(spark, index_path).groupBy("ts").agg(F.max("written_at").alias("written_at"))
        late = (
            posts.groupBy("ts")
            .agg(F.max("broker_ts").alias("newest"))
            .join(written, "ts", "left")
            .where("written_at is null or newest > written_at")
        )
        rows = J.scored_keyword_posts(posts.join(late, "ts", "left_semi"), terms, model).select("ts", "tweet", "prediction")
        # Written down first, because the hours to repair follow from the index that is replaced below.
        rows = written_down(rows, "repaired")
        lease.check()
        PB.write_published(rows, published_path)
        newest = F.timestamp_micros(F.lit(raw.agg(F.unix_micros(F.max("broker_ts"))).first()[0]))
        entries = BI.build_entries(rows).withColumn("written_at", F.greatest(F.current_timestamp(), newest))
        PB.write_index(entries, index_path)


def store_watch_terms(terms: DataFrame, path: str) -> None:
    """Store watch-list rows, each in place of the one with the same ``term_id``."""
    upsert(terms, path, WATCH_TERMS, ["term_id"])


def read_watch_terms(spark: SparkSession, path: str) -> DataFrame:
    """The stored watch list."""
    return read_upserts(spark, path, WATCH_TERMS, ["term_id"])


def backfill_keyword(
    spark: SparkSession, raw: DataFrame, published_path: str, index_path: str, watch_path: str, model: PipelineModel, keyword: str
) -> None:
    """Watch a new keyword, and publish the posts of all past hours that only this keyword finds.

    Posts that are published already are not added again, and the keyword joins the watch list last.  So
    a run that was interrupted can be repeated, and a second run changes nothing.
    """
    keyword = keyword.strip().lower()
    if not keyword:
        raise ValueError("the new keyword is empty")
    with exclusive_writer(spark, published_path) as lease:
        watched = read_watch_terms(spark, watch_path).collect()
        topic = next(r.term for r in watched if r.kind == "topic")
        known = [r.term for r in watched if r.kind == "keyword"]
        if keyword in known:
            return
        found = KW.filter_keywords(M.posts(raw, topic), [keyword])
        if known:
            found = found.where(~contains_any(F.col("sentence"), known))
        published = PB.read_published(spark, published_path)
        missing = found.select(F.col("hour_ts").alias("ts"), "tweet").exceptAll(published.select("ts", "tweet"))
        scored = model.transform(missing.withColumn("sentence", clean_text(F.col("tweet")))).select("ts", "tweet", "prediction")
        new = written_down(scored, "backfilled")
        hours = new.select("ts").distinct()
        whole = written_down(published.join(hours, "ts", "left_semi").unionByName(new), "backfilled-hours")
        lease.check()
        PB.write_published(whole, published_path)
        # All hours with such posts, as an interrupted run may have published some without an entry.
        entries = BI.build_entries(found.select(F.col("hour_ts").alias("ts"))).join(PB.read_index(spark, index_path), "ts", "left_anti")
        PB.write_index(written_down(entries, "new-entries"), index_path)
        number = max(r.term_id for r in watched) + 1
        row = spark.createDataFrame([(number, keyword, "keyword")], "term_id bigint, term string, kind string")
        store_watch_terms(row.withColumn("added_at", F.current_timestamp()), watch_path)


def queue_for_labels(posts: DataFrame, training_rows: DataFrame, model: PipelineModel, csv_path: str, n: int = 500) -> DataFrame:
    """The ``n`` texts of ``posts`` that the model is least certain about and that have no label yet.

    Posts with equal sentences, ignoring case, share one text.  The queue is also written as CSV in the layout
    of the training files; whoever labels it fills in ``mood``.
    """
    sentence = F.lower("sentence").alias("sentence")
    texts = posts.groupBy(sentence).agg(F.min("tweet").alias("tweet"), F.count(F.lit(1)).alias("posts"))
    scored = model.transform(texts.join(training_rows.select(sentence), "sentence", "left_anti"))
    doubt = F.abs(F.col("positive_probability") - 0.5)
    chosen = (
        scored.select("sentence", "tweet", "posts", vector_to_array("probability")[1].alias("positive_probability"))
        .orderBy(doubt, "sentence")
        .limit(n)
    )
    ranked = chosen.withColumn("queue_rank", F.row_number().over(Window.orderBy(doubt, "sentence")))
    queue = written_down(ranked.select("queue_rank", "sentence", "tweet", "posts", "positive_probability"), "label-queue")
    # One record is one line, so line ends inside a text become spaces.
    lines = queue.orderBy("queue_rank").select(
        F.col("queue_rank").alias("row_id"),
        F.lit("").alias("mood"),
        F.lit("label_queue").alias("origin"),
        squeeze_whitespace(F.col("tweet")).alias("body"),
    )
    lines.coalesce(1).write.csv(csv_path, header=True, escape='"', emptyValue="")
    return queue


def rescore_history(spark: SparkSession, published_path: str, model: PipelineModel) -> DataFrame:
    """Give all published posts new predictions, and report per hour how many labels changed.

    Hours, texts and repeats stay as they are.  The new rows are written down first, so a run that is
    interrupted while it replaces the hours can be repeated.
    """
    with exclusive_writer(spark, published_path) as lease:
        posts = PB.read_published(spark, published_path).withColumnRenamed("prediction", "old")
        scored = model.transform(posts.withColumn("sentence", clean_text(F.col("tweet"))))
        scored = written_down(scored.select("ts", "tweet", "old", "prediction"), "rescored")
        lease.check()
        PB.write_published(scored, published_path)
    before, after = F.col("old") != 0, F.col("prediction") != 0
    return scored.groupBy("ts").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(before).alias("positive_before"),
        F.count_if(after).alias("positive_after"),
        F.count_if(~before & after).alias("to_positive"),
        F.count_if(before & ~after).alias("to_negative"),
    )


def purge_deleted(raw: DataFrame, topic: str, archive_path: str, report_path: str) -> None:
    """Write the archive without the posts that delete notices name, and a report of how many were removed."""
    posts = M.posts(raw, topic).select("status_id", "tweet", "sentence", "created_at")
    withdrawn = M.withdrawn_ids(raw)
    posts.join(withdrawn, "status_id", "left_anti").write.mode("overwrite").parquet(archive_path)
    removed = posts.select("status_id").join(withdrawn, "status_id", "left_semi")
    removed.agg(F.count(F.lit(1)).alias("removed_posts")).write.mode("overwrite").parquet(report_path)
