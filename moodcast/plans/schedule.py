"""Run the sentiment service from a user's settings: archive messages as they arrive, refresh the published hours.

    python -m moodcast settings.json

The settings are a JSON object with the fields of ``Settings``.  Messages come from a Kafka topic or from a
folder of Parquet files.  What is stored under ``storage`` lets a restarted service go on where it stopped.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodcast.plans import jobs as J
from moodcast.plans import models as MD
from moodcast.sources import archive as AR
from moodcast.sources.tables import RAW_MESSAGES, WatchTerms, read_files_stream, read_kafka_stream
from moodcast.sources.upserts import read_upserts, upsert
from moodcast.streaming import jobs as SJ

PROGRESS = "job string, done_until bigint"


@dataclass(frozen=True)
class Settings:
    """What to watch, where messages come from, and where results go."""

    topic: str
    keywords: tuple[str, ...]
    storage: str
    model: str
    folder: str | None = None
    kafka_servers: str | None = None
    kafka_topic: str | None = None
    refresh_minutes: int = 10
    lookback_hours: int = 3

    def __post_init__(self) -> None:
        if bool(self.folder) == bool(self.kafka_servers and self.kafka_topic):
            raise ValueError("set either folder, or kafka_servers and kafka_topic")
        if self.refresh_minutes <= 0 or 60 % self.refresh_minutes:
            raise ValueError("refresh_minutes must divide an hour")


def load_settings(path: str) -> Settings:
    """Read settings from a JSON file; unknown or missing fields are an error."""
    with open(path, encoding="utf-8") as file:
        values = json.load(file)
    return Settings(**{**values, "keywords": tuple(values["keywords"])})


def _messages(spark: SparkSession, settings: Settings) -> DataFrame:
    if settings.folder:
        return read_files_stream(spark, settings.folder, RAW_MESSAGES)
    return read_kafka_stream(spark, settings.kafka_servers, settings.kafka_topic)


def _ingest(spark: SparkSession, settings: Settings, available_now: bool):
    archive, checkpoint = f"{settings.storage}/archive", f"{settings.storage}/_archive_checkpoint"
    return SJ.ingest(_messages(spark, settings), settings.topic, archive, checkpoint, available_now=available_now)


def last_due(settings: Settings, now: dt.datetime) -> dt.datetime:
    """The latest time at which a refresh was due."""
    step = settings.refresh_minutes * 60
    return dt.datetime.fromtimestamp(now.timestamp() // step * step, dt.timezone.utc)


def refresh_due(spark: SparkSession, settings: Settings, now: dt.datetime) -> int:
    """Make up for all refreshes that were due since the last one; returns the number of posts published."""
    progress, due = f"{settings.storage}/progress", last_due(settings, now)
    done = read_upserts(spark, progress, PROGRESS, ["job"]).where("job = 'refresh'").first()
    since = done and dt.datetime.fromtimestamp(done.done_until, dt.timezone.utc)
    if since and since >= due:
        return 0
    published = J.catch_up(
        spark,
        f"{settings.storage}/archive",
        f"{settings.storage}/published",
        f"{settings.storage}/index",
        MD.load_model(settings.model),
        WatchTerms(settings.topic, settings.keywords),
        due,
        since,
        settings.lookback_hours,
    )
    upsert(spark.createDataFrame([("refresh", int(due.timestamp()))], PROGRESS), progress, PROGRESS, ["job"])
    return published


def merge_due(spark: SparkSession, settings: Settings, now: dt.datetime) -> bool:
    """Merge the archive's small files if that has not been done on this UTC day; returns whether it was due."""
    progress, today = f"{settings.storage}/progress", int(now.timestamp()) // 86400 * 86400
    done = read_upserts(spark, progress, PROGRESS, ["job"]).where("job = 'merge'").first()
    if done and done.done_until >= today:
        return False
    AR.compact(spark, f"{settings.storage}/archive")
    upsert(spark.createDataFrame([("merge", today)], PROGRESS), progress, PROGRESS, ["job"])
    return True


def run_once(spark: SparkSession, settings: Settings, now: dt.datetime | None = None) -> int:
    """Archive all messages that are there, then do the refreshes and the daily merge that are due."""
    with SJ.recorded_batches(spark, SJ.INGEST_METRICS, f"{settings.storage}/batches"):
        SJ.run_to_end(_ingest(spark, settings, available_now=True))
    now = now or dt.datetime.now(dt.timezone.utc)
    published = refresh_due(spark, settings, now)
    merge_due(spark, settings, now)
    return published


def run_service(spark: SparkSession, settings: Settings) -> None:
    """Archive messages as they arrive, and refresh and merge files whenever due, until the ingest stream ends."""
    with SJ.recorded_batches(spark, SJ.INGEST_METRICS, f"{settings.storage}/batches"):
        ingest = _ingest(spark, settings, available_now=False)
        try:
            while ingest.isActive:
                step = settings.refresh_minutes * 60
                if ingest.awaitTermination(step - time.time() % step):
                    break
                now = dt.datetime.now(dt.timezone.utc)
                refresh_due(spark, settings, now)
                merge_due(spark, settings, now)
        finally:
            ingest.stop()
    if ingest.exception():
        raise ingest.exception()
