"""Time helpers and the SQL form of the refresh selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from moodcast.functions import times as TM

UTC = dt.timezone.utc


def test_floor_hour_and_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 9, 21, 14, 59, tzinfo=UTC),)], "t timestamp")
    r = df.select(
        TM.floor_hour(F.col("t")).alias("h"),
        TM.floor_hour(F.col("t"), "Asia/Kolkata").alias("h_ist"),
        TM.hour_epoch(F.col("t")).alias("e"),
        TM.range_label(TM.hour_epoch(F.col("t"))).alias("l"),
        TM.format_iso_utc(TM.floor_minute(F.col("t"))).alias("iso"),
    ).first()
    assert r.h.astimezone(UTC) == dt.datetime(2026, 3, 9, 21, tzinfo=UTC)
    assert r.h_ist.astimezone(UTC) == dt.datetime(2026, 3, 9, 20, 30, tzinfo=UTC)
    assert r.e == 1773090000 and r.l == "09-Mar-2026 09:00PM"
    assert r.iso == "2026-03-09T21:14:00+00:00"


def test_unknown_width_is_rejected():
    import pytest

    with pytest.raises(ValueError):
        TM.bucket_width_seconds("2h")
