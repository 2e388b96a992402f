"""Payload and CSV parsing of unusual input; all input is made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodcast.functions import csvline, payload, times


def test_payload_must_be_one_object(spark):
    texts = ['{"text":"a"}', '{"text":"a"} trailing', '{"text":"a","text":"b"}', '{"text":"a"},{}', "", '{"text":', ' {"text":"a"} ']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    value = payload.parse_payload(F.col("t"))
    got = [r.ok for r in df.select("i", payload.is_object(value, F.col("t")).alias("ok")).orderBy("i").collect()]
    assert got == [True, False, True, False, False, False, True]


def test_csv_fields_keep_empty_first_field_and_tail(spark):
    lines = {",1,o,body": ["", "1", "o", "body"], '"x"tail,2': ["xtail", "2"], '"a,""b""",c': ['a,"b"', "c"], "": [""], '"open,1': ["open,1"]}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    fields = F.transform(csvline.csv_fields(F.col("line")), csvline.unquote)
    assert {r.line: r.f for r in df.select("line", fields.alias("f")).collect()} == lines


def test_utc_text_in_a_zone_with_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1793514600,)], "s long").select(times.format_iso_utc(F.timestamp_seconds("s")).alias("t"))
        assert df.first().t.startswith("2026-11-01T06:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
