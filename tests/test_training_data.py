"""Training-line parsing, header removal, keyed sampling and splitting."""

from __future__ import annotations

import csv
import hashlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from moodcast.functions.csvline import csv_field, csv_fields
from moodcast.plans import queries as Q
from tests.helpers import rows_of, same_multiset
from tests.test_text import scanned_clean


def python_fields(line: str) -> list[str]:
    return next(csv.reader([line])) if line else []


def test_csv_fields_golden(spark):
    # made-up lines covering quoting rules
    lines = ['1,1,a,"x, y"', '2,"1",b,"say ""hi"""', '3,1,c,back\\slash', '4,1,d,', '5,0,e', '6,1,f,"open, to end', ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    got = df.select("i", csv_fields(F.col("line")).alias("f")).orderBy("i").collect()
    parsed = [[r for r in row.f] for row in got]
    assert [len(p) for p in parsed] == [4, 4, 4, 4, 3, 4, 1]
    bodies = df.select("i", csv_field(csv_fields(F.col("line")), 3).alias("b")).orderBy("i").collect()
    assert [r.b for r in bodies] == ["x, y", 'say "hi"', "back\\slash", "", None, "open, to end", None]
    labels = df.select("i", csv_field(csv_fields(F.col("line")), 1).alias("b")).orderBy("i").collect()
    assert labels[1].b == "1"


def _python_rows(path, header, label_at, text_at, min_fields, labels, first_line=False):
    lines = pq.read_table(path).to_pylist()
    if first_line:
        header = min(lines, key=lambda r: r["line_no"])["line"]
    out = []
    for r in lines:
        if r["line"] == header:
            continue
        f = python_fields(r["line"])
        if len(f) < min_fields or f[label_at] not in labels:
            continue
        out.append((r["line_no"], int(f[label_at]), scanned_clean(f[text_at])))
    return out


def test_binary_rows_match_python_csv(spark, odd):
    want = _python_rows(f"{odd}/training_lines.parquet", "row_id,mood,origin,body", 1, 3, 4, ("0", "1"))
    ok, a, b = same_multiset(rows_of(Q.training_rows_binary(spark, odd)), want)
    assert ok, (a, b)


def test_polarity_rows_match_python_csv(spark, odd):
    want = _python_rows(f"{odd}/polarity_lines.parquet", None, 0, 5, 6, ("0", "2", "4"), first_line=True)
    ok, a, b = same_multiset(rows_of(Q.training_rows_polarity(spark, odd)), want)
    assert ok, (a, b)


def test_drop_header_lines(spark, odd):
    lines = pq.read_table(f"{odd}/training_lines.parquet").to_pylist()
    first = min(lines, key=lambda r: r["line_no"])["line"]
    got = rows_of(Q.drop_header_lines(spark, odd))
    assert len(got) == len(lines) - sum(r["line"] == first for r in lines)


def _unit(line_no: int) -> float:
    return int(hashlib.md5(f"1291:{line_no}".encode()).hexdigest()[:8], 16) / 2**32


def test_split_is_keyed(spark, sf001):
    rows = Q.split_training_rows(spark, sf001).collect()
    for r in rows:
        assert r.split == ("train" if _unit(r.line_no) < 0.6 else "test")


def test_sample_keeps_smallest_units(spark, sf001):
    from moodcast.operators import training_data as TD

    rows = Q.training_rows_binary(spark, sf001)
    n = 300
    got = TD.keyed_sample(rows, n).collect()
    units = sorted((_unit(r.line_no), r.line_no) for r in rows.collect())
    assert sorted(r.line_no for r in got) == sorted(ln for _, ln in units[:n])
    for r in got:
        assert abs(r.u - _unit(r.line_no)) < 1e-12


def test_random_sample_is_exact_and_repeatable(spark, sf001):
    from moodcast.operators import training_data as TD

    rows = Q.training_rows_binary(spark, sf001)
    a = sorted(r.line_no for r in TD.random_sample(rows, 500, 7).collect())
    b = sorted(r.line_no for r in TD.random_sample(rows.repartition(3), 500, 7).collect())
    assert len(a) == 500 and a == b and len(set(a)) == 500


def test_hash_terms_sum_to_word_counts(spark, sf0001):
    counts = {r.line_no: r.c for r in Q.hash_terms(spark, sf0001).groupBy("line_no").agg(F.sum("count").alias("c")).collect()}
    words = {r.line_no: len(r.base_words) for r in Q.remove_stop_words(spark, sf0001).collect()}
    assert counts == {k: float(v) for k, v in words.items() if v}
