"""Labelled CSV lines to training rows, plus repeatable sampling and splitting.

Lines are parsed one by one with native expressions (``functions.csvline``), so a file of
any size is parsed in parallel with no Python worker.  Sampling and splitting use a keyed
hash of ``line_no``: results do not depend on partitioning, file order or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.functions.csvline import csv_field, csv_fields
from moodcast.functions.text import clean_text, squeeze_whitespace

# Header of the binary-labelled training files.
BINARY_HEADER = "row_id,mood,origin,body"
BINARY_LABELS = ("0", "1")
POLARITY_LABELS = ("0", "2", "4")


def first_line(lines: DataFrame) -> DataFrame:
    """The line with the smallest ``line_no``, as a one-row frame with column ``header``."""
    return lines.agg(F.min_by("line", "line_no").alias("header"))


def drop_lines_equal_to(lines: DataFrame, header: DataFrame | str) -> DataFrame:
    """Drop every line exactly equal to the header, wherever it recurs.

    ``header`` is a literal, or a one-row frame from ``first_line``; the one row is
    broadcast, so the anti-join moves no line across the network.
    """
    if isinstance(header, str):
        return lines.where(F.col("line") != F.lit(header))
    return lines.join(F.broadcast(header), lines["line"] == header["header"], "left_anti")


def parse_labelled_lines(
    lines: DataFrame,
    label_field: int,
    text_field: int,
    min_fields: int,
    labels: tuple[str, ...],
) -> DataFrame:
    """Split lines into fields and test them.

    Output columns: ``file_name``, ``line_no``, ``line``, ``n_fields``, ``label_text``, ``body`` and
    ``reason`` ('ok', 'too_few_fields' or 'bad_label').
    """
    # A generator makes the fields, so that later filters and columns read them instead of splitting the line again.
    split = lines.select("file_name", "line_no", "line", F.explode(F.array(csv_fields(F.col("line")))).alias("fields"))
    fields = F.col("fields")
    parsed = split.select(
        "file_name",
        "line_no",
        "line",
        F.size(fields).alias("n_fields"),
        csv_field(fields, label_field).alias("label_text"),
        csv_field(fields, text_field).alias("body"),
    )
    reason = (
        F.when(F.col("n_fields") < min_fields, "too_few_fields")
        .when(~F.coalesce(F.col("label_text").isin(*labels), F.lit(False)), "bad_label")
        .otherwise("ok")
    )
    return parsed.withColumn("reason", reason)


def training_rows_from(parsed: DataFrame, cleaner=clean_text) -> DataFrame:
    """Kept lines as ``line_no``, integer ``label`` and cleaned ``sentence`` (empty stays empty)."""
    return parsed.where(F.col("reason") == "ok").select(
        "line_no",
        F.col("label_text").cast("int").alias("label"),
        cleaner(F.coalesce(F.col("body"), F.lit(""))).alias("sentence"),
    )


def binary_lines(lines: DataFrame) -> DataFrame:
    """Binary-labelled lines with reasons, header lines removed."""
    return parse_labelled_lines(drop_lines_equal_to(lines, BINARY_HEADER), 1, 3, 4, BINARY_LABELS)


def polarity_lines(lines: DataFrame) -> DataFrame:
    """Three-class lines with reasons; every copy of the first line is removed (no header)."""
    return parse_labelled_lines(drop_lines_equal_to(lines, first_line(lines)), 0, 5, 6, POLARITY_LABELS)


def binary_training_rows(lines: DataFrame, cleaner=clean_text) -> DataFrame:
    """``line_no``, ``label`` (0/1) and ``sentence`` (cleaned fourth field)."""
    return training_rows_from(binary_lines(lines), cleaner)


def polarity_training_rows(lines: DataFrame, cleaner=clean_text) -> DataFrame:
    """``line_no``, ``label`` (0/2/4) and ``sentence`` (cleaned sixth field)."""
    return training_rows_from(polarity_lines(lines), cleaner)


def squeezed_binary_rows(lines: DataFrame) -> DataFrame:
    """Binary rows whose sentence only has white space squeezed (no other cleaning)."""
    return binary_training_rows(lines, cleaner=squeeze_whitespace)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that failed a test, with their reason, for the quarantine table."""
    return parsed.where(F.col("reason") != "ok").select("file_name", "line_no", "line", "reason")


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines per file and reason."""
    return quarantined.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------------------------------
# Keyed sampling and splitting
# ---------------------------------------------------------------------------------------


def md5_unit(salt: str, key: Column) -> Column:
    """First 8 hex digits of md5('<salt>:<key>') as an unsigned integer over 2^32, in [0, 1)."""
    digest = F.substring(F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string"))), 1, 8)
    return F.conv(digest, 16, 10).cast("double") / F.lit(float(1 << 32))


def hash_unit(seed: int, key: Column, purpose: str) -> Column:
    """A fast uniform value in [0, 1) from a 64-bit hash of (purpose, seed, key).

    ``purpose`` keeps draws for different uses independent under one seed: a sample and a
    split of that sample must not read the same value.
    """
    h = F.xxhash64(F.lit(purpose), F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def smallest_by(df: DataFrame, n: int, u: str = "u", tie: str = "line_no", slack: float = 1.25) -> DataFrame:
    """The ``n`` rows with the smallest ``u`` (ties by smaller ``tie``), or all rows if fewer.

    A top-n sort would end in one task holding n rows from every partition.  Instead the
    rows are first thinned by a threshold on ``u`` sized from the row count, and the exact
    cut-off pair is found on the thinned rows; the final filter keeps the sample partitioned.
    """
    total = df.count()
    if total <= n:
        return df
    threshold = min(1.0, slack * n / total)
    while True:
        thin = df.where(F.col(u) < F.lit(threshold))
        if threshold >= 1.0 or thin.count() >= n:
            break
        threshold = min(1.0, threshold * 2)
    cut = thin.orderBy(F.col(u), F.col(tie)).limit(n).agg(F.max(F.struct(F.col(u), F.col(tie))).alias("c")).first().c
    cu, ct = cut[0], cut[1]
    return thin.where((F.col(u) < F.lit(cu)) | ((F.col(u) == F.lit(cu)) & (F.col(tie) <= F.lit(ct))))


def keyed_sample(rows: DataFrame, n: int, salt: str = "1291", key: str = "line_no") -> DataFrame:
    """At most ``n`` rows chosen by the smallest md5 unit of the key; adds column ``u``."""
    return smallest_by(rows.withColumn("u", md5_unit(salt, F.col(key))), n, "u", key)


def random_sample(rows: DataFrame, n: int, seed: int, key: str = "line_no") -> DataFrame:
    """A uniform sample of exactly min(n, rows) rows, repeatable for a seed.

    Every row gets a seeded hash value; the n smallest are kept.  Each subset of size n is
    equally likely as long as the hash behaves as a random function of the key.
    """
    tagged = rows.withColumn("_r", hash_unit(seed, F.col(key), "sample"))
    return smallest_by(tagged, n, "_r", key).drop("_r")


def keyed_split(rows: DataFrame, train_share: float = 0.6, salt: str = "1291", key: str = "line_no") -> DataFrame:
    """Add ``split``: 'train' when the md5 unit of the key is below ``train_share``, else 'test'."""
    return rows.withColumn(
        "split", F.when(md5_unit(salt, F.col(key)) < F.lit(train_share), "train").otherwise("test")
    )


def seeded_split(rows: DataFrame, weights: tuple[float, float], seed: int, key: str = "line_no"):
    """Two frames split by a seeded hash of the key, in about the given proportions."""
    share = weights[0] / (weights[0] + weights[1])
    u = hash_unit(seed, F.col(key), "split")
    return rows.where(u < F.lit(share)), rows.where(u >= F.lit(share))
