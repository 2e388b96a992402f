"""Remove lines that recur in many documents, and put the remaining lines together again.

Only functions of Spark SQL are used.  Lines are exploded as hashes of their normalised form, so
the text itself is shuffled once, when each document meets the positions of its dropped lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm.documents import read_documents, stored

ASCII_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def line_keys(text: Column) -> Column:
    """The lines of a text, stripped of ASCII white space at both ends and lower-cased."""
    return F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.trim(line, F.lit(ASCII_SPACE)))


def _digest(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("hash2")]


def repeated_lines(documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Hashes of the lines found in many documents, and the largest ``doc_id`` that holds each."""
    keys = documents.select("doc_id", F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key"))
    return (
        keys.where(F.char_length("key") >= min_chars)
        .select("doc_id", *_digest(F.col("key")))
        .groupBy("hash", "hash2")
        .agg(F.count_distinct(F.struct("doc_id")).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("hash", "hash2", "keeper")
    )


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Drop each line found in ``min_documents`` documents or more, except in the largest ``doc_id``.

    Lines end at a line feed and are compared without ASCII white space at the ends and without
    the case of A-Z.  Lines of fewer than ``min_chars`` characters always stay.  Returns the given
    columns with the new ``text``, and ``n_lines`` (before) and ``n_dropped``; columns of these names
    are replaced.

    A null text is one empty line and becomes empty.  Rows that share a ``doc_id`` count as one
    document, and those that share the largest all keep the line.  A null ``doc_id`` is smaller than any other.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = (
        texts.select("doc_id", "text_hash", F.posexplode(line_keys(F.col("text"))).alias("position", "key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "position", *_digest(F.col("key")))
    )
    # Stored, so that its size is known: it is sent to all tasks if small, and a line that is very common can be split if not.
    repeated = stored(repeated_lines(documents, min_chars, min_documents), "repeated-lines")
    dropped = (
        lines.join(repeated, ["hash", "hash2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
        .select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"), "positions")
    )
    others = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    given = documents.select(
        F.struct(*others).alias("given"), "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash")
    )
    joined = given.join(
        dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("text_hash") == F.col("dropped_hash")), "left"
    )
    split = F.split("text", "\n")
    # The outer transform holds the split text in a variable, so that it is not split again for each line.
    kept = F.transform(
        F.array(split),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("positions")), lambda at: F.get(lines, at)
            ),
            "\n",
        ),
    )[0]
    text = F.when(F.col("positions").isNull(), F.col("text")).otherwise(kept).alias("text")
    return joined.select(
        *[text if c == "text" else F.col("given")[c].alias(c) for c in documents.columns if c in {*others, "text"}],
        (F.char_length("text") - F.char_length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
        F.when(F.col("positions").isNull(), 0).otherwise(F.size("positions")).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a checksum of the text that stays."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
