"""Quality rules whose thresholds adapt to each language and source.

Every document is measured once.  Mergeable quantile sketches of the measures then give the usual
range for each language and source, and documents far outside their own range are rejected.
The fewer documents a group has, the more its range leans on that of its language, and a small
language's on that of all documents.  Only functions of Spark SQL are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm.documents import read_documents, stored

# A wider group's range counts as much as this many documents of the group itself.
WIDER_WEIGHT = 50
# A document is rejected if it lies this many quartile distances beyond the middle half.
REACH = 3.0
# For each adaptive measure, the least quartile distance to assume.  Where nearly all documents
# are equal in a measure, small deviations from that are then still usual.
MEASURES = {"symbol_share": 0.02, "repeat_share": 0.12, "dup_line_share": 0.15, "mean_word_chars": 0.5}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def _repeat_positions(windows: Column) -> Column:
    """Positions of the windows that occur more than once, in ascending order."""
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return _with(
        ranked,
        lambda a: F.sort_array(
            F.transform(
                F.filter(
                    a,
                    lambda x, i: (x["hash"] == F.get(a, i - 1)["hash"]) | (x["hash"] == F.get(a, i + 1)["hash"]),
                ),
                lambda x: x["at"],
            )
        ),
    )


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that the text has more than once."""

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("count"), F.lit(0).alias("reach"))
        return F.aggregate(
            at,
            start,
            lambda a, p: F.struct(
                (a["count"] + p + size - F.greatest(p, a["reach"])).alias("count"), (p + size).alias("reach")
            ),
            lambda a: a["count"],
        )

    windows = _with(
        words,
        lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])),
    )
    counted = _with(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(_repeat_positions(h)))
    )
    return F.when(F.size(words) <= size, F.lit(0)).otherwise(counted)


def measured(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each document, with its keys ``doc_id``, ``text_hash``, ``lang`` and ``source``."""
    text = F.coalesce("text", F.lit(""))
    # Generated, so that the text is split once for all measures.
    split = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "lang",
        "source",
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\x0c\r")) != "").alias("lines"),
        F.explode(F.array(F.array_remove(F.split(text, "[ \\t-\\r]+"), ""))).alias("words"),
    )
    counts = split.select(
        "doc_id",
        "text_hash",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    return counts.withColumns(
        {
            "symbol_share": F.try_divide("n_symbols", "word_chars"),
            "repeat_share": F.try_divide("n_repeat_words", "n_words"),
            "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
            "mean_word_chars": F.try_divide("word_chars", "n_words"),
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        }
    )


def _range(sketch: Column, least: float) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    reach = REACH * F.greatest(high - low, F.lit(least))
    return F.struct((low - reach).alias("low"), (high + reach).alias("high"))


def _blended(documents: Column, own: Column, wider: Column) -> Column:
    """A group's own ranges and those of a wider group, weighted by how many documents the group has."""
    share = documents / (documents + WIDER_WEIGHT)

    def blend(m: str, end: str) -> Column:
        return (share * own[m][end] + (1 - share) * wider[m][end]).alias(end)

    return F.struct(*[F.struct(blend(m, "low"), blend(m, "high")).alias(m) for m in MEASURES])


def adaptive_ranges(measures: DataFrame) -> DataFrame:
    """The usual range of each measure, one row for each language and source."""
    groups = stored(
        measures.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("documents"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]),
        "quality-sketches",
    )
    merged = [F.sum("documents").alias("documents"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]

    def ranges(sketches: DataFrame) -> DataFrame:
        return sketches.select(
            *[c for c in ("lang", "source") if c in sketches.columns],
            "documents",
            F.struct(*[_range(F.col(m), least).alias(m) for m, least in MEASURES.items()]).alias("ranges"),
        )

    overall = ranges(groups.agg(*merged).where("documents > 0")).first()
    if overall is None:
        return ranges(groups).drop("documents")
    of_all = F.struct(*[F.struct(*[F.lit(overall.ranges[m][e]).alias(e) for e in ("low", "high")]).alias(m) for m in MEASURES])
    languages = ranges(groups.groupBy("lang").agg(*merged)).select(
        F.col("lang").alias("language"), _blended(F.col("documents"), F.col("ranges"), of_all).alias("of_language")
    )
    return (
        ranges(groups)
        .join(languages, F.col("lang").eqNullSafe(F.col("language")))
        .select("lang", "source", _blended(F.col("documents"), F.col("ranges"), F.col("of_language")).alias("ranges"))
    )


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns the columns of ``measured`` and ``kept``, one row for each row of ``documents``.
    ``base_failed`` marks documents with fewer than 50 words, or with more than half of their words
    in repeated passages; they are never kept and don't shape the thresholds.  The others are kept
    if all measures of ``MEASURES`` lie in the usual range of their language and source.

    A null text has no words.  A null language or source is a group like any other.
    """
    measures = stored(measured(documents), "quality-measures")
    ranges = adaptive_ranges(measures).select(F.col("lang").alias("range_lang"), F.col("source").alias("range_source"), "ranges")
    joined = measures.join(
        ranges, F.col("lang").eqNullSafe(F.col("range_lang")) & F.col("source").eqNullSafe(F.col("range_source")), "left"
    )
    usual = F.lit(True)
    for m in MEASURES:
        limits = F.col("ranges")[m]
        usual &= F.col(m).between(limits["low"], limits["high"])
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(True))
    return joined.select(*measures.columns, kept.alias("kept"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that ``quality_verdicts`` keeps, with all their columns."""
    kept = quality_verdicts(documents).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    same = documents["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(documents["text"]) == kept["kept_hash"])
    return documents.join(kept, same, "left_semi")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document in the documents table, and the verdict."""
    return quality_verdicts(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
