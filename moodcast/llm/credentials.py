"""Find secrets in documents, and weak candidates by linking the parts of a credential.

Assigned secrets, access key ids and long hexadecimal strings are reported wherever they stand.
Other random-looking strings are weak candidates.  They are reported only if another part of a
credential lies close by: an identifier, such as a user name or an access key id, or the address of an
endpoint that they are not part of.  They meet in an interval join over bins of text positions.  Only functions of Spark SQL are used.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodcast.llm.documents import read_documents, stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: What is searched for: pattern, the group that must be long enough, and its least length.
#: Hexadecimal runs state their length in the pattern, which passes over the many short ones.
#: The first three kinds are always reported, in this order where spans start together.
PATTERNS = {
    "assign": (ASSIGNED, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]{16,}+", 0, 16),
    "weak": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])[A-Za-z0-9+/_-]++={0,2}",
        0,
        20,
    ),
    "identifier": (
        r"""(?i)\b(user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]+)""",
        2,
        2,
    ),
    "endpoint": (r"""(?i)\b[a-z][a-z0-9+.]{1,19}://[^\s"'<>]+""", 0, 8),
}
BASE = ("assign", "access", "hex")
#: A text must hold one of these strings for a match, which is quick to find out.
NEEDED = {"assign": ("=", ":"), "access": ("AKIA",), "identifier": ("=", ":"), "endpoint": ("://",)}
# Characters between a weak candidate and its identifier or endpoint, at most.
SCOPE = 300

_MARK, _OTHER = "\x01", "\x02"


def candidates(documents: DataFrame) -> DataFrame:
    """Every match of ``PATTERNS``: ``doc_id``, ``text_hash``, ``kind``, ``rank``, ``start`` and ``end`` in characters.

    Matches are put between marks, and the lengths of the pieces give their positions.
    """

    def pieces_of(kind: str, pattern: str) -> Column:
        pieces = F.split(F.regexp_replace("clean", F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}")), _MARK)
        needed = [F.contains(F.col("clean"), F.lit(part)) for part in NEEDED.get(kind, ())]
        return F.when(reduce(or_, needed), pieces) if needed else pieces

    found = [
        F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), pieces_of(kind, pattern).alias("pieces"))
        for rank, (kind, (pattern, _, _)) in enumerate(PATTERNS.items())
    ]
    pieces = (
        documents.where("text is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.replace("text", F.lit(_MARK), F.lit(_OTHER)).alias("clean"))
        .select("doc_id", "text_hash", F.explode(F.array(*found)).alias("found"))
        .where(F.size("found.pieces") > 1)
        .select("doc_id", "text_hash", "found.kind", "found.rank", F.posexplode("found.pieces").alias("number", "piece"))
    )
    long_enough = F.lit(False)
    for kind, (pattern, group, least) in PATTERNS.items():
        value = F.regexp_extract("piece", pattern, group) if group else F.col("piece")
        long_enough |= (F.col("kind") == kind) & (F.char_length(value) >= least)
    before = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("number")
    return (
        pieces.select(
            "doc_id",
            "text_hash",
            "kind",
            "rank",
            "number",
            F.char_length("piece").alias("length"),
            ((F.col("number") % 2 == 1) & long_enough).alias("valid"),
        )
        .distinct()
        .withColumn("end", F.sum("length").over(before))
        .where("valid")
        .select("doc_id", "text_hash", "kind", "rank", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def _near(spans: DataFrame, parts: DataFrame, scope: int, name: str) -> DataFrame:
    """The spans that have one of ``parts`` within ``scope`` characters, marked by a column ``name``.

    Parts are reduced to the first and last of each bin, which decide whether any lies in scope.
    """
    key = ["doc_id", "text_hash"]
    bins = parts.groupBy(*key, F.floor(F.col("start") / scope).alias("bin")).agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    bins = bins.select(F.col("doc_id").alias("part_id"), F.col("text_hash").alias("part_hash"), "bin", "first", "last")
    around = spans.withColumn("near_bin", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.floor(F.col("start") / scope) + d)))
    joined = around.join(
        bins,
        F.col("doc_id").eqNullSafe(F.col("part_id"))
        & (F.col("text_hash") == F.col("part_hash"))
        & (F.col("near_bin") == F.col("bin"))
        & (F.col("first") <= F.col("start") + scope)
        & (F.col("last") >= F.col("start") - scope),
    )
    return joined.select(*spans.columns).distinct().withColumn(name, F.lit(True))


def secret_spans(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """All reported secrets: the columns of ``candidates``, and ``has_endpoint`` for weak ones.

    Weak candidates that overlap another secret are left out, as are those without an
    identifier or endpoint within ``scope`` characters.  For a candidate inside an address, endpoints don't count.  A null text has no secrets.  Equal rows of ``documents``
    are searched once.
    """
    found = stored(candidates(documents), "secret-candidates")
    order = Window.partitionBy("doc_id", "text_hash").orderBy("start", "rank")
    base = F.col("rank") < len(BASE)
    apart = (
        found.where((F.col("rank") <= len(BASE)) | (F.col("kind") == "endpoint"))
        .withColumn("address_end", F.max(F.when(F.col("kind") == "endpoint", F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("reached", F.max(F.when(base, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("next", F.min(F.when(base, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing)))
        .where(
            (F.col("kind") == "weak")
            & (F.coalesce("reached", F.lit(0)) <= F.col("start"))
            & (F.col("end") <= F.coalesce("next", F.col("end")))
        )
        .select(*found.columns, (F.coalesce("address_end", F.lit(0)) > F.col("start")).alias("in_address"))
    )
    identified = _near(apart, found.where("kind in ('identifier', 'access')"), scope, "identified")
    with_endpoint = _near(apart, found.where("kind = 'endpoint'"), scope, "has_endpoint")
    weak = (
        identified.unionByName(with_endpoint, allowMissingColumns=True)
        .groupBy(*apart.columns)
        .agg(F.max("identified").alias("identified"), F.max("has_endpoint").alias("has_endpoint"))
        .where("identified or (has_endpoint and not in_address)")
    )
    return found.where(base).withColumn("has_endpoint", F.lit(None).cast("boolean")).unionByName(
        weak.select(*found.columns, F.coalesce("has_endpoint", F.lit(False)).alias("has_endpoint"))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document in the documents table: counts, a checksum of the certain ones, and all spans."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    span = F.struct("start", "rank", F.concat_ws(":", "kind", "start", "end").alias("name"))
    base = F.col("rank") < len(BASE)
    per_document = (
        secret_spans(documents)
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
        .agg(
            *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE],
            F.array_sort(F.collect_list(F.when(base, span))).alias("base"),
            F.array_sort(F.collect_list(span)).alias("spans"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))

    def names(spans: str) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: s["name"]), ","), F.lit(""))

    return (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"))
        .join(per_document, same, "left")
        .select(
            "doc_id",
            *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in BASE],
            F.sha2(names("base"), 256).alias("base_sha256"),
            names("spans").alias("spans"),
        )
    )
