"""Document fingerprints: the smallest hashes of a text's shingles.

A fingerprint (bottom-k sketch) is the sorted array of the ``k`` smallest distinct
64-bit hashes of the text's five-word shingles; a shorter array holds them all.
The fingerprint of a whole follows from those of its parts (:func:`merged`), and
two fingerprints estimate how alike their texts are. All of it is Spark SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcounts.llm.columns import gram_hashes, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Rows that one window group should hold, and the most groups; beyond that groups grow.
GROUP_ROWS, MAX_GROUPS, STEP = 2_000, 10_000, 100


def smallest(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct hashes, sorted."""
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, k)


def fingerprint(words: str, k: int = SKETCH_SIZE) -> Column:
    """Fingerprint of the word array in column ``words``; no words give an empty one."""
    return smallest(gram_hashes(words, SHINGLE_WORDS, whole_if_shorter=True), k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Fingerprint of the union of what ``a`` and ``b`` were made from."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated intersection over union of two shingle sets, 0 to 1; two empty sets give 1."""
    union = F.size(merged(a, b, k))
    common = F.size(F.array_intersect(merged(a, b, k), F.array_intersect(a, b)))
    return F.when(union == 0, 1.0).otherwise(common / F.greatest(union, F.lit(1)))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the fingerprint holds them all."""
    share = (F.element_at(sketch, k).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has, 0 to 1; an empty ``a`` gives 1."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    size = distinct_shingles(a, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / F.greatest(size, F.lit(1.0))))


def as_text(sketch: Column) -> Column:
    """The fingerprint's hashes as 16 hex digits each."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _group_starts(docs: DataFrame, position: Column) -> list[int]:
    """Ids that split ``docs`` into groups of about equal size, ascending, each one in the table."""
    rows = docs.count()
    if not rows:
        return []
    groups = min(MAX_GROUPS, -(-rows // GROUP_ROWS))
    shares = [i / groups for i in range(1, groups)] or [0.5]
    found = docs.select(position.alias("at")).agg(
        F.min("at"), F.percentile_approx("at", shares, max(10_000, 20 * groups))).first()
    return sorted({found[0], *(found[1] if groups > 1 else [])})


def with_next(docs: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value in the row that follows by ascending id.

    The last row is followed by the first. Rows without an id come first. Ids are
    split into ranges of about equal size; each range also gets the first row of
    the next one, so no task sees more than its range.
    """
    position = F.coalesce(F.col(id_column), F.lit(-(2**63)))
    starts = _group_starts(docs, position)
    if not starts:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    every = F.array(*[F.lit(s) for s in starts])
    coarse = F.array(*[F.lit(s) for s in starts[::STEP]])
    block = F.size(F.filter(coarse, lambda s: s <= position)) - 1
    group = block * STEP + F.size(F.filter(F.slice(every, block * STEP + 1, STEP), lambda s: s <= position)) - 1
    first = F.get(every, group) == position
    before = F.pmod(group - 1, F.lit(len(starts)))
    placed = docs.withColumn("group", group).withColumn(
        "place", F.explode(F.when(first, F.array(F.struct(F.col("group").alias("group"), F.lit(0).alias("guest")),
                                                 F.struct(before.alias("group"), F.lit(1).alias("guest"))))
                           .otherwise(F.array(F.struct(F.col("group").alias("group"), F.lit(0).alias("guest"))))))
    order = Window.partitionBy("place.group").orderBy("place.guest", F.col(id_column).asc_nulls_first())
    return (placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("place.guest = 0").drop("group", "place"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited version of it, and compare them.

    The edited text has its last ``floor(n_chars / 2)`` characters replaced by the
    first as many of the next document's (by ``doc_id``; the first follows the
    last). Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (resemblance to the
    edited text and to the next document), ``shingles`` (estimated distinct ones)
    and ``kept_share`` (containment of the text in its edited version).

    A null text counts as empty. Texts without words have an empty fingerprint.
    Rows that share an id are separate rows in no fixed order. A single row is
    its own next document. Other columns are not read.
    """
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = base.withColumn("words", split_words(F.lower("text"), r"\s+"))
    printed = words.select("doc_id", "text", fingerprint("words").alias("sketch"))
    paired = with_next(printed, "doc_id", ["text", "sketch"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    edited = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), "sketch", "next_sketch",
                           edited.alias("edited"))
    edited = edited.select("doc_id", "n_chars", "sketch", "next_sketch", F.sha2("edited", 256).alias("edited_sha256"),
                           split_words(F.lower("edited"), r"\s+").alias("words"))
    edited = edited.select("doc_id", "n_chars", "edited_sha256", "sketch", "next_sketch",
                           fingerprint("words").alias("edited_sketch"))
    sketch, other = F.col("sketch"), F.col("edited_sketch")
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", as_text(sketch).alias("fingerprint"),
        as_text(other).alias("edited_fingerprint"), resemblance(sketch, other).alias("near_edited"),
        resemblance(sketch, F.col("next_sketch")).alias("near_next"),
        distinct_shingles(sketch).alias("shingles"), containment(sketch, other).alias("kept_share"))
