"""Passages of benchmark items inside training documents.

Winnowing picks, among each six consecutive five-word hashes, the smallest. Two
texts that share ten consecutive words share such a run and so its pick. Picks
find the documents worth a closer look, whose ten-word windows are then matched
one by one, which extends each hit to the whole shared span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcounts.llm.columns import fold_ascii, gram_hashes, split_words
from logcounts.llm.work import stored
from logcounts.operators.joins import broadcast_if_small

# Everything but ASCII letters and digits and characters beyond ASCII separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WINDOW_WORDS = 10
GRAM_WORDS = 5


def _words(text: str) -> Column:
    return split_words(fold_ascii(F.col(text)), BETWEEN_WORDS)


def picks(grams: str, run: int) -> Column:
    """Distinct smallest hashes among each ``run`` consecutive ones of column ``grams``."""
    array = F.col(grams)
    starts = F.sequence(F.lit(1), F.greatest(F.size(array) - run + 1, F.lit(1)))
    return F.array_distinct(F.when(F.size(array) >= run, F.transform(
        starts, lambda i: F.array_min(F.slice(array, i, run)))).otherwise(F.array().cast("array<bigint>")))


def _windows(words: str, size: int) -> Column:
    """``(start, size, first, second)`` of each window: its place and two independent hashes."""
    array = F.col(words)
    last = F.size(array) - size
    found = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
        i.alias("start"), F.lit(size).alias("size"),
        F.xxhash64(*[F.get(array, i + j) for j in range(size)]).alias("first"),
        F.xxhash64(F.lit(size), *[F.get(array, i + j) for j in reversed(range(size))]).alias("second")))
    empty = F.array().cast("array<struct<start:int,size:int,first:bigint,second:bigint>>")
    return F.when(last >= 0, found).otherwise(empty)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items.

    Words are runs of letters and digits, A-Z in lower case. A window is ten
    consecutive words of an item, or all words of a shorter item. A document word
    inside any occurrence of a window is hit. Columns: ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items`` (items with a window in the document), ``items_sha256``
    (of their ids as text, sorted, comma-joined) and ``contaminated``.

    Null or empty texts have no words and no hits. Rows that share a ``doc_id``
    count as one document: the largest ``n_words`` and the hits of all. An item
    without an id marks words but is not listed. Other columns are not read.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where("size(words) > 0")
    items = stored(items, "items").withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    short = [r[0] for r in items.where(F.col("size") < WINDOW_WORDS).select("size").distinct().collect()]

    run = WINDOW_WORDS - GRAM_WORDS + 1
    full = items.where(F.col("size") == WINDOW_WORDS).select(gram_hashes("words", GRAM_WORDS).alias("grams"))
    marks = full.select(F.explode(picks("grams", run)).alias("mark"))
    windows = items.where(F.col("size") == WINDOW_WORDS).select(
        "item_id", F.explode(_windows("words", WINDOW_WORDS)).alias("w"))
    for size in short:
        few = items.where(F.col("size") == size)
        marks = marks.union(few.select(F.explode(gram_hashes("words", size))))
        windows = windows.union(few.select("item_id", F.explode(_windows("words", size))))
    marks = broadcast_if_small(stored(marks.distinct().withColumn("marked", F.lit(True)), "marks"))
    windows = broadcast_if_small(stored(
        windows.groupBy("w.size", "w.first", "w.second").agg(F.collect_set("item_id").alias("items")), "windows"))

    worded = docs.select("doc_id", _words("text").alias("words"))
    worded = worded.select("doc_id", "words", gram_hashes("words", GRAM_WORDS).alias("grams"))
    found = picks("grams", run)
    if short:
        found = F.array_distinct(F.concat(found, *[gram_hashes("words", size) for size in short]))
    scanned = worded.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found"))
    scanned = (scanned.select("doc_id", "n_words", F.explode_outer("found").alias("mark")).join(marks, "mark", "left")
               .groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.max("marked").alias("marked")))
    scanned = stored(scanned, "scanned-documents")

    suspects = broadcast_if_small(scanned.where("marked").select("doc_id"))
    again = docs.select("doc_id", "text").join(suspects, "doc_id", "left_semi").select("doc_id", _words("text").alias("words"))
    every = F.concat(*[_windows("words", size) for size in [WINDOW_WORDS, *short]])
    hits = (again.select("doc_id", F.explode(every).alias("w")).select("doc_id", "w.*")
            .join(windows, ["size", "first", "second"]).select("doc_id", "start", (F.col("start") + F.col("size")).alias("stop"), "items"))
    earlier = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
    hits = (hits.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("doc_id")
            .agg(F.sum("fresh").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))

    listed = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<bigint>")), lambda i: i.cast("string")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return scanned.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
