"""From raw documents to token ids for language-model training.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over all documents
that the stage before it kept. All but the last return the columns of ``documents``.
:func:`run` writes each stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcounts.llm.byte_bpe import encode_documents, rank_path
from logcounts.llm.contamination import contaminated_documents
from logcounts.llm.language import predict_by_others
from logcounts.llm.near_duplicates import near_duplicate_groups
from logcounts.llm.secret_scan import scan_secrets
from logcounts.llm.work import fresh_name, stored
from logcounts.operators.joins import broadcast_if_small
from logcounts.sources.tables import table_path

# Documents that score less than this share of what the median document does are taken for noise.
LEAST_LANGUAGE_SCORE = 0.3

# Documents that share this much of their passages are copies of each other.
NEAR_DUPLICATE_PERCENT = 80


def _with_row_keys(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with a key for each row, stored so that it never changes."""
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in none of the languages that ``lang`` names.

    What counts is how many of its n-grams other documents of a language have, compared
    with the median document. A document's own label is no help to it. If no document
    has a label, all stay.
    """
    row = fresh_name(docs, "row")
    keyed = _with_row_keys(docs, row)
    judged = predict_by_others(keyed, [row], ("language", "language_score"))
    if judged is None:
        return docs
    judged = stored(judged, "judged-languages")
    median = judged.where("language <> 'und'").agg(F.percentile_approx("language_score", 0.5)).first()[0]
    noise = (F.col("language") == "und") | (F.col("language_score") < LEAST_LANGUAGE_SCORE * (median or 0.0))
    dropped = broadcast_if_small(judged.where(noise).select(row))
    return keyed.join(dropped, row, "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    Rows are told apart even if they share an id or have none. A row without an id
    stays only if no row of its group has one.
    """
    row = fresh_name(docs, "row")
    keyed = _with_row_keys(docs, row)
    groups = near_duplicate_groups(keyed, row, NEAR_DUPLICATE_PERCENT).select(F.col(row).alias("row"), "component_id")
    ids = keyed.select(F.col(row).alias("row"), "doc_id")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row").alias("place")
    members = stored(groups.join(ids, "row").select("component_id", place), "group-members")
    first = (members.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
             .where("rows > 1").select("component_id", F.col("first.row").alias("first")))
    others = (members.join(broadcast_if_small(stored(first, "first-of-groups")), "component_id")
              .where("place.row <> first").select(F.col("place.row").alias(row)))
    return keyed.join(broadcast_if_small(stored(others, "dropped-rows")), row, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one.

    Each row is judged by its own text, also if it has no id or shares one.
    """
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    row = fresh_name(docs, "row")
    keyed = _with_row_keys(docs, row)
    judged = contaminated_documents(keyed.select(F.col(row).alias("doc_id"), "text"), benchmark)
    found = stored(judged.where("contaminated").select(F.col("doc_id").alias(row)), "contaminated-rows")
    return keyed.join(broadcast_if_small(found), row, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the text by a mask and bring ``n_chars`` up to date."""
    others = [c for c in docs.columns if c != "text"]
    kept = {c: f"kept {c}" for c in others}  # so that no column clashes with those added
    masked = scan_secrets(docs.withColumnsRenamed(kept), keep=list(kept.values()), clean_text="clean text")
    new = {c: F.col(f"`{name}`") for c, name in kept.items()} | {"text": F.col("clean text")}
    if "n_chars" in new:
        new["n_chars"] = F.when(F.col("spans") != "", F.length("clean text")).otherwise(new["n_chars"])
    return masked.select([new[c].cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``n_tokens``, ``ids`` and digests of ids and decoded text."""
    return encode_documents(docs, rank_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret masking", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``; the token ids of what is kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
