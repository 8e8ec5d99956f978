"""Corpus jobs over the tables ``documents``, ``benchmark``, ``labels`` and ``pages``
of a folder, each ``(spark, data_dir) -> DataFrame`` with the operators' own settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcounts.llm.byte_bpe import encode_documents, rank_path
from logcounts.llm.contamination import contaminated_documents
from logcounts.llm.fingerprints import fingerprint_edits
from logcounts.llm.language import identify_languages
from logcounts.llm.licenses import scan_licenses
from logcounts.llm.near_duplicates import near_duplicate_groups
from logcounts.llm.page_text import main_text
from logcounts.llm.quality import score_quality
from logcounts.llm.secret_scan import scan_secrets
from logcounts.llm.simhash_groups import simhash_groups
from logcounts.llm.suffix_tree_lm import score_documents
from logcounts.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens, access keys and random strings in each document."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and which one of a group to keep."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the byte-level vocabulary in TOKENIZER_DIR and decode it again."""
    return encode_documents(_table(spark, data_dir, "documents"), rank_path(), digests_only=True)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models of the training part of the documents."""
    return score_documents(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from those with a known one."""
    return identify_languages(_table(spark, data_dir, "documents"))


def simhash_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of close fingerprints."""
    return simhash_groups(_table(spark, data_dir, "documents"))
