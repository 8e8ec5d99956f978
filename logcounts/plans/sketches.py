"""Approximate word statistics in bounded memory.

The estimates are checked against exact counts in the tests rather than
stated as SQL, since their values depend on hashing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcounts.functions.time import bucket_start
from logcounts.operators import sketches as sk
from logcounts.operators import words as w
from logcounts.plans.words import record_words
from logcounts.session import stored
from logcounts.sources import tables


def approx_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimate for every word: never under, over by at most 0.05% of
    all tokens for all but a small share of words."""
    return sk.approx_counts(record_words(spark, data_dir), eps=0.0005, depth=5)


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word holding at least 0.1% of all token occurrences."""
    return sk.heavy_hitters(record_words(spark, data_dir), share=0.001)


def _landed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every landed row. Copies of a record add no new word and keep
    its arrival hour, so distinct counts need no copy removal."""
    messages = tables.topic_messages(spark, data_dir).select("appended_ts", "msg_value")
    return w.tokens(messages, "msg_value", keep=["appended_ts"])


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words, within a few percent."""
    return sk.distinct_words(_landed_words(spark, data_dir))


def approx_distinct_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words arriving in each UTC hour."""
    hourly = _landed_words(spark, data_dir).withColumn(
        "hour_start", bucket_start("appended_ts", 3600))
    return sk.distinct_words(hourly, by=["hour_start"])


def distinct_words_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words of the last day and week, hour by hour, from stored hourly summaries."""
    return sk.rolling_distinct(stored(sk.hourly_summaries(_landed_words(spark, data_dir)), "hourly-summaries"))
