"""Tokenizing and word counting.

Counting is a hash aggregation: partial counts per task, one shuffle keyed by
the grouping columns, then final counts. A very frequent word therefore costs
one row per task in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcounts.functions.text import decode_utf8, split_words
from logcounts.functions.time import bucket_start


def tokens(df: DataFrame, text_col: str = "msg_value", keep: list[str] | tuple = (),
           with_pos: bool = False, binary: bool = True) -> DataFrame:
    """One row per token of ``text_col``, with the ``keep`` columns.

    Binary text is decoded first (ill-formed bytes become U+FFFD). Tokens
    split on U+0020 only; see ``split_words``. ``pos`` is the 0-based index of
    the token in its line.
    """
    line = decode_utf8(text_col) if binary else F.col(text_col)
    if with_pos:
        exploded = F.posexplode(split_words(line)).alias("pos", "word")
        return (df.select(*keep, exploded)
                .withColumn("pos", F.col("pos").cast("bigint")))
    return df.select(*keep, F.explode(split_words(line)).alias("word"))


def tokens_and_records(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """:func:`tokens` and, for every record, a row without a word, so that one
    count gives both words and records."""
    words = F.coalesce(split_words(decode_utf8(text_col)), F.array().cast("array<string>"))
    return df.select(*keep, F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("word"))


def count_words(token_rows: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Occurrences per word within each ``by`` group, as ``n``."""
    return token_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int, by: list[str] | tuple = (), value: str = "n",
          label: str = "word") -> DataFrame:
    """The ``k`` largest ``value`` per ``by`` group, ties by ``label`` in byte
    order, with a gapless 1-based ``rank``.

    Spark plans ``row_number() <= k`` with a group limit before the shuffle, so
    each task forwards at most ``k`` rows per group.
    """
    window = Window.orderBy(F.desc(value), F.asc(label))
    if by:
        window = Window.partitionBy(*by).orderBy(F.desc(value), F.asc(label))
    return (counts.withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= k))


def counts_per_interval(token_rows: DataFrame, ts_col: str, seconds: int,
                        name: str = "batch_start", by: list[str] | tuple = ()) -> DataFrame:
    """Word counts per epoch-aligned interval of ``ts_col``."""
    return count_words(
        token_rows.withColumn(name, bucket_start(ts_col, seconds)), by=[name, *by])


def sliding_windows(ts_col: str, length_s: int, slide_s: int) -> F.Column:
    """Starts of every ``length_s`` window, sliding by ``slide_s`` and aligned to
    the epoch, that contains ``ts_col``; explode it to assign rows to windows."""
    assert length_s % slide_s == 0, "window length must be a multiple of the slide"
    newest = bucket_start(ts_col, slide_s)
    steps = length_s // slide_s
    return F.array(*[newest - F.expr(f"INTERVAL {i * slide_s} SECONDS") for i in range(steps)])


def windowed_counts(token_rows: DataFrame, ts_col: str, length_s: int, slide_s: int) -> DataFrame:
    """Word counts per sliding event-time window."""
    with_window = token_rows.select(
        F.explode(sliding_windows(ts_col, length_s, slide_s)).alias("window_start"), "word")
    return (count_words(with_window, by=["window_start"])
            .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {length_s} SECONDS"))
            .select("window_start", "window_end", "word", "n"))


def vocabulary(records: DataFrame, text_col: str = "msg_value") -> DataFrame:
    """Per word: occurrences, topics, records holding it, first and last arrival.

    ``records`` has one row per record with ``topic``, ``appended_ts`` and the
    text. Occurrences come from every token; the other figures from each
    record's distinct words (``array_distinct`` inside the record), so no
    shuffle ever carries one row per (record, word). Both sides are partial
    aggregations before their shuffles and meet in a join on the word.
    """
    words = records.select("topic", "appended_ts",
                           split_words(decode_utf8(text_col)).alias("words"))
    occurrences = count_words(words.select(F.explode("words").alias("word")))
    per_topic = (words.select("topic", "appended_ts", F.explode(F.array_distinct("words")).alias("word"))
                 .groupBy("word", "topic")
                 .agg(F.count(F.lit(1)).alias("records"),
                      F.min("appended_ts").alias("first_seen"), F.max("appended_ts").alias("last_seen")))
    holders = (per_topic.groupBy("word")
               .agg(F.count(F.lit(1)).alias("topics"), F.sum("records").alias("records"),
                    F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
    return (occurrences.join(holders, "word")
            .select("word", "n", "topics", "records", "first_seen", "last_seen"))


def first_seen_per_hour(token_rows: DataFrame, ts_col: str = "appended_ts") -> DataFrame:
    """Words seen for the first time, counted per hour of ``ts_col``."""
    first = token_rows.groupBy("word").agg(F.min(ts_col).alias("first_ts"))
    return (first.groupBy(bucket_start("first_ts", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("new_words")))


def token_stats(records: DataFrame) -> DataFrame:
    """Per topic: records, tokens, empty tokens, records with no token, most
    tokens in one record, and records whose value needed replacement.

    Works on token arrays per record, so nothing is exploded or shuffled
    except one row per topic and task.
    """
    with_words = records.select(
        "topic",
        split_words(decode_utf8("msg_value")).alias("words"),
        F.coalesce(~F.is_valid_utf8(F.col("msg_value").cast("string")), F.lit(False)).alias("replaced"),
    )
    words = F.col("words")
    per_record = with_words.select(
        "topic", "replaced",
        F.when(words.isNull(), F.lit(0)).otherwise(F.size(words)).cast("bigint").alias("n_tokens"),
        F.when(words.isNull(), F.lit(0))
         .otherwise(F.size(F.filter(words, lambda w: w == ""))).cast("bigint").alias("n_empty"),
    )
    return (per_record.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("n_tokens").alias("tokens"),
                 F.sum("n_empty").alias("empty_tokens"),
                 F.count(F.when(F.col("n_tokens") == 0, 1)).alias("no_token_records"),
                 F.max("n_tokens").alias("max_tokens"),
                 F.count(F.when(F.col("replaced"), 1)).alias("replaced")))
