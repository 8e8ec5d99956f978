"""Word-count jobs over landed topic records and log events.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
Parquet tables, and returns a DataFrame. Records are identified by
``(topic, part_no, msg_offset)`` and counted once whatever the number of
landed copies. The ``*_SQL`` constants state each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcounts.functions.text import decode_utf8, header_host, parse_topic_list
from logcounts.operators import records as rec
from logcounts.operators import words as w
from logcounts.plans import duck_sql as q
from logcounts.session import fresh_dir
from logcounts.sources import tables


def record_words(spark: SparkSession, data_dir: str, keep=(), with_pos: bool = False,
                 topics: list[str] | None = None) -> DataFrame:
    """Tokens of every distinct topic record, with the ``keep`` columns."""
    messages = tables.topic_messages(spark, data_dir)
    if topics is not None:
        messages = rec.subscribe(messages, topics)
    records = rec.distinct_records(messages, [*keep, "msg_value"])
    return w.tokens(records, "msg_value", keep=list(keep), with_pos=with_pos)


# ------------------------------------------------------------------ lines


def message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text line of every record: its value decoded, the key dropped."""
    records = rec.distinct_records(tables.topic_messages(spark, data_dir), ["msg_value"])
    return records.select(*rec.RECORD_KEY, decode_utf8("msg_value").alias("line"))


MESSAGE_VALUES_SQL = (f"WITH {q.RECORDS}, {q.LINES} "
                      "SELECT topic, part_no, msg_offset, line FROM lines")

SUBSCRIBED_TOPICS = "app-logs, auth-audit,app-logs,,APP-LOGS"


def topic_subscribe(spark: SparkSession, data_dir: str, topics: str = SUBSCRIBED_TOPICS) -> DataFrame:
    """Records of a comma-separated topic list as typed, each once, as text."""
    messages = rec.subscribe(tables.topic_messages(spark, data_dir, validate=True),
                             parse_topic_list(topics))
    return rec.text_records(rec.distinct_records(messages, ["msg_key", "msg_value"]))


TOPIC_SUBSCRIBE_SQL = (
    f"WITH {q.RECORDS} SELECT topic, part_no, msg_offset, {q.decoded('msg_key')} AS key, "
    f"{q.decoded('msg_value')} AS value FROM records WHERE topic IN ('app-logs')"
)


def event_body_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log event's body as a text line; decoding never fails."""
    events = tables.log_events(spark, data_dir)
    return events.select("event_id", decode_utf8("body").alias("line"))


EVENT_BODY_LINES_SQL = f"SELECT event_id, {q.decoded('body')} AS line FROM log_events"


# ------------------------------------------------------------------ tokens


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its record and 0-based position."""
    return record_words(spark, data_dir, keep=rec.RECORD_KEY, with_pos=True).select(
        *rec.RECORD_KEY, "pos", "word")


TOKENIZE_WORDS_SQL = q.WITH_TOKENS + "SELECT topic, part_no, msg_offset, pos, word FROM tokens"


def word_unit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence with weight 1, duplicates kept."""
    return record_words(spark, data_dir).select("word", F.lit(1).cast("bigint").alias("n"))


WORD_UNIT_PAIRS_SQL = q.WITH_TOKENS + "SELECT word, 1::BIGINT AS n FROM tokens"


# ------------------------------------------------------------------ counts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all records."""
    return w.count_words(record_words(spark, data_dir))


WORD_COUNT_SQL = q.WITH_TOKENS + "SELECT word, count(*) AS n FROM tokens GROUP BY word"


def counts_to_increments(spark: SparkSession, data_dir: str, row_key: str = "Counter",
                         family: str = "c") -> DataFrame:
    """Word counts addressed to cells of one counter row."""
    counts = word_count(spark, data_dir)
    return counts.select(F.lit(row_key).alias("row_key"), F.lit(family).alias("family"),
                         F.col("word").alias("qualifier"), F.col("n").alias("delta"))


COUNTS_TO_INCREMENTS_SQL = (q.WITH_TOKENS + "SELECT 'Counter' AS row_key, 'c' AS family, "
                            "word AS qualifier, count(*) AS delta FROM tokens GROUP BY word")


def word_count_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word within each topic."""
    return w.count_words(record_words(spark, data_dir, keep=["topic"]), by=["topic"])


WORD_COUNT_PER_TOPIC_SQL = (q.WITH_TOKENS +
                            "SELECT topic, word, count(*) AS n FROM tokens GROUP BY topic, word")


def word_count_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per producer key (null keys form one group).

    One key carries a large share of traffic; partial counts per task keep its
    groups small before the shuffle.
    """
    words = record_words(spark, data_dir, keep=["msg_key"])
    return w.count_words(words.select(decode_utf8("msg_key").alias("key"), "word"), by=["key"])


WORD_COUNT_PER_KEY_SQL = (q.WITH_TOKENS + f"SELECT {q.decoded('msg_key')} AS key, word, count(*) AS n "
                          "FROM tokens GROUP BY ALL")


def word_count_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word in log-event bodies per sending host."""
    events = tables.log_events(spark, data_dir).select(header_host("headers").alias("host"), "body")
    return w.count_words(w.tokens(events, "body", keep=["host"]), by=["host"])


WORD_COUNT_PER_HOST_SQL = (
    q.WITH_EVENT_TOKENS +
    "SELECT lower(regexp_replace(list_filter(headers, lambda h: lower(h.name) = 'host')[1].value, "
    "'^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS host, word, count(*) AS n "
    "FROM event_tokens GROUP BY ALL"
)


def hourly_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per UTC hour of producer time, however late the record."""
    words = record_words(spark, data_dir, keep=["created_ts"]).where(F.col("created_ts").isNotNull())
    return w.counts_per_interval(words, "created_ts", 3600, name="hour_start")


HOURLY_WORD_COUNT_SQL = (q.WITH_TOKENS + "SELECT date_trunc('hour', created_ts) AS hour_start, word, "
                         "count(*) AS n FROM tokens WHERE created_ts IS NOT NULL GROUP BY ALL")


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in byte order."""
    return w.top_k(word_count(spark, data_dir), k).select("rank", "word", "n")


TOP_WORDS_SQL = (q.WITH_TOKENS + "SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, "
                 "word) AS rank, word, n FROM (SELECT word, count(*) AS n FROM tokens "
                 "GROUP BY word)) WHERE rank <= 100")


def top_words_per_topic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each topic."""
    return (w.top_k(word_count_per_topic(spark, data_dir), k, by=["topic"])
            .select("topic", "rank", "word", "n"))


TOP_WORDS_PER_TOPIC_SQL = (
    q.WITH_TOKENS + "SELECT * FROM (SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY "
    "n DESC, word) AS rank, word, n FROM (SELECT topic, word, count(*) AS n FROM tokens "
    "GROUP BY ALL)) WHERE rank <= 10")


def word_vocabulary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the vocabulary table (each word with its count, topics, records
    and first and last arrival) and return it as written."""
    out = out or fresh_dir(spark, "word_vocabulary")
    records = rec.distinct_records(tables.topic_messages(spark, data_dir), ["appended_ts", "msg_value"])
    w.vocabulary(records).write.mode("error").parquet(out)
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(out)


VOCABULARY_SCHEMA = ("word string, n bigint, topics bigint, records bigint, "
                     "first_seen timestamp, last_seen timestamp")


WORD_VOCABULARY_SQL = (
    q.WITH_TOKENS + "SELECT word, count(*) AS n, count(DISTINCT topic) AS topics, "
    "count(DISTINCT (topic, part_no, msg_offset)) AS records, min(appended_ts) AS first_seen, "
    "max(appended_ts) AS last_seen FROM tokens GROUP BY word")


def new_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words first seen in each hour of arrival.

    A word's first arrival does not depend on how many copies of a record
    landed, so this reads every landed row and skips the copy removal.
    """
    messages = tables.topic_messages(spark, data_dir).select("appended_ts", "msg_value")
    return w.first_seen_per_hour(w.tokens(messages, "msg_value", keep=["appended_ts"]))


NEW_WORDS_PER_HOUR_SQL = (
    q.WITH_TOKENS + "SELECT hour_start, count(*) AS new_words FROM (SELECT word, "
    "date_trunc('hour', min(appended_ts)) AS hour_start FROM tokens GROUP BY word) GROUP BY ALL")


def token_stats_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, tokens, empty tokens and replaced values per topic."""
    records = rec.distinct_records(tables.topic_messages(spark, data_dir), ["msg_value"])
    return w.token_stats(records)


TOKEN_STATS_PER_TOPIC_SQL = (
    f"WITH {q.RECORDS}, {q.LINES}, per_record AS (SELECT topic, "
    "CASE WHEN line IS NULL OR (line <> '' AND rtrim(line, ' ') = '') THEN [] "
    "ELSE string_split(rtrim(line, ' '), ' ') END AS t, "
    f"msg_value IS NOT NULL AND NOT {q.utf8_ok('msg_value')} AS replaced FROM lines) "
    "SELECT topic, count(*) AS records, sum(len(t))::BIGINT AS tokens, "
    "sum(len(list_filter(t, lambda x: x = '')))::BIGINT AS empty_tokens, "
    "count(*) FILTER (WHERE len(t) = 0) AS no_token_records, max(len(t))::BIGINT AS max_tokens, "
    "count(*) FILTER (WHERE replaced) AS replaced FROM per_record GROUP BY topic")
