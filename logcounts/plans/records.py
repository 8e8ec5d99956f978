"""Record-quality and landing reports over topic records, log events and commits.

Jobs that publish tables write them under a fresh folder inside the shared
checkpoint folder (``spark.checkpoint.dir``) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcounts.operators import records as rec
from logcounts.operators.joins import broadcast_if_small
from logcounts.plans import duck_sql as q
from logcounts.session import fresh_dir
from logcounts.sources import tables
from logcounts.sources.schemas import TOPIC_MESSAGES


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table; fail if ``path`` is taken."""
    df.write.mode("error").parquet(path)


def dedupe_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the landed records with redelivered copies collapsed, one row per
    ``(topic, part_no, msg_offset)``, and return the written table."""
    out = out or fresh_dir(spark, "dedupe_messages")
    records = rec.distinct_records(tables.topic_messages(spark, data_dir, validate=True))
    write_table(records.select(*TOPIC_MESSAGES.fieldNames()), out)
    return spark.read.schema(TOPIC_MESSAGES).parquet(out)


DEDUPE_MESSAGES_SQL = (
    f"SELECT DISTINCT topic, part_no, msg_offset, msg_key, msg_value, {q.utc('created_ts')} AS created_ts, "
    f"{q.utc('appended_ts')} AS appended_ts FROM topic_messages")


def message_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate landed records against the declared schema; write each clean
    record once to ``<out>/clean`` and problem records with their reasons to
    ``<out>/quarantine``; return the quarantine table.

    A record whose only problem is being a copy is still passed on once.
    """
    out = out or fresh_dir(spark, "message_quarantine")
    messages = tables.topic_messages(spark, data_dir, validate=True)
    passing = messages.where(F.size(rec.message_problems()) == 0)
    write_table(passing.select(*TOPIC_MESSAGES.fieldNames()).distinct(), f"{out}/clean")
    write_table(rec.message_reasons(messages).where(F.size("reasons") > 0), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


MESSAGE_QUARANTINE_SQL = (
    "SELECT * FROM (SELECT topic, part_no, msg_offset, count(*) AS copies, "
    "list_sort(list_filter([CASE WHEN bool_or(msg_value IS NULL) THEN 'tombstone' END, "
    f"CASE WHEN bool_or(msg_value IS NOT NULL AND NOT {q.utf8_ok('msg_value')}) THEN 'bad_utf8' END, "
    "CASE WHEN bool_or(created_ts IS NULL) THEN 'no_created_ts' END, "
    "CASE WHEN count(*) > 1 THEN 'duplicate' END], lambda x: x IS NOT NULL)) AS reasons "
    "FROM topic_messages GROUP BY topic, part_no, msg_offset) WHERE len(reasons) > 0")


def log_event_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate log events; write passing events to ``<out>/clean`` and the
    rest with their reasons to ``<out>/quarantine``; return the quarantine."""
    out = out or fresh_dir(spark, "log_event_quarantine")
    events = tables.log_events(spark, data_dir, validate=True)
    write_table(rec.event_reasons(events).where(F.size("reasons") > 0).select("event_id", "reasons"),
                f"{out}/quarantine")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    held_back = broadcast_if_small(quarantine.select("event_id"))
    write_table(events.join(held_back, "event_id", "left_anti").select(events.columns), f"{out}/clean")
    return quarantine


LOG_EVENT_QUARANTINE_SQL = (
    "WITH firsts AS (SELECT event_id, min(event_id) OVER (PARTITION BY body, headers) AS first_id "
    "FROM log_events), flagged AS (SELECT e.event_id, list_sort(list_filter(["
    f"CASE WHEN NOT {q.utf8_ok('body')} THEN 'bad_utf8' END, "
    "CASE WHEN NOT coalesce(len(list_filter(headers, lambda h: lower(h.name) = 'host')) > 0, false) "
    "THEN 'no_host' END, "
    "CASE WHEN NOT coalesce(len(list_filter(headers, lambda h: h.name = 'timestamp' AND "
    "regexp_full_match(h.value, '[0-9]+'))) > 0, false) THEN 'bad_timestamp' END, "
    "CASE WHEN e.event_id > f.first_id THEN 'redelivered' END], lambda x: x IS NOT NULL)) AS reasons "
    "FROM log_events e JOIN firsts f USING (event_id)) SELECT * FROM flagged WHERE len(reasons) > 0")


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a producer sent again at a later offset, with the first offset."""
    return rec.retry_duplicates(tables.topic_messages(spark, data_dir))


PRODUCER_RETRY_DUPLICATES_SQL = (
    f"WITH {q.RECORDS} SELECT topic, part_no, msg_offset, original_offset FROM ("
    "SELECT *, min(msg_offset) OVER (PARTITION BY topic, part_no, msg_key, msg_value, created_ts) "
    "AS original_offset FROM records WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL "
    "AND created_ts IS NOT NULL) WHERE msg_offset > original_offset")


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return rec.offset_gaps(tables.topic_messages(spark, data_dir))


OFFSET_GAP_REPORT_SQL = (
    "SELECT topic, part_no, prev + 1 AS gap_start, msg_offset - 1 AS gap_end, "
    "msg_offset - prev - 1 AS missing FROM (SELECT topic, part_no, msg_offset, "
    "lag(msg_offset) OVER (PARTITION BY topic, part_no ORDER BY msg_offset) AS prev "
    "FROM (SELECT DISTINCT topic, part_no, msg_offset FROM topic_messages)) "
    "WHERE msg_offset > prev + 1")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group's latest commit is behind each partition's end."""
    return rec.consumer_lag(tables.consumer_commits(spark, data_dir),
                            tables.topic_messages(spark, data_dir))


CONSUMER_LAG_SQL = (
    "WITH c AS (SELECT consumer_group, topic, part_no, arg_max(next_offset, (committed_at, next_offset)) "
    "AS committed_offset FROM consumer_commits GROUP BY ALL), "
    "e AS (SELECT topic, part_no, max(msg_offset) + 1 AS end_offset FROM topic_messages GROUP BY ALL) "
    "SELECT consumer_group, topic, part_no, committed_offset, end_offset, "
    "end_offset - committed_offset AS lag FROM c LEFT JOIN e USING (topic, part_no)")


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, records, offsets, tombstones, bytes and arrival span per partition."""
    return rec.partition_stats(tables.topic_messages(spark, data_dir))


PARTITION_STATS_SQL = (
    "WITH r AS (SELECT topic, part_no, msg_offset, count(*) AS copies, bool_or(msg_value IS NULL) AS tomb, "
    "max(coalesce(octet_length(msg_value), 0)) AS nbytes, min(appended_ts) AS a0, max(appended_ts) AS a1 "
    "FROM topic_messages GROUP BY ALL) SELECT topic, part_no, sum(copies)::BIGINT AS rows, "
    "count(*) AS records, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset, "
    "count(*) FILTER (WHERE tomb) AS tombstones, sum(nbytes)::BIGINT AS value_bytes, "
    f"min({q.utc('a0')}) AS first_appended, max({q.utc('a1')}) AS last_appended FROM r GROUP BY ALL")


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five producer keys with most records per topic and their share."""
    records = rec.distinct_records(tables.topic_messages(spark, data_dir), ["msg_key"])
    return rec.hot_keys(records, 5)


HOT_KEY_REPORT_SQL = (
    f"WITH {q.RECORDS}, k AS (SELECT topic, msg_key, count(*) AS n FROM records GROUP BY ALL), "
    "r AS (SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY n DESC, msg_key ASC NULLS FIRST) "
    "AS rank, msg_key, n, n / sum(n) OVER (PARTITION BY topic) AS share FROM k) "
    f"SELECT topic, rank, {q.decoded('msg_key')} AS key, n, share FROM r WHERE rank <= 5")


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records arrive per topic, to choose watermarks."""
    records = rec.distinct_records(tables.topic_messages(spark, data_dir),
                                   ["created_ts", "appended_ts"])
    return rec.lateness_by_topic(records)


LATE_MESSAGE_REPORT_SQL = (
    f"WITH {q.RECORDS}, d AS (SELECT topic, created_ts, "
    "epoch_us(appended_ts) - epoch_us(created_ts) AS delay FROM records) "
    "SELECT topic, count(*) AS records, count(*) FILTER (WHERE created_ts IS NULL) AS no_created_ts, "
    "count(*) FILTER (WHERE delay < 0) AS ahead, count(*) FILTER (WHERE delay > 300000000) AS late_5m, "
    "count(*) FILTER (WHERE delay > 3600000000) AS late_1h, "
    "floor(max(delay) / 1000000)::BIGINT AS max_delay_s FROM d GROUP BY topic")


def event_count_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic per UTC minute of producer time."""
    records = rec.distinct_records(tables.topic_messages(spark, data_dir), ["created_ts"])
    return rec.records_per_minute(records)


EVENT_COUNT_PER_MINUTE_SQL = (
    f"WITH {q.RECORDS} SELECT topic, date_trunc('minute', created_ts) AS minute_start, count(*) AS n "
    "FROM records WHERE created_ts IS NOT NULL GROUP BY ALL")


def arrival_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and value bytes per topic per minute of arrival, to size
    trigger intervals and per-trigger limits."""
    return rec.arrivals_per_minute(tables.topic_messages(spark, data_dir))


ARRIVAL_RATE_PER_MINUTE_SQL = (
    f"WITH {q.RECORDS} SELECT topic, date_trunc('minute', appended_ts) AS minute_start, "
    "count(*) AS records, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes "
    "FROM records GROUP BY ALL")


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that sent no log events for more than six hours, and those still silent."""
    return rec.silences(tables.log_events(spark, data_dir))


SILENT_HOSTS_SQL = (
    "WITH e AS (SELECT lower(regexp_replace(list_filter(headers, lambda h: lower(h.name) = 'host')[1].value, "
    "'^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS host, received_at FROM log_events), "
    "g AS (SELECT host, received_at AS silent_from, lead(received_at) OVER (PARTITION BY host ORDER BY received_at) "
    "AS silent_until FROM e WHERE host <> '') SELECT * FROM g WHERE coalesce(silent_until, "
    "(SELECT max(received_at) FROM log_events)) > silent_from + INTERVAL 6 HOUR")
