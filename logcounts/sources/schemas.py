"""Explicit schemas of the landed tables and of the counter table."""

from pyspark.sql import types as T

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("created_ts", T.TimestampType()),
    T.StructField("appended_ts", T.TimestampType()),
])

HEADER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOG_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("agent", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("headers", T.ArrayType(HEADER)),
    T.StructField("body", T.BinaryType()),
])

COUNTER_DELTAS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("writer_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("delta", T.LongType()),
])

CONSUMER_COMMITS = T.StructType([
    T.StructField("consumer_group", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

COUNTER_LOOKUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

COUNTER_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

STREAM_JOBS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("topics", T.StringType()),
    T.StructField("consumer_group", T.StringType()),
    T.StructField("num_threads", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("batch_ms", T.IntegerType()),
    T.StructField("enabled", T.BooleanType()),
])

# Files of a stored counter table: the cell columns, with writer_id and batch_id
# as partition folders.
COUNTER_FILE = T.StructType([
    T.StructField("written_at", T.TimestampType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("delta", T.LongType()),
    T.StructField("writer_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

TABLES = {
    "topic_messages": TOPIC_MESSAGES,
    "log_events": LOG_EVENTS,
    "counter_deltas": COUNTER_DELTAS,
    "consumer_commits": CONSUMER_COMMITS,
    "counter_lookups": COUNTER_LOOKUPS,
    "counter_files": COUNTER_FILES,
    "stream_jobs": STREAM_JOBS,
}
