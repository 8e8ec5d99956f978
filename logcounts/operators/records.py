"""Record-level operators on landed topic records and log events.

A topic record is identified by ``(topic, part_no, msg_offset)``; redelivered
copies of it are identical in every column. Operators that count records
project the columns they need before removing copies, so the shuffle that finds
copies carries only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcounts.functions.text import (
    decode_utf8, has_epoch_header, has_host_header, header_host, is_valid_utf8)
from logcounts.functions.time import bucket_start, floor_seconds, micros_between
from logcounts.operators.joins import broadcast_if_small

RECORD_KEY = ["topic", "part_no", "msg_offset"]
PARTITION_KEY = ["topic", "part_no"]

# Offsets are grouped into blocks of this many consecutive offsets, so that one
# very large partition is still spread over many tasks.
OFFSET_BLOCK = 1 << 20


def distinct_records(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record, keeping ``columns`` (default: all).

    Landed copies of a record are identical in every column, so removing
    repeated rows of the projection keeps exactly one row per record. Written
    as ``distinct`` it is a hash aggregation over the projected columns, which
    drops copies within each input split before the shuffle and never sorts
    (keeping one value per key with ``first`` would force a sort-based
    aggregation, since values are binary).
    """
    wanted = columns if columns is not None else messages.columns
    keep = list(dict.fromkeys(RECORD_KEY + list(wanted)))
    return messages.select(*keep).distinct()


def subscribe(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the listed topics; the predicate reaches the Parquet scan."""
    return messages.where(F.col("topic").isin(list(topics)))


def text_records(records: DataFrame) -> DataFrame:
    """Records with key and value decoded as text."""
    return records.select(
        *RECORD_KEY,
        decode_utf8("msg_key").alias("key"),
        decode_utf8("msg_value").alias("value"),
    )


def record_copies(messages: DataFrame, columns: list[str]) -> DataFrame:
    """One row per record with ``copies``, its number of landed rows.

    Copies are identical in every column, so grouping by all ``columns`` (a
    hash aggregation, partial counts before the shuffle) counts them.
    """
    keep = list(dict.fromkeys(RECORD_KEY + list(columns)))
    return messages.groupBy(*keep).agg(F.count(F.lit(1)).alias("copies"))


def sorted_reasons(*checks: tuple[str, object]) -> F.Column:
    """Array of the names whose condition holds, sorted, without repeats."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def message_problems() -> F.Column:
    """What is wrong with a landed record by itself: tombstone, bad_utf8, no_created_ts."""
    return sorted_reasons(
        ("tombstone", F.col("msg_value").isNull()),
        ("bad_utf8", F.coalesce(~is_valid_utf8("msg_value"), F.lit(False))),
        ("no_created_ts", F.col("created_ts").isNull()),
    )


def message_reasons(messages: DataFrame) -> DataFrame:
    """Each record with its number of landed ``copies`` and the ``reasons`` against
    it: its problems, and duplicate. Only keys and problems are shuffled, no text."""
    copies = record_copies(messages.withColumn("problems", message_problems()), ["problems"])
    duplicate = F.when(F.col("copies") > 1, F.array(F.lit("duplicate"))).otherwise(F.array().cast("array<string>"))
    return copies.select(*RECORD_KEY, "copies", F.array_sort(F.concat("problems", duplicate)).alias("reasons"))


def redelivered_events(events: DataFrame) -> DataFrame:
    """``(event_id)`` of events whose body and header list (order included,
    null equal to null) already arrived under a smaller ``event_id``.

    A first aggregation shuffles only a 64-bit fingerprint of the content with
    the smallest id and a count; content is compared exactly only for events
    whose fingerprint repeats (a semi-join, broadcast when those are few). Repeated content, however common, is pre-aggregated within
    each task before any shuffle.
    """
    hashed = events.select("event_id", "body", "headers",
                           F.xxhash64("body", "headers").alias("fp"))
    repeated = (hashed.groupBy("fp").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("fp"))
    suspects = hashed.join(broadcast_if_small(repeated), "fp", "left_semi")
    content = ["fp", "body", "headers"]
    first_ids = suspects.groupBy(*content).agg(F.min("event_id").alias("first_id"))
    cond = [suspects["fp"] == first_ids["fp"], suspects["body"] == first_ids["body"],
            suspects["headers"].eqNullSafe(first_ids["headers"])]
    return (suspects.join(first_ids, cond)
            .where(suspects["event_id"] > first_ids["first_id"])
            .select(suspects["event_id"]))


def event_reasons(events: DataFrame) -> DataFrame:
    """Add ``reasons`` for each log event: bad_utf8, no_host, bad_timestamp and
    redelivered (see ``redelivered_events``; the ids are broadcast when few)."""
    again = redelivered_events(events).withColumn("again", F.lit(True))
    again = broadcast_if_small(again)
    joined = events.join(again, "event_id", "left")
    return joined.withColumn("reasons", sorted_reasons(
        ("bad_utf8", F.coalesce(~is_valid_utf8("body"), F.lit(False))),
        ("no_host", ~has_host_header("headers")),
        ("bad_timestamp", ~has_epoch_header("headers")),
        ("redelivered", F.coalesce(F.col("again"), F.lit(False))),
    )).drop("again")


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, records, offset range, tombstones, value bytes
    and first and last append time. Values are reduced to their byte length
    before any shuffle."""
    per_record = (messages
                  .select(*RECORD_KEY,
                          F.col("msg_value").isNull().alias("tombstone"),
                          F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("bigint").alias("nbytes"),
                          "appended_ts")
                  .groupBy(*RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.max("tombstone").alias("tombstone"),
                       F.max("nbytes").alias("nbytes"),
                       F.min("appended_ts").alias("first_appended"),
                       F.max("appended_ts").alias("last_appended")))
    return (per_record.groupBy(*PARTITION_KEY)
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("msg_offset").alias("min_offset"),
                 F.max("msg_offset").alias("max_offset"),
                 F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
                 F.sum("nbytes").alias("value_bytes"),
                 F.min("first_appended").alias("first_appended"),
                 F.max("last_appended").alias("last_appended")))


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Missing offset ranges between the smallest and largest landed offset of
    each partition.

    Offsets are cut into blocks of ``block`` consecutive values. Gaps inside a
    block come from a window over that block only; gaps that cross blocks come
    from a window over the per-block minimum and maximum, which has one row per
    non-empty block. No task ever holds a whole partition.
    """
    offsets = messages.select(*PARTITION_KEY, "msg_offset",
                              F.floor(F.col("msg_offset") / F.lit(block)).alias("block"))
    in_block = Window.partitionBy(*PARTITION_KEY, "block").orderBy("msg_offset")
    inner = (offsets
             .withColumn("prev", F.lag("msg_offset").over(in_block))
             .where(F.col("msg_offset") - F.col("prev") > 1)
             .select(*PARTITION_KEY, (F.col("prev") + 1).alias("gap_start"),
                     (F.col("msg_offset") - 1).alias("gap_end")))
    blocks = offsets.groupBy(*PARTITION_KEY, "block").agg(
        F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
    across = Window.partitionBy(*PARTITION_KEY).orderBy("block")
    crossing = (blocks
                .withColumn("prev_hi", F.lag("hi").over(across))
                .where(F.col("lo") - F.col("prev_hi") > 1)
                .select(*PARTITION_KEY, (F.col("prev_hi") + 1).alias("gap_start"),
                        (F.col("lo") - 1).alias("gap_end")))
    return (inner.unionByName(crossing)
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def retry_duplicates(messages: DataFrame) -> DataFrame:
    """Records whose partition, key, value and producer time equal those of a
    record at a smaller offset, with the smallest such offset.

    Content is compared byte for byte. A first pass shuffles only a 64-bit
    fingerprint of key and value with the partition, producer time and
    offset, and finds the groups that hold two different offsets; only
    their records (a semi-join, broadcast when the groups are few) go through
    the exact comparison.
    Copies of one record share its offset, so they never match each other.
    """
    exact = PARTITION_KEY + ["msg_key", "msg_value", "created_ts"]
    candidates = messages.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()
                                & F.col("created_ts").isNotNull())
    coarse = PARTITION_KEY + ["created_ts", "fp"]
    hashed = candidates.withColumn("fp", F.xxhash64("msg_key", "msg_value"))
    groups = (hashed.select(*coarse, "msg_offset").groupBy(*coarse)
              .agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
              .where(F.col("lo") < F.col("hi")).select(*coarse))
    candidates = hashed.join(broadcast_if_small(groups), coarse, "left_semi").drop("fp")
    first = Window.partitionBy(*exact)
    return (candidates
            .select(*exact, "msg_offset", F.min("msg_offset").over(first).alias("original_offset"))
            .where(F.col("msg_offset") > F.col("original_offset"))
            .select(*PARTITION_KEY, "msg_offset", "original_offset")
            .distinct())


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition), the offset of the commit with the latest
    ``committed_at``, ties to the larger offset; a backwards move still wins."""
    order = F.struct("committed_at", "next_offset")
    return (commits.groupBy("consumer_group", *PARTITION_KEY)
            .agg(F.max_by("next_offset", order).alias("committed_offset")))


def end_offsets(messages: DataFrame) -> DataFrame:
    """One past the largest landed offset of every partition."""
    return (messages.groupBy(*PARTITION_KEY)
            .agg((F.max("msg_offset") + 1).alias("end_offset")))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Latest committed offset, partition end and their difference per group
    and partition; the end is null when nothing landed there."""
    ends = end_offsets(messages)
    return (latest_commits(commits).join(ends, PARTITION_KEY, "left")
            .select("consumer_group", *PARTITION_KEY, "committed_offset", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag")))


def lateness_by_topic(records: DataFrame) -> DataFrame:
    """Per topic: records, missing producer time, records ahead of the broker,
    late by more than 5 minutes and 1 hour, and the largest delay in seconds."""
    delay = micros_between("appended_ts", "created_ts")
    five_min, one_hour = 300 * 1_000_000, 3600 * 1_000_000
    return (records.select("topic", "created_ts", delay.alias("delay"))
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("created_ts").isNull(), 1)).alias("no_created_ts"),
                 F.count(F.when(F.col("delay") < 0, 1)).alias("ahead"),
                 F.count(F.when(F.col("delay") > five_min, 1)).alias("late_5m"),
                 F.count(F.when(F.col("delay") > one_hour, 1)).alias("late_1h"),
                 floor_seconds(F.max("delay")).alias("max_delay_s")))


def records_per_minute(records: DataFrame) -> DataFrame:
    """Records per topic and UTC minute of producer time; no producer time, no row."""
    return (records.where(F.col("created_ts").isNotNull())
            .groupBy("topic", bucket_start("created_ts", 60).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def hot_keys(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` producer keys with most records per topic, with their share.

    Keys compare as bytes; null keys form one group ranked first among ties.
    The ranking keeps only ``k`` rows per topic in each task before its shuffle.
    """
    per_key = records.groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.groupBy("topic").agg(F.sum("n").alias("topic_records"))
    order = Window.partitionBy("topic").orderBy(F.desc("n"), F.asc_nulls_first("msg_key"))
    top = (per_key.withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= k))
    return (top.join(totals, "topic")
            .select("topic", "rank", decode_utf8("msg_key").alias("key"), "n",
                    (F.col("n") / F.col("topic_records")).alias("share")))


def start_positions(commits: DataFrame, messages: DataFrame, group: str) -> DataFrame:
    """Where ``group`` resumes each landed partition: its latest commit, or the
    partition's first landed offset when it never committed."""
    committed = latest_commits(commits.where(F.col("consumer_group") == group))
    firsts = messages.groupBy(*PARTITION_KEY).agg(F.min("msg_offset").alias("first_offset"))
    return (firsts.join(committed.select(*PARTITION_KEY, "committed_offset"), PARTITION_KEY, "left")
            .select(*PARTITION_KEY,
                    F.coalesce("committed_offset", "first_offset").alias("start_offset")))


def job_positions(jobs: DataFrame, commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Where each of ``jobs`` ``(job_id, consumer_group, topic)`` starts in each landed
    partition of its topics (``start_offset``, as in :func:`start_positions`), and where
    it will be after reading everything landed (``next_offset``)."""
    landed = messages.groupBy(*PARTITION_KEY).agg(F.min("msg_offset").alias("first_offset"),
                                                  (F.max("msg_offset") + 1).alias("end_offset"))
    start = F.coalesce("committed_offset", "first_offset")
    return (landed.join(jobs, "topic")
            .join(latest_commits(commits), ["consumer_group", *PARTITION_KEY], "left")
            .select("job_id", "consumer_group", *PARTITION_KEY, start.alias("start_offset"),
                    F.greatest(start, "end_offset").alias("next_offset")))


def from_positions(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Rows at or after each partition's start offset (one start row per
    partition, so the side is broadcast after a size check)."""
    return (messages.join(broadcast_if_small(starts), PARTITION_KEY)
            .where(F.col("msg_offset") >= F.col("start_offset")).drop("start_offset"))


def positions_fingerprint(starts: DataFrame) -> str:
    """Order-independent hash of a set of start positions, as hex."""
    value = starts.agg(F.bit_xor(F.xxhash64(*PARTITION_KEY, "start_offset"))).first()[0]
    return format((value or 0) & 0xFFFFFFFFFFFFFFFF, "016x")


def commit_positions(positions: DataFrame, path: str) -> None:
    """Append each group's ``next_offset`` in ``positions`` to the commit log at ``path``."""
    (positions.groupBy("consumer_group", *PARTITION_KEY).agg(F.max("next_offset").alias("next_offset"))
     .select("consumer_group", *PARTITION_KEY, "next_offset", F.current_timestamp().alias("committed_at"),
             F.lit(None).cast("string").alias("metadata"))
     .coalesce(1).write.mode("append").parquet(path))


def starting_offsets_json(starts: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON for start positions (one row per
    partition, a bounded set read on the driver)."""
    import json
    spec: dict[str, dict[str, int]] = {}
    for r in starts.collect():
        spec.setdefault(r.topic, {})[str(r.part_no)] = int(r.start_offset)
    return json.dumps(spec)


def arrivals_per_minute(messages: DataFrame) -> DataFrame:
    """Per topic and UTC minute of broker time: distinct records and their
    value bytes, the load a micro-batch of that length has to absorb. Values
    are reduced to their length before the copy-removing shuffle."""
    per_record = messages.select(
        *RECORD_KEY, bucket_start("appended_ts", 60).alias("minute_start"),
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("bigint").alias("nbytes")).distinct()
    return (per_record.groupBy("topic", "minute_start")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("nbytes").alias("value_bytes")))


def silences(events: DataFrame, hours: int = 6) -> DataFrame:
    """Times in which a host sent no log event for more than ``hours``:
    ``(host, silent_from, silent_until)``, the latter null while it lasts.

    Two events less than ``hours`` apart are no silence, so each host is reduced to
    the first and last event of every stretch of that length before its events are
    put in order; a busy host costs a task no more than a quiet one.
    """
    limit = F.expr(f"INTERVAL {int(hours)} HOURS")
    stretch = F.floor(F.unix_seconds("received_at") / (hours * 3600))
    newest = events.agg(F.max("received_at").alias("newest"))
    hosts = (events.select(header_host("headers").alias("host"), "received_at").where("host <> ''")
             .groupBy("host", stretch.alias("stretch"))
             .agg(F.min("received_at").alias("first"), F.max("received_at").alias("silent_from")))
    following = F.lead("first").over(Window.partitionBy("host").orderBy("stretch"))
    return (hosts.withColumn("silent_until", following).join(F.broadcast(newest))
            .where(F.coalesce("silent_until", "newest") > F.col("silent_from") + limit)
            .select("host", "silent_from", "silent_until"))
