"""Paths taken only at large scale, forced on small data and compared with the
small-scale path or a brute-force answer."""

from pyspark.sql import functions as F

from logcounts.operators import counters as ctr
from logcounts.operators import records as rec
from logcounts.sources import tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_offset_gaps_across_small_blocks_match_brute_force(spark, sf001):
    messages = tables.topic_messages(spark, sf001)
    offsets = {}
    for r in messages.select("topic", "part_no", "msg_offset").collect():
        offsets.setdefault((r.topic, r.part_no), set()).add(r.msg_offset)
    expected = []
    for (topic, part), seen in offsets.items():
        ordered = sorted(seen)
        for a, b in zip(ordered, ordered[1:]):
            if b > a + 1:
                expected.append((topic, part, a + 1, b - 1, b - a - 1))
    for block in (3, 16, 1 << 20):
        assert rows(rec.offset_gaps(messages, block=block)) == sorted(expected), block


def test_retry_duplicates_with_a_shuffled_fingerprint_filter(spark, sf001, monkeypatch):
    messages = tables.topic_messages(spark, sf001)
    filtered = rows(rec.retry_duplicates(messages))
    monkeypatch.setattr(rec, "broadcast_if_small", lambda df: df)
    assert rows(rec.retry_duplicates(messages)) == filtered
    assert filtered


def test_redelivered_events_with_a_shuffled_fingerprint_filter(spark, sf001, monkeypatch):
    events = tables.log_events(spark, sf001)
    filtered = rows(rec.redelivered_events(events))
    monkeypatch.setattr(rec, "broadcast_if_small", lambda df: df)
    assert rows(rec.redelivered_events(events)) == filtered
    assert filtered


def test_counter_reads_with_shuffle_joins(spark, sf001, monkeypatch):
    deltas = tables.counter_deltas(spark, sf001)
    requests = tables.counter_lookups(spark, sf001)
    broadcast = (rows(ctr.totals(deltas)), rows(ctr.lookup(requests, deltas)),
                 rows(ctr.change_between(deltas, ctr.utc("2026-03-03 00:00:00"),
                                         ctr.utc("2026-03-05 00:00:00"))))
    monkeypatch.setattr(ctr, "broadcast_if_small", lambda df, max_rows=0: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = (rows(ctr.totals(deltas)), rows(ctr.lookup(requests, deltas)),
                    rows(ctr.change_between(deltas, ctr.utc("2026-03-03 00:00:00"),
                                            ctr.utc("2026-03-05 00:00:00"))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == broadcast


def test_copies_counted_once_everywhere(spark, odd):
    messages = tables.topic_messages(spark, odd)
    landed = messages.count()
    distinct = rec.distinct_records(messages).count()
    keys = messages.select(*rec.RECORD_KEY).distinct().count()
    assert distinct == keys < landed
    copies = rec.record_copies(messages, messages.columns)
    assert copies.agg(F.sum("copies")).first()[0] == landed
