"""Reports on landed records, from small hand-written rows."""

import datetime as dt

from logcounts.operators import records as rec
from logcounts.plans import records as jobs
from logcounts.sources.schemas import LOG_EVENTS, TOPIC_MESSAGES

T0 = dt.datetime(2026, 3, 2)


def test_silences_between_events_and_until_now(spark):
    def event(i, hours, headers):
        return i, "agent", T0 + dt.timedelta(hours=hours), headers, b""

    a, b = [("Host", " A ")], [("host", "b")]
    rows = [event(0, 0, a), event(1, 5.9, a), event(2, 12, a), event(3, 18, a), event(4, 1, b), event(5, 24.5, None),
            event(6, 12, [("host", "")])]
    events = spark.createDataFrame(rows, "event_id bigint, agent string, received_at timestamp, "
                                         "headers array<struct<name:string,value:string>>, body binary")
    got = {tuple(r) for r in rec.silences(events).collect()}
    at = lambda h: T0 + dt.timedelta(hours=h)
    assert got == {("a", at(5.9), at(12)), ("a", at(18), None), ("b", at(1), None)}


def test_message_quarantine_passes_each_clean_record_once(spark, tmp_path):
    def record(offset, value=b"fine", created=T0):
        return "app-logs", 0, offset, b"key", value, created, T0

    # Broken bytes and missing values made up for this test.
    rows = [record(1), record(2), record(2), record(3, None), record(4, b"\xff"), record(5, created=None),
            record(6, b"\xff", None), record(6, b"\xff", None)]
    spark.createDataFrame(rows, TOPIC_MESSAGES).write.parquet(str(tmp_path / "topic_messages.parquet"))
    held = jobs.message_quarantine(spark, str(tmp_path), str(tmp_path / "out"))
    assert {(r.msg_offset, r.copies, *r.reasons) for r in held.collect()} == {
        (2, 2, "duplicate"), (3, 1, "tombstone"), (4, 1, "bad_utf8"), (5, 1, "no_created_ts"),
        (6, 2, "bad_utf8", "duplicate", "no_created_ts")}
    clean = spark.read.parquet(str(tmp_path / "out" / "clean"))
    assert clean.columns == TOPIC_MESSAGES.fieldNames()
    assert sorted(r.msg_offset for r in clean.collect()) == [1, 2]


def test_event_quarantine_passes_the_first_of_repeated_events(spark, tmp_path):
    good = [("host", "a"), ("timestamp", "1772409600000")]
    # Broken bytes and headers made up for this test.
    rows = [(1, "agent", T0, good, b"x"), (2, "agent", T0, good, b"x"), (3, "agent", T0, good, b"\xff"),
            (4, "agent", T0, None, b"x"), (5, "agent", T0, good, b"y")]
    spark.createDataFrame(rows, LOG_EVENTS).write.parquet(str(tmp_path / "log_events.parquet"))
    held = jobs.log_event_quarantine(spark, str(tmp_path), str(tmp_path / "out"))
    assert {(r.event_id, *r.reasons) for r in held.collect()} == {
        (2, "redelivered"), (3, "bad_utf8"), (4, "bad_timestamp", "no_host")}
    clean = spark.read.parquet(str(tmp_path / "out" / "clean"))
    assert clean.columns == LOG_EVENTS.fieldNames()
    assert sorted(r.event_id for r in clean.collect()) == [1, 5]
