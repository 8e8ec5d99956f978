import datetime as dt
import os

from pyspark.sql import functions as F

from logcounts.operators import activity
from logcounts.plans.activity import log_search_index


def at(day, hour):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def test_sessions_across_days(spark):
    # Audit lines made up for this test.
    lines = [(at(2, 1), "action=logout"), (at(2, 2), "action=login"), (at(3, 1), "action=login"),
             (at(4, 1), "action=logout"), (at(4, 2), "action=logout"), (at(6, 1), "action=login")]
    rows = [("a", 0, i, ts, f"user=ann {action} result=ok".encode()) for i, (ts, action) in enumerate(lines)]
    rows += [("a", 0, 90, at(2, 3), b"user= action=login result=ok"), ("a", 0, 91, at(2, 3), None),
             ("a", 0, 92, at(2, 3), b"user=ann action=logout result=denied")]
    records = spark.createDataFrame(rows, "topic string, part_no int, msg_offset bigint, appended_ts timestamp, msg_value binary")
    found = activity.sessions(activity.login_events(records)).select(
        "user_name", "session_no", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "logins").collect()
    assert sorted(map(tuple, found)) == [("ann", 1, at(2, 2).timestamp(), at(4, 1).timestamp(), 2),
                                         ("ann", 2, at(6, 1).timestamp(), None, 1)]


def test_lookup_finds_records_and_skips_other_words(spark, sf0001, tmp_path):
    index = log_search_index(spark, sf0001, str(tmp_path / "index"))
    word = index.groupBy("word").count().orderBy(F.desc("count"), "word").first().word
    found = {tuple(r) for r in activity.find_word(index, word).collect()}
    raw = spark.read.parquet(os.path.join(sf0001, "topic_messages.parquet")).where("msg_value IS NOT NULL").collect()
    assert found == {(r.topic, r.part_no, r.msg_offset) for r in raw
                     if word in bytes(r.msg_value).decode("utf-8", "replace").split(" ")}
    plan = activity.find_word(index, word)._jdf.queryExecution().toString()
    assert "EqualTo(word," in plan
    ranges = sorted(tuple(r)[1:] for r in index.groupBy(F.input_file_name()).agg(F.min("word"), F.max("word")).collect())
    assert all(low[1] <= high[0] for low, high in zip(ranges, ranges[1:]))


def test_bursts_without_records(spark):
    hourly = spark.createDataFrame([], "hour_start timestamp, word string, n bigint")
    assert activity.bursts(hourly, None).count() == 0


def test_copies_are_listed_once(spark):
    rows = spark.createDataFrame([("t", 0, 5, b"a b a"), ("t", 0, 3, b"a"), ("t", 0, 5, b"a b a")],
                                 "topic string, part_no int, msg_offset bigint, msg_value binary")
    found = activity.word_postings(rows.selectExpr("*", "TIMESTAMP '2026-03-02 00:00:00' AS appended_ts")).collect()
    assert {r.word: r.offsets for r in found} == {"a": [3, 5], "b": [5]}
