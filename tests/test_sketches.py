"""Sketch estimates against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from logcounts.operators import sketches as sk
from logcounts.plans import sketches, words


def test_approx_word_count_bounds(spark, sf001):
    exact = words.word_count(spark, sf001)
    total = exact.agg(F.sum("n")).first()[0]
    joined = sketches.approx_word_count(spark, sf001).join(exact, "word", "full").collect()
    assert all(r.n is not None and r.n_est is not None for r in joined)
    assert all(r.n_est >= r.n for r in joined)
    within = sum(1 for r in joined if r.n_est <= r.n + 0.0005 * total)
    assert within >= 0.99 * len(joined)


def test_heavy_hitters_are_exactly_the_frequent_words(spark, sf001):
    exact = {r.word: r.n for r in words.word_count(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in sketches.heavy_hitter_words(spark, sf001).collect()}
    assert {k for k, v in exact.items() if v >= 0.001 * total} <= set(got)
    assert not {k for k, v in exact.items() if v < 0.0005 * total} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.0005 * total for k in got)


def test_distinct_words_within_five_percent(spark, sf001):
    exact = words.record_words(spark, sf001).select("word").distinct().count()
    est = sketches.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact
    hourly = sketches.approx_distinct_words_per_hour(spark, sf001)
    truth = (words.record_words(spark, sf001, keep=["appended_ts"])
             .groupBy(F.date_trunc("hour", "appended_ts").alias("hour_start"))
             .agg(F.countDistinct("word").alias("e")))
    rows = hourly.join(truth, "hour_start", "full").collect()
    assert rows and all(abs(r.distinct_words - r.e) <= 0.05 * r.e for r in rows)


def test_rolling_distinct_words_within_five_percent(spark, sf001):
    rolling = {r.hour_start: r for r in sketches.distinct_words_rolling(spark, sf001).collect()}
    words_by_hour = {}
    tokens = words.record_words(spark, sf001, keep=["appended_ts"])
    for r in tokens.select(F.date_trunc("hour", "appended_ts").alias("hour"), "word").distinct().collect():
        words_by_hour.setdefault(r.hour, set()).add(r.word)
    assert set(rolling) == set(words_by_hour)
    for hour, row in rolling.items():
        for estimate, hours in ((row.last_day, 24), (row.last_week, 168)):
            exact = len(set().union(*(found for other, found in words_by_hour.items()
                                      if 0 <= (hour - other).total_seconds() < hours * 3600)))
            assert abs(estimate - exact) <= 0.05 * exact


def test_any_range_is_answered_from_summaries(spark):
    rows = spark.range(5000).selectExpr("TIMESTAMP '2026-03-02 00:30:00' + make_interval(0, 0, 0, 0, id DIV 1000) AS appended_ts",
                                        "IF(id = 0, '', CAST(id % 1500 AS STRING)) AS word")
    summaries = sk.hourly_summaries(rows)
    found = sk.distinct_between(summaries, dt.datetime(2026, 3, 2, 0), dt.datetime(2026, 3, 2, 2)).first()[0]
    assert abs(found - 1501) <= 0.05 * 1501
    assert sk.distinct_between(summaries, dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 4)).first()[0] == 0
