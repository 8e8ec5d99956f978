"""Sketches of words: count-min counts, heavy hitters, and distinct words over any time.

A count-min sketch has ``depth`` rows of ``width`` counters. Every token adds 1
to one counter per row, chosen by a per-row hash of the word; a word's estimate
is the smallest of its counters. It never undercounts, and with
``width = ceil(2e / eps)`` each row overcounts by more than ``eps * N`` with
probability at most ``1 / (2e)``, so all ``depth`` rows do so with probability
at most ``(2e) ** -depth``.

The sketch is built as an ordinary aggregation keyed by ``(row, bucket)``:
each task combines its tokens into at most ``depth * width`` partial counters
before the shuffle, so the sketch's size is fixed by ``eps`` and ``depth``,
never by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcounts.functions.time import bucket_start
from logcounts.session import stored


def sketch_width(eps: float) -> int:
    """Counters per row for an overcount of at most ``eps`` times all tokens."""
    return math.ceil(2 * math.e / eps)


def buckets(word_col: str, width: int, depth: int) -> F.Column:
    """The word's counter index in each sketch row (row ``i`` hashes ``(i, word)``)."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), F.col(word_col)), F.lit(width)) for i in range(depth)])


def count_min_sketch(token_rows: DataFrame, width: int, depth: int) -> DataFrame:
    """Counters ``(row, bucket, n)`` of the sketch of the ``word`` column."""
    return (token_rows.select(F.posexplode(buckets("word", width, depth)).alias("row", "bucket"))
            .groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("n")))


def estimate(words: DataFrame, sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """``(word, n_est)`` for every row of ``words`` (one row per distinct word).

    The sketch side has at most ``depth * width`` rows by construction, which
    is what makes broadcasting it safe.
    """
    probes = words.select("word", F.posexplode(buckets("word", width, depth)).alias("row", "bucket"))
    return (probes.join(F.broadcast(sketch), ["row", "bucket"])
            .groupBy("word").agg(F.min("n").alias("n_est")))


def approx_counts(token_rows: DataFrame, eps: float = 0.0005, depth: int = 5) -> DataFrame:
    """Count-min estimate for every distinct word: never below the truth, and
    above it by at most ``eps`` times all tokens except with small probability."""
    width = sketch_width(eps)
    sketch = count_min_sketch(token_rows, width, depth)
    words = token_rows.select("word").distinct()
    return estimate(words, sketch, width, depth)


def heavy_hitters(token_rows: DataFrame, share: float = 0.001, eps: float = 0.0001,
                  depth: int = 4) -> DataFrame:
    """Every word holding at least ``share`` of all tokens, with its count.

    Pass one builds a count-min sketch and keeps, per row, the counters of at
    least ``share * N``; a row sums to ``N``, so at most ``1 / share`` counters
    per row qualify and that list is small enough to ship in the plan. Pass two
    keeps only tokens whose counters are all heavy (every true heavy hitter
    does, since estimates never undercount), counts those exactly and reports
    words reaching ``share * N``. The reported counts are exact.
    """
    width = sketch_width(eps)
    sketch = count_min_sketch(token_rows, width, depth)
    heavy_rows = (sketch.withColumn("total", F.sum("n").over(Window.partitionBy("row")))
                  .where(F.col("n") >= F.lit(share) * F.col("total"))
                  .groupBy("row").agg(F.collect_list("bucket").alias("heavy"),
                                      F.first("total").alias("total")))
    # At most depth * (1 / share) bucket numbers: bounded by the parameters.
    plan = {r.row: (list(r.heavy), r.total) for r in heavy_rows.collect()}
    if len(plan) < depth:
        return token_rows.sparkSession.createDataFrame([], "word string, n_est bigint")
    total = plan[0][1]
    probe = buckets("word", width, depth)
    keep = F.lit(True)
    for i in range(depth):
        keep = keep & F.array_contains(F.array(*[F.lit(b) for b in plan[i][0]]), probe[i])
    counted = (token_rows.where(keep).groupBy("word").agg(F.count(F.lit(1)).alias("n_est")))
    return counted.where(F.col("n_est") >= F.lit(share * total))


def distinct_words(token_rows: DataFrame, rsd: float = 0.01, by: list[str] | tuple = ()) -> DataFrame:
    """HyperLogLog++ estimate of distinct words (``rsd`` relative standard
    deviation), per ``by`` group; partial sketches merge after the shuffle."""
    agg = F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")
    if by:
        return token_rows.groupBy(*by).agg(agg)
    return token_rows.agg(agg)


# Log2 of a summary's registers: a standard error of 0.8%.
SUMMARY_BITS = 14


def hourly_summaries(token_rows: DataFrame, ts_col: str = "appended_ts") -> DataFrame:
    """One mergeable summary of the distinct words of each UTC hour: ``hour_start``, ``summary``.

    Words go in as hashes, since the sketch itself would skip empty words.
    """
    return (token_rows.groupBy(bucket_start(ts_col, 3600).alias("hour_start"))
            .agg(F.hll_sketch_agg(F.xxhash64("word"), F.lit(SUMMARY_BITS)).alias("summary")))


def distinct_between(summaries: DataFrame, start, end) -> DataFrame:
    """Estimated distinct words of the whole hours from ``start`` to before ``end``, from summaries alone."""
    hours = summaries.where((F.col("hour_start") >= F.lit(start)) & (F.col("hour_start") < F.lit(end)))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("summary"))
    return hours.agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("distinct_words"))


def _trailing(summaries: DataFrame, steps: int, hours: int) -> DataFrame:
    """Each hour's union with those ``hours``, ``2 * hours`` ... before it, ``steps`` in all."""
    later = F.explode(F.array(*[F.col("hour_start") + F.expr(f"INTERVAL {i * hours} HOURS") for i in range(steps)]))
    return (summaries.select(later.alias("hour_start"), "summary")
            .groupBy("hour_start").agg(F.hll_union_agg("summary").alias("summary")))


def rolling_distinct(summaries: DataFrame) -> DataFrame:
    """Distinct words of the last day and the last week at each hour that has a summary.

    A week is put together from seven days, so each summary is merged 31 times, not 192.
    """
    days = stored(_trailing(summaries, 24, 1), "daily-summaries")
    weeks = _trailing(days, 7, 24)

    def estimated(df: DataFrame, name: str) -> DataFrame:
        return df.select("hour_start", F.hll_sketch_estimate("summary").cast("double").alias(name))

    return (summaries.select("hour_start").join(estimated(days, "last_day"), "hour_start")
            .join(estimated(weeks, "last_week"), "hour_start"))
