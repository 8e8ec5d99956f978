"""How long the word counter takes for each micro-batch, to check its batch interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logcounts.sources.counter_table import CounterTable
from logcounts.streaming.jobs import unique_records, word_counters

METRICS = "batch records"


def measured_word_counters(records: DataFrame, table: CounterTable, checkpoint: str,
                           trigger: dict | None = None, dedupe_within: str | None = None) -> StreamingQuery:
    """:func:`word_counters` that also notes each micro-batch's distinct records and
    latest arrival; read them with :func:`batch_durations`."""
    unique = unique_records(records, dedupe_within, ["appended_ts", "msg_value"])
    noted = unique.observe(METRICS, F.count(F.lit(1)).alias("records"),
                           F.unix_date(F.to_date(F.max("appended_ts"))).alias("day"))
    return word_counters(noted, table, checkpoint, trigger=trigger, redelivered=False)


def batch_durations(query: StreamingQuery, table: CounterTable, interval_ms: int = 2000) -> DataFrame:
    """One row per micro-batch with records, of those whose progress the query still
    holds (``spark.sql.streaming.numRecentProgressUpdates``, 100 by default).

    Columns: ``batch_id``, ``landed_day`` (of its latest arrival), ``records``,
    ``tokens`` (what it added to ``table``), ``duration_ms`` (from its start until the
    counts are stored) and ``within_interval``.
    """
    spark = table.spark
    seen = []
    for progress in query.recentProgress:
        noted = progress.observedMetrics.get(METRICS)
        if noted and noted.records:
            seen.append((progress.batchId, noted.day, noted.records, progress.durationMs["triggerExecution"]))
    batches = spark.createDataFrame(seen, "batch_id bigint, day int, records bigint, duration_ms bigint")
    added = (table.stored_deltas().where(F.col("writer_id") == query.id)
             .groupBy("batch_id").agg(F.sum("delta").alias("tokens")))
    return batches.join(added, "batch_id", "left").select(
        "batch_id", F.date_from_unix_date("day").alias("landed_day"), "records",
        F.coalesce("tokens", F.lit(0).cast("bigint")).alias("tokens"), "duration_ms",
        (F.col("duration_ms") <= interval_ms).alias("within_interval"))
