"""Reading a counter table from its delta writes.

A counter table is a set of delta rows
``(table_name, writer_id, batch_id, written_at, row_key, family, qualifier, delta)``.
Each ``(table_name, writer_id, batch_id)`` is one batch write; when a batch was
written more than once (a replay after a restart), only the rows of its latest
``written_at`` count. Rows equal in every column count once. A cell is
``(table_name, row_key, family, qualifier)`` and its total is the sum of the
effective deltas, in 64-bit integers that raise on overflow (ANSI mode).

The latest write of each batch comes from a tiny aggregation (one row per
batch write) that is broadcast after a size check, so the delta rows are never
shuffled by batch, where one large batch would land on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcounts.functions.time import bucket_start
from logcounts.operators.joins import broadcast_if_small

BATCH = ["table_name", "writer_id", "batch_id"]
CELL = ["table_name", "row_key", "family", "qualifier"]
DELTA_COLUMNS = BATCH + ["written_at", "row_key", "family", "qualifier", "delta"]


def checked_sum(col: str) -> F.Column:
    """64-bit sum that raises on overflow whatever the session's ANSI setting."""
    total = F.try_sum(col)
    overflowed = total.isNull() & (F.count(col) > 0)
    return F.when(overflowed, F.raise_error(F.lit(f"ARITHMETIC_OVERFLOW: sum of {col} exceeds 64 bits"))
                  ).otherwise(total).cast("bigint")


def _ts(moment) -> F.Column:
    if isinstance(moment, F.Column):
        return moment
    if isinstance(moment, dt.datetime):
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=dt.timezone.utc)
        micros = int(moment.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(micros))
    return F.to_timestamp(F.lit(moment))


def utc(moment: str) -> dt.datetime:
    """Parse ``'YYYY-MM-DD HH:MM:SS'`` as a UTC moment."""
    return dt.datetime.fromisoformat(moment).replace(tzinfo=dt.timezone.utc)


def latest_writes(deltas: DataFrame, as_of=None) -> DataFrame:
    """``(table_name, writer_id, batch_id, written_at)`` of each batch's latest
    write, among writes at or before ``as_of`` when given."""
    rows = deltas if as_of is None else deltas.where(F.col("written_at") <= _ts(as_of))
    return rows.groupBy(*BATCH).agg(F.max("written_at").alias("written_at"))


def effective_deltas(deltas: DataFrame, as_of=None, since=None,
                     only: DataFrame | None = None, distinct: bool = True) -> DataFrame:
    """Delta rows that count: each batch's latest write (as of ``as_of``), only
    if that write is at or after ``since`` (one moment, or a dict of moments
    by table name), with repeated rows once.

    ``only`` restricts the result to rows matching it on its columns; the
    latest write of a batch is still found over all of the batch's rows.
    ``distinct=False`` skips removing repeated rows (a shuffle of every row)
    for inputs that cannot hold any, such as writes made by ``CounterTable``.
    """
    rows = deltas.select(*DELTA_COLUMNS)
    if as_of is not None:
        rows = rows.where(F.col("written_at") <= _ts(as_of))
    latest = latest_writes(rows)
    if isinstance(since, dict):
        # Reset moments per table: a table without one keeps every write.
        moment = F.lit(None).cast("timestamp")
        for name, at in since.items():
            if at is not None:
                moment = F.when(F.col("table_name") == name, _ts(at)).otherwise(moment)
        latest = latest.where(moment.isNull() | (F.col("written_at") >= moment))
    elif since is not None:
        latest = latest.where(F.col("written_at") >= _ts(since))
    latest = broadcast_if_small(latest)
    if only is not None:
        rows = rows.join(only, only.columns, "left_semi")
    effective = rows.join(latest, BATCH + ["written_at"], "left_semi")
    return effective.dropDuplicates() if distinct else effective


def cell_totals(effective: DataFrame) -> DataFrame:
    """One row per cell with at least one effective row; zero totals kept."""
    return effective.groupBy(*CELL).agg(checked_sum("delta").alias("total"))


def totals(deltas: DataFrame, as_of=None, since=None) -> DataFrame:
    """Cell totals of landed delta rows under the replay rule."""
    return cell_totals(effective_deltas(deltas, as_of=as_of, since=since))


def qualifier_sums(effective: DataFrame) -> DataFrame:
    """Per table and qualifier, the sum over every row key and family."""
    return effective.groupBy("table_name", "qualifier").agg(checked_sum("delta").alias("total"))


def row_qualifier_totals(effective: DataFrame) -> DataFrame:
    """Per table, row key and qualifier, summed over families."""
    return (effective.groupBy("table_name", "row_key", "qualifier")
            .agg(checked_sum("delta").alias("total")))


def row_entries(cell_totals_df: DataFrame, table_name: str, row_key: str, family: str) -> DataFrame:
    """The ``(qualifier, total)`` pairs of one counter row and family."""
    return (cell_totals_df
            .where((F.col("table_name") == table_name) & (F.col("row_key") == row_key)
                   & (F.col("family") == family))
            .select("qualifier", "total"))


def row_maps(cell_totals_df: DataFrame) -> DataFrame:
    """One wide record per (table, row key, family): ``counters`` maps every
    qualifier to its total and ``n_counters`` counts the entries.

    The whole row becomes one value, so a row too wide for a task's memory
    fails; its cells are better read from the totals themselves.
    """
    return (cell_totals_df.groupBy("table_name", "row_key", "family")
            .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "total"))).alias("counters"))
            .withColumn("n_counters", F.size("counters").cast("bigint")))


def row_stats(cell_totals_df: DataFrame) -> DataFrame:
    """Per counter row and family: cells, zero and negative totals, sum, max."""
    return (cell_totals_df.groupBy("table_name", "row_key", "family")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count(F.when(F.col("total") == 0, 1)).alias("zero_cells"),
                 F.count(F.when(F.col("total") < 0, 1)).alias("negative_cells"),
                 checked_sum("total").alias("sum_total"),
                 F.max("total").alias("max_total")))


def lookup(requests: DataFrame, deltas: DataFrame) -> DataFrame:
    """Answer each request ``(request_id, table_name, row_key, qualifier)`` with
    the total over families of the exactly matching cells, 0 when none.

    Only cells that some request names are aggregated: the requested keys
    filter the deltas first (broadcast when their number allows).
    """
    keys = ["table_name", "row_key", "qualifier"]
    wanted = broadcast_if_small(
        requests.where(F.col("qualifier").isNotNull()).select(*keys).distinct())
    effective = effective_deltas(deltas, only=wanted)
    found = row_qualifier_totals(effective)
    return (requests.join(found, keys, "left")
            .select("request_id", F.coalesce("total", F.lit(0).cast("bigint")).alias("total")))


def change_between(deltas: DataFrame, t1, t2) -> DataFrame:
    """Per cell present as of ``t1`` or ``t2``: totals then and the change.

    One pass: each batch's latest write as of each moment is found together,
    and both totals come out of one aggregation.
    """
    rows = deltas.select(*DELTA_COLUMNS)
    index = rows.groupBy(*BATCH).agg(
        F.max(F.when(F.col("written_at") <= _ts(t1), F.col("written_at"))).alias("l1"),
        F.max(F.when(F.col("written_at") <= _ts(t2), F.col("written_at"))).alias("l2"))
    index = broadcast_if_small(index.where(F.col("l1").isNotNull() | F.col("l2").isNotNull()))
    marked = (rows.join(index, BATCH)
              .where((F.col("written_at") == F.col("l1")) | (F.col("written_at") == F.col("l2")))
              .dropDuplicates(DELTA_COLUMNS))
    at1 = F.col("written_at") == F.col("l1")
    at2 = F.col("written_at") == F.col("l2")
    return (marked.groupBy(*CELL)
            .agg(F.sum(F.when(at1, F.col("delta")).otherwise(0)).alias("before"),
                 F.sum(F.when(at2, F.col("delta")).otherwise(0)).alias("after"),
                 F.max(at1).alias("in1"), F.max(at2).alias("in2"))
            .where(F.col("in1") | F.col("in2"))
            .select(*CELL, "before", "after", (F.col("after") - F.col("before")).alias("change")))


def batch_audit(deltas: DataFrame) -> DataFrame:
    """Per writer: batches, writes, replayed batches, batch range and gaps,
    first and last write, and distinct delta rows."""
    per_write = (deltas.select(*DELTA_COLUMNS).dropDuplicates()
                 .groupBy(*BATCH, "written_at").agg(F.count(F.lit(1)).alias("cells")))
    per_batch = (per_write.groupBy(*BATCH)
                 .agg(F.count(F.lit(1)).alias("writes"), F.sum("cells").alias("cells"),
                      F.min("written_at").alias("first_write"),
                      F.max("written_at").alias("last_write")))
    return (per_batch.groupBy("table_name", "writer_id")
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum("writes").alias("writes"),
                 F.count(F.when(F.col("writes") > 1, 1)).alias("replayed_batches"),
                 F.min("batch_id").alias("first_batch"),
                 F.max("batch_id").alias("last_batch"),
                 F.min("first_write").alias("first_write"),
                 F.max("last_write").alias("last_write"),
                 F.sum("cells").alias("cells"))
            .withColumn("missing_batches",
                        F.col("last_batch") - F.col("first_batch") + 1 - F.col("batches"))
            .select("table_name", "writer_id", "batches", "writes", "replayed_batches",
                    "first_batch", "last_batch", "missing_batches", "first_write",
                    "last_write", "cells"))


def reconcile(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Qualifiers whose stored total (0 if absent) differs from a recount
    ``(word, n)`` (0 if absent)."""
    s = stored.select("qualifier", F.col("total").alias("stored"))
    r = recounted.select(F.col("word").alias("qualifier"), F.col("n").alias("recounted"))
    zero = F.lit(0).cast("bigint")
    return (s.join(r, "qualifier", "full")
            .select("qualifier", F.coalesce("stored", zero).alias("stored"),
                    F.coalesce("recounted", zero).alias("recounted"))
            .where(F.col("stored") != F.col("recounted"))
            .withColumn("diff", F.col("stored") - F.col("recounted")))


COUNTER_ROW = ["table_name", "row_key", "family"]


def corrections(stored: DataFrame, topic_counts: DataFrame, settings: DataFrame) -> DataFrame:
    """What must be added to each cell so that it equals a recount of its topics.

    ``topic_counts`` has ``topic``, ``word`` and ``n``. Only counter rows that an
    enabled job in ``settings`` feeds are compared; jobs that share a cell add up.
    """
    jobs = broadcast_if_small(settings.where("enabled").select(
        "table_name", F.coalesce("row_key", F.lit("Counter")).alias("row_key"), "family",
        F.explode(F.array_distinct(F.split("topics", ",", -1))).alias("topic")))
    cell = [*COUNTER_ROW, "qualifier"]
    wanted = (topic_counts.join(jobs, "topic").withColumnRenamed("word", "qualifier")
              .groupBy(*cell).agg(checked_sum("n").alias("wanted")))
    held = stored.join(jobs, COUNTER_ROW, "left_semi").select(*cell, F.col("total").alias("stored"))
    zero = F.lit(0).cast("bigint")
    return (held.join(wanted, cell, "full")
            .select(*cell, F.coalesce("stored", zero).alias("stored"), F.coalesce("wanted", zero).alias("wanted"))
            .withColumn("correction", F.col("wanted") - F.col("stored")).where("correction <> 0"))


def counted_cells(effective: DataFrame) -> DataFrame:
    """Cell totals with ``writes``, the number of effective rows behind each."""
    return effective.groupBy(*CELL).agg(checked_sum("delta").alias("total"), F.count(F.lit(1)).alias("writes"))


def with_later_writes(cells: DataFrame, batches: DataFrame, folded: DataFrame, later: DataFrame,
                      since=None) -> DataFrame:
    """Compacted cells brought up to date without reading what they were made from.

    ``cells`` comes from :func:`counted_cells`, ``batches`` lists the latest write of
    each compacted batch (:func:`latest_writes`) and ``folded`` holds their delta rows.
    A batch in ``later`` that was compacted before is replaced: its old rows, the only
    ones looked up in ``folded``, are taken off again. Writes before ``since`` don't
    count, in ``cells`` as in ``later``. The result has the columns of ``cells``.
    """
    known = batches.select(*BATCH, F.col("written_at").alias("folded_at"))
    newer = (latest_writes(later).join(known, BATCH, "left")
             .where("folded_at IS NULL OR written_at > folded_at"))
    replaced = newer.where("folded_at IS NOT NULL").select(*BATCH, F.col("folded_at").alias("written_at"))
    if since is not None:
        newer, replaced = (d.where(F.col("written_at") >= _ts(since)) for d in (newer, replaced))
    added = later.join(broadcast_if_small(newer.select(*BATCH, "written_at")), [*BATCH, "written_at"], "left_semi")
    changes = added.select(*CELL, F.col("delta").alias("total"), F.lit(1).cast("bigint").alias("writes"))
    # The bounds let the scan pass over files and row groups without a replaced batch.
    writer, writer_to, batch, batch_to = replaced.agg(
        F.min("writer_id"), F.max("writer_id"), F.min("batch_id"), F.max("batch_id")).first()
    if writer is not None:
        old = folded.where(F.col("writer_id").between(writer, writer_to) & F.col("batch_id").between(batch, batch_to))
        old = old.join(broadcast_if_small(replaced), [*BATCH, "written_at"], "left_semi")
        changes = changes.unionByName(old.select(
            *CELL, (-F.col("delta")).alias("total"), F.lit(-1).cast("bigint").alias("writes")))
    changes = changes.where("row_key IS NOT NULL")
    return (cells.select(*CELL, "total", "writes").unionByName(changes).groupBy(*CELL)
            .agg(checked_sum("total").alias("total"), F.sum("writes").alias("writes")).where("writes > 0"))


def lookup_outcomes(requests: DataFrame, deltas: DataFrame) -> DataFrame:
    """Why each lookup request returns what it returns.

    ``hit``: the exact counter exists. ``null_qualifier``: nothing was named.
    ``unknown_table``: the table has no writes. ``variant``: a stored counter of
    the same row differs only by case or surrounding spaces. ``absent``:
    nothing close is stored. All joins are on keys of the requests, whose
    stored side is reduced to the requested rows first.
    """
    keys = ["table_name", "row_key", "qualifier"]
    norm = F.lower(F.trim(F.col("qualifier")))
    wanted_rows = broadcast_if_small(requests.select("table_name", "row_key").distinct())
    stored = (row_qualifier_totals(effective_deltas(deltas, only=wanted_rows))
              .select(*keys, F.lit(True).alias("exact")))
    variants = (stored.select("table_name", "row_key", norm.alias("norm")).distinct()
                .withColumn("variant", F.lit(True)))
    written = deltas.select("table_name").distinct().withColumn("written", F.lit(True))
    outcome = (F.when(F.col("qualifier").isNull(), "null_qualifier")
               .when(F.col("exact"), "hit")
               .when(F.col("written").isNull(), "unknown_table")
               .when(F.col("variant"), "variant")
               .otherwise("absent"))
    return (requests.select("request_id", *keys, norm.alias("norm"))
            .join(stored, keys, "left")
            .join(variants, ["table_name", "row_key", "norm"], "left")
            .join(written, "table_name", "left")
            .select("request_id", "table_name", outcome.alias("outcome")))


def write_volume(deltas: DataFrame) -> DataFrame:
    """Per table and UTC day of ``written_at``: batch writes, delta rows and
    distinct cells written, the figures that size compaction and show how fast
    small files accumulate. Replays count as writes here."""
    day = bucket_start("written_at", 86400).alias("day")
    rows = deltas.select(*DELTA_COLUMNS).dropDuplicates().select("*", day)
    per_write = (rows.groupBy("table_name", "day", "writer_id", "batch_id", "written_at")
                 .agg(F.count(F.lit(1)).alias("rows")))
    cells = (rows.select("table_name", "day", "row_key", "family", "qualifier").distinct()
             .groupBy("table_name", "day").agg(F.count(F.lit(1)).alias("cells")))
    return (per_write.groupBy("table_name", "day")
            .agg(F.count(F.lit(1)).alias("writes"), F.sum("rows").alias("rows"))
            .join(cells, ["table_name", "day"])
            .select("table_name", "day", "writes", "rows", "cells"))


def stored_files(listing: DataFrame) -> DataFrame:
    """Per table and folder of a storage listing: data files, their bytes and the
    latest change. Paths with a part that starts with ``_`` or ``.`` hold markers,
    checksums and leftovers of failed tasks and are left out."""
    data = listing.where(F.col("file_path").contains("/") & ~F.col("file_path").rlike("(^|/)[_.]"))
    return (data.groupBy(F.substring_index("file_path", "/", 1).alias("table_name"),
                         F.regexp_replace("file_path", r"/[^/]*\z", "").alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("file_bytes").alias("bytes"),
                 F.max("modified_at").alias("last_modified")))


COUNTER = ["table_name", "row_key", "qualifier"]


def counter_history(deltas: DataFrame) -> DataFrame:
    """Every total that each counter ever had: ``table_name``, ``row_key``, ``qualifier``, ``since``, ``total``.

    A write counts from its ``written_at`` until the same batch is written again, so each
    delta row is one change at its own time and its reverse at the time of the next write.
    """
    rows = deltas.select(*DELTA_COLUMNS).dropDuplicates()
    writes = rows.select(*BATCH, "written_at").distinct()
    writes = writes.withColumn("replaced_at", F.lead("written_at").over(Window.partitionBy(*BATCH).orderBy("written_at")))
    rows = rows.join(broadcast_if_small(writes), BATCH + ["written_at"])
    changes = rows.select(*COUNTER, F.explode(F.array(
        F.struct(F.col("written_at").alias("since"), F.col("delta").alias("change")),
        F.struct(F.col("replaced_at").alias("since"), (-F.col("delta")).alias("change")))).alias("c"))
    changes = changes.select(*COUNTER, "c.*").where("since IS NOT NULL")
    changes = changes.groupBy(*COUNTER, "since").agg(checked_sum("change").alias("change"))
    so_far = Window.partitionBy(*COUNTER).orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(*COUNTER, "since", F.sum("change").over(so_far).alias("total"))


def write_history(history: DataFrame, path: str) -> None:
    """Store a history in the order of counters and time, so that a lookup skips all
    files and row groups but those that hold its counter around its moment."""
    order = [*COUNTER, "since"]
    history.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def past_total(history: DataFrame, table_name: str, row_key: str, qualifier: str, as_of) -> DataFrame:
    """What a lookup of one counter returned at ``as_of``; 0 if it did not exist."""
    known = history.where((F.col("table_name") == table_name) & (F.col("row_key") == row_key)
                          & (F.col("qualifier") == qualifier) & (F.col("since") <= _ts(as_of)))
    return known.agg(F.coalesce(F.max_by("total", "since"), F.lit(0)).alias("total"))


def past_lookups(requests: DataFrame, history: DataFrame) -> DataFrame:
    """What each lookup request returned when it was asked: ``request_id``, ``total``.

    Requests are sorted in among the totals of their counter, one day at a time; the
    total that a day starts with comes from one summary row per counter and day.
    """
    asked = requests.where("qualifier IS NOT NULL")
    wanted = broadcast_if_small(asked.select(*COUNTER).distinct())
    known = history.join(wanted, COUNTER, "left_semi")
    rows = known.select(*COUNTER, F.col("since").alias("at"), "total", F.lit(None).cast("bigint").alias("request_id"))
    rows = rows.unionAll(asked.select(*COUNTER, "requested_at", F.lit(None).cast("bigint"), "request_id"))
    rows = rows.withColumn("day", bucket_start("at", 86_400))
    by_day = Window.partitionBy(*COUNTER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*COUNTER, "day").agg(F.max_by("total", F.when(F.col("total").isNotNull(), F.col("at"))).alias("last"))
    days = days.select(*COUNTER, "day", F.last("last", ignorenulls=True).over(by_day).alias("inherited"))
    in_day = Window.partitionBy(*COUNTER, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("latest", F.last("total", ignorenulls=True).over(in_day)).where("request_id IS NOT NULL")
    answers = found.join(days, [*COUNTER, "day"]).select(
        "request_id", F.coalesce("latest", "inherited", F.lit(0)).alias("total"))
    return answers.unionAll(requests.where("qualifier IS NULL").select("request_id", F.lit(0).cast("bigint")))
