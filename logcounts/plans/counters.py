"""Counter-table jobs: reading, looking up, listing, resetting, compacting and
auditing the stored delta writes, and adding new batches to them.

``counter_deltas`` is the landed counter table (all tables, one row per cell
per batch write). Jobs that write create their tables under a fresh folder in
the shared checkpoint folder; the landed rows of a table serve as its
read-only history.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcounts.operators import counters as ctr
from logcounts.operators import records as rec
from logcounts.operators import words as w
from logcounts.plans import duck_sql as q
from logcounts.plans.words import record_words
from logcounts.session import fresh_dir, stored
from logcounts.sources import tables
from logcounts.sources.counter_table import CounterTable, cell_counts, word_increments
from logcounts.sources.schemas import COUNTER_DELTAS


def table_history(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Landed delta rows of one counter table; the filter reaches the scan."""
    deltas = tables.counter_deltas(spark, data_dir)
    return deltas.where(F.col("table_name") == table_name)


def open_with_history(spark: SparkSession, data_dir: str, table_name: str,
                      root: str | None = None) -> CounterTable:
    """A new writable table folder on top of the landed history of ``table_name``."""
    root = root or fresh_dir(spark, "counter_tables")
    return CounterTable(spark, f"{root}/{table_name}", table_name,
                        base=table_history(spark, data_dir, table_name))


# ------------------------------------------------------------------ reading


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current total of every cell, replayed batches counted once."""
    return ctr.totals(tables.counter_deltas(spark, data_dir))


COUNTER_TOTALS_SQL = q.WITH_EFFECTIVE + "SELECT * FROM cells"


def counter_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed deltas summed per table and counter name over rows and families."""
    return ctr.qualifier_sums(ctr.effective_deltas(tables.counter_deltas(spark, data_dir)))


COUNTER_SUM_SQL = (q.WITH_EFFECTIVE + "SELECT table_name, qualifier, sum(delta)::BIGINT AS total "
                   "FROM effective GROUP BY ALL")


def row_counter_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per table, row key and counter name, over families."""
    return ctr.row_qualifier_totals(ctr.effective_deltas(tables.counter_deltas(spark, data_dir)))


ROW_COUNTER_SUM_SQL = (q.WITH_EFFECTIVE + "SELECT table_name, row_key, qualifier, "
                       "sum(delta)::BIGINT AS total FROM effective GROUP BY ALL")


def row_counter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counter row and family as one record mapping counter name to total."""
    return ctr.row_maps(counter_totals(spark, data_dir))


ROW_COUNTER_MAP_SQL = (q.WITH_EFFECTIVE + "SELECT table_name, row_key, family, "
                       "map_from_entries(list((qualifier, total))) AS counters, count(*) AS n_counters "
                       "FROM cells GROUP BY ALL")


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every lookup request with the counter's total, 0 when absent."""
    return ctr.lookup(tables.counter_lookups(spark, data_dir), tables.counter_deltas(spark, data_dir))


COUNTER_LOOKUP_SQL = (
    q.WITH_EFFECTIVE + ", t AS (SELECT table_name, row_key, qualifier, sum(total)::BIGINT AS total "
    "FROM cells GROUP BY ALL) SELECT request_id, coalesce(t.total, 0)::BIGINT AS total "
    "FROM counter_lookups l LEFT JOIN t USING (table_name, row_key, qualifier)")


def counter_lookup_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """What each lookup returned at the moment it was asked. The history of all totals is
    written to ``out`` (default: a new folder) for :func:`operators.counters.past_total`."""
    history = ctr.counter_history(tables.counter_deltas(spark, data_dir))
    path = out or fresh_dir(spark, "counter-history")
    ctr.write_history(history, path)
    return ctr.past_lookups(tables.counter_lookups(spark, data_dir), spark.read.schema(history.schema).parquet(path))


COUNTER_LOOKUP_HISTORY_SQL = """
WITH known AS (SELECT DISTINCT l.request_id, l.qualifier AS wanted, l.row_key AS wanted_row, d.*
    FROM counter_lookups l JOIN counter_deltas d ON d.table_name = l.table_name AND d.written_at <= l.requested_at),
latest AS (SELECT *, max(written_at) OVER (PARTITION BY request_id, writer_id, batch_id) AS newest FROM known),
found AS (SELECT request_id, sum(delta) AS total FROM latest
    WHERE written_at = newest AND row_key = wanted_row AND qualifier = wanted GROUP BY request_id)
SELECT request_id, coalesce(total, 0)::BIGINT AS total FROM counter_lookups LEFT JOIN found USING (request_id)
"""


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests per table and outcome (hit, variant of a stored name,
    absent, unknown table, no name), to explain lookups that return zero."""
    outcomes = ctr.lookup_outcomes(tables.counter_lookups(spark, data_dir),
                                   tables.counter_deltas(spark, data_dir))
    return outcomes.groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("requests"))


LOOKUP_MISS_REPORT_SQL = (
    q.WITH_EFFECTIVE + ", t AS (SELECT DISTINCT table_name, row_key, qualifier FROM effective), "
    "v AS (SELECT DISTINCT table_name, row_key, lower(trim(qualifier)) AS norm FROM t), "
    "w AS (SELECT DISTINCT table_name FROM counter_deltas) "
    "SELECT l.table_name, CASE WHEN l.qualifier IS NULL THEN 'null_qualifier' "
    "WHEN EXISTS (SELECT 1 FROM t WHERE t.table_name = l.table_name AND t.row_key = l.row_key "
    "AND t.qualifier = l.qualifier) THEN 'hit' "
    "WHEN l.table_name NOT IN (SELECT table_name FROM w) THEN 'unknown_table' "
    "WHEN EXISTS (SELECT 1 FROM v WHERE v.table_name = l.table_name AND v.row_key = l.row_key "
    "AND v.norm = lower(trim(l.qualifier))) THEN 'variant' ELSE 'absent' END AS outcome, "
    "count(*) AS requests FROM counter_lookups l GROUP BY ALL")


ENTRIES_TABLE, ENTRIES_ROW, ENTRIES_FAMILY = "word_totals", "Counter", "c"


def counter_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counters of one row: each counter name with its total."""
    totals = ctr.totals(table_history(spark, data_dir, ENTRIES_TABLE))
    return ctr.row_entries(totals, ENTRIES_TABLE, ENTRIES_ROW, ENTRIES_FAMILY)


COUNTER_ENTRIES_SQL = (q.WITH_EFFECTIVE + "SELECT qualifier, total FROM cells WHERE "
                       "table_name = 'word_totals' AND row_key = 'Counter' AND family = 'c'")

AS_OF = ctr.utc("2026-03-06 12:00:00")


def counter_totals_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every cell's total as it stood at ``as_of``."""
    return ctr.totals(tables.counter_deltas(spark, data_dir), as_of=as_of)


COUNTER_TOTALS_AS_OF_SQL = q.WITH_EFFECTIVE.replace(
    "FROM counter_deltas)", "FROM counter_deltas WHERE written_at <= TIMESTAMPTZ '2026-03-06 12:00:00+00')"
) + "SELECT * FROM cells"

CHANGE_FROM, CHANGE_TO = ctr.utc("2026-03-04 00:00:00"), ctr.utc("2026-03-06 00:00:00")


def counter_change_between(spark: SparkSession, data_dir: str, t1: dt.datetime = CHANGE_FROM,
                           t2: dt.datetime = CHANGE_TO) -> DataFrame:
    """How much each cell changed between ``t1`` and ``t2``."""
    return ctr.change_between(tables.counter_deltas(spark, data_dir), t1, t2)


def _cells_as_of(moment: str, name: str) -> str:
    return q.EFFECTIVE.replace(
        "FROM counter_deltas)", f"FROM counter_deltas WHERE written_at <= TIMESTAMPTZ '{moment}+00')"
    ).replace("deltas AS", f"deltas_{name} AS").replace("FROM deltas", f"FROM deltas_{name}").replace(
        "latest AS", f"latest_{name} AS").replace("JOIN latest", f"JOIN latest_{name}").replace(
        "effective AS", f"effective_{name} AS").replace("FROM effective", f"FROM effective_{name}").replace(
        "cells AS", f"cells_{name} AS")


COUNTER_CHANGE_BETWEEN_SQL = (
    f"WITH {_cells_as_of('2026-03-04 00:00:00', 'a')}, {_cells_as_of('2026-03-06 00:00:00', 'b')} "
    "SELECT table_name, row_key, family, qualifier, coalesce(a.total, 0)::BIGINT AS before, "
    "coalesce(b.total, 0)::BIGINT AS after, (coalesce(b.total, 0) - coalesce(a.total, 0))::BIGINT AS change "
    "FROM cells_a a FULL JOIN cells_b b USING (table_name, row_key, family, qualifier)")


def counter_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writer: batches, writes, replays, batch-number gaps and cells."""
    return ctr.batch_audit(tables.counter_deltas(spark, data_dir))


COUNTER_BATCH_AUDIT_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM counter_deltas), b AS (SELECT table_name, writer_id, batch_id, "
    "count(DISTINCT written_at) AS writes, count(*) AS cells, min(written_at) AS w0, max(written_at) AS w1 "
    "FROM d GROUP BY ALL) SELECT table_name, writer_id, count(*) AS batches, sum(writes)::BIGINT AS writes, "
    "count(*) FILTER (WHERE writes > 1) AS replayed_batches, min(batch_id) AS first_batch, "
    "max(batch_id) AS last_batch, max(batch_id) - min(batch_id) + 1 - count(*) AS missing_batches, "
    f"min({q.utc('w0')}) AS first_write, max({q.utc('w1')}) AS last_write, sum(cells)::BIGINT AS cells "
    "FROM b GROUP BY ALL")


def counter_write_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counter table and day: batch writes, delta rows and cells written."""
    return ctr.write_volume(tables.counter_deltas(spark, data_dir))


COUNTER_WRITE_VOLUME_SQL = (
    "WITH d AS (SELECT DISTINCT *, date_trunc('day', written_at AT TIME ZONE 'UTC') AS day "
    "FROM counter_deltas) SELECT table_name, day, count(DISTINCT (writer_id, batch_id, written_at)) "
    "AS writes, count(*) AS rows, count(DISTINCT (row_key, family, qualifier)) AS cells "
    "FROM d GROUP BY ALL")


def counter_top_qualifiers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` counters with the largest totals in each counter row."""
    summed = row_counter_sum(spark, data_dir)
    return (w.top_k(summed, k, by=["table_name", "row_key"], value="total", label="qualifier")
            .select("table_name", "row_key", F.col("rank").cast("int"), "qualifier", "total"))


COUNTER_TOP_QUALIFIERS_SQL = (
    q.WITH_EFFECTIVE + ", t AS (SELECT table_name, row_key, qualifier, sum(total)::BIGINT AS total "
    "FROM cells GROUP BY ALL) SELECT * FROM (SELECT table_name, row_key, row_number() OVER "
    "(PARTITION BY table_name, row_key ORDER BY total DESC, qualifier) AS rank, qualifier, total "
    "FROM t) WHERE rank <= 10")


def counter_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each counter row: cells, zero and negative totals, sum and max."""
    return ctr.row_stats(counter_totals(spark, data_dir))


COUNTER_ROW_STATS_SQL = (
    q.WITH_EFFECTIVE + "SELECT table_name, row_key, family, count(*) AS cells, "
    "count(*) FILTER (WHERE total = 0) AS zero_cells, count(*) FILTER (WHERE total < 0) AS negative_cells, "
    "sum(total)::BIGINT AS sum_total, max(total) AS max_total FROM cells GROUP BY ALL")


RECONCILE_TABLE, RECONCILE_TOPIC = "audit_totals", "auth-audit"


def counter_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of a stored row that disagree with a fresh recount of its topic."""
    stored = ctr.row_entries(ctr.totals(table_history(spark, data_dir, RECONCILE_TABLE)),
                             RECONCILE_TABLE, "Counter", "c")
    recount = w.count_words(record_words(spark, data_dir, topics=[RECONCILE_TOPIC]))
    return ctr.reconcile(stored, recount)


COUNTER_RECONCILE_SQL = (
    q.WITH_TOKENS + ", " + q.EFFECTIVE +
    ", s AS (SELECT qualifier, total AS stored FROM cells WHERE table_name = 'audit_totals' "
    "AND row_key = 'Counter' AND family = 'c'), r AS (SELECT word AS qualifier, count(*) AS recounted "
    "FROM tokens WHERE topic = 'auth-audit' GROUP BY word) SELECT qualifier, coalesce(stored, 0)::BIGINT "
    "AS stored, coalesce(recounted, 0)::BIGINT AS recounted, (coalesce(stored, 0) - coalesce(recounted, 0))"
    "::BIGINT AS diff FROM s FULL JOIN r USING (qualifier) WHERE coalesce(stored, 0) <> coalesce(recounted, 0)")


# ------------------------------------------------------------------ writing


def counter_table_create(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the empty counter tables named by the job settings, each with
    every family listed for it, and read back their cell counts."""
    root = root or fresh_dir(spark, "counter_tables")
    # One row per configured job: a small settings table, read on the driver.
    wanted = (tables.stream_jobs(spark, data_dir).select("table_name", "family").distinct()
              .groupBy("table_name").agg(F.sort_array(F.collect_set("family")).alias("families"))
              .collect())
    created = [CounterTable.create(spark, f"{root}/{r.table_name}", r.table_name, list(r.families))
               for r in wanted]
    return cell_counts(created)


COUNTER_TABLE_CREATE_SQL = "SELECT DISTINCT table_name, family, 0::BIGINT AS n_rows FROM stream_jobs"

INCREMENT_TABLE, INCREMENT_TOPIC = "audit_totals", "auth-audit"
INCREMENT_DAY = (ctr.utc("2026-03-08 00:00:00"), ctr.utc("2026-03-09 00:00:00"))


def counter_table_increment(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add one day's word counts of a topic as a new batch of a stored counter
    table and return every cell of the table afterwards.

    The batch has a writer and number of its own, so running the job again on the
    same table replaces it.
    """
    table = open_with_history(spark, data_dir, INCREMENT_TABLE, root)
    lo, hi = INCREMENT_DAY
    messages = rec.subscribe(tables.topic_messages(spark, data_dir), [INCREMENT_TOPIC]).where(
        (F.col("appended_ts") >= ctr._ts(lo)) & (F.col("appended_ts") < ctr._ts(hi)))
    words = w.tokens(rec.distinct_records(messages, ["msg_value"]), "msg_value")
    batch = word_increments(w.count_words(words))
    writer = f"increment-{INCREMENT_TOPIC}-{lo:%Y%m%d}"
    table.write_batch(batch, writer, 0, one_row_per_cell=True)
    return table.totals()


COUNTER_TABLE_INCREMENT_SQL = (
    q.WITH_TOKENS + ", " + q.EFFECTIVE +
    ", s AS (SELECT row_key, family, qualifier, total FROM cells WHERE table_name = 'audit_totals'), "
    "n AS (SELECT 'Counter' AS row_key, 'c' AS family, word AS qualifier, count(*) AS total FROM tokens "
    "WHERE topic = 'auth-audit' AND appended_ts >= TIMESTAMP '2026-03-08' AND appended_ts < "
    "TIMESTAMP '2026-03-09' GROUP BY word) SELECT 'audit_totals' AS table_name, row_key, family, "
    "qualifier, sum(total)::BIGINT AS total FROM (SELECT * FROM s UNION ALL SELECT * FROM n) GROUP BY ALL")

RESET_TABLE, RESET_AT = "word_totals", ctr.utc("2026-03-05 00:00:00")


def counter_reset(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Reset a counter table at a moment and return what later writes added."""
    table = open_with_history(spark, data_dir, RESET_TABLE, root)
    table.reset(at=RESET_AT)
    return table.totals().select("row_key", "family", "qualifier", "total")


COUNTER_RESET_SQL = (
    "WITH d AS (SELECT * FROM counter_deltas WHERE table_name = 'word_totals'), "
    "l AS (SELECT writer_id, batch_id, max(written_at) AS written_at FROM d GROUP BY ALL), "
    "e AS (SELECT DISTINCT d.* FROM d JOIN l USING (writer_id, batch_id, written_at) "
    "WHERE d.written_at >= TIMESTAMPTZ '2026-03-05 00:00:00+00') "
    "SELECT row_key, family, qualifier, sum(delta)::BIGINT AS total FROM e GROUP BY ALL")


def counter_compaction(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the counter table compacted to one row per cell and return its totals.

    Beside the ``cells`` in ``out`` lie ``batches``, the latest write of each batch, and
    their ``rows``. With these, ``operators.counters.with_later_writes`` adds later
    writes, also of batches that are compacted here.
    """
    out = out or fresh_dir(spark, "counter_compaction")
    deltas = tables.counter_deltas(spark, data_dir)
    ctr.effective_deltas(deltas).repartitionByRange(*ctr.BATCH).sortWithinPartitions(*ctr.BATCH).write.parquet(f"{out}/rows")
    rows = spark.read.schema(COUNTER_DELTAS).parquet(f"{out}/rows")
    ctr.latest_writes(rows).write.parquet(f"{out}/batches")
    ctr.counted_cells(rows).write.parquet(f"{out}/cells")
    return spark.read.parquet(f"{out}/cells").drop("writes")


COUNTER_COMPACTION_SQL = COUNTER_TOTALS_SQL

COMPACT_AT = [ctr.utc(m) for m in ("2026-03-03 00:00:00", "2026-03-04 13:10:00", "2026-03-05 06:00:00")]


def counter_live_compaction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compact every counter table three times between its writes and return each cell's
    total after the last compaction and after all writes."""
    root = root or fresh_dir(spark, "counter_tables")
    deltas = tables.counter_deltas(spark, data_dir)
    bounds = [None, *COMPACT_AT, None]

    def run(name: str) -> tuple[DataFrame, DataFrame]:
        table = CounterTable(spark, f"{root}/{name}", name)
        own = deltas.where(F.col("table_name") == name).dropDuplicates()
        for begin, end in zip(bounds, bounds[1:]):
            rows = own if begin is None else own.where(F.col("written_at") >= ctr._ts(begin))
            table.load(rows if end is None else rows.where(F.col("written_at") < ctr._ts(end)))
            if end is not None:
                table.compact()
        return table.totals(as_of=COMPACT_AT[-1] - dt.timedelta(microseconds=1)), table.totals()

    # A row per table; the tables are independent, so they take turns on the executors.
    names = [r[0] for r in deltas.select("table_name").distinct().collect()]
    with ThreadPoolExecutor(8) as pool:
        found = list(pool.map(run, names))
    empty = spark.createDataFrame([], "table_name string, row_key string, family string, qualifier string, total bigint")
    compacted, current = (reduce(DataFrame.unionByName, side, empty) for side in (zip(*found) if found else ([], [])))
    return current.join(compacted.withColumnRenamed("total", "compacted"), ctr.CELL, "left").select(
        *ctr.CELL, F.coalesce("compacted", F.lit(0).cast("bigint")).alias("compacted"), "total")


COUNTER_LIVE_COMPACTION_SQL = q.WITH_EFFECTIVE + """,
early AS (SELECT * FROM deltas WHERE written_at < TIMESTAMP '2026-03-05 06:00:00'),
early_latest AS (SELECT table_name, writer_id, batch_id, max(written_at) AS written_at FROM early GROUP BY ALL),
compacted AS (SELECT table_name, row_key, family, qualifier, sum(delta)::BIGINT AS compacted FROM
    (SELECT DISTINCT e.* FROM early e JOIN early_latest USING (table_name, writer_id, batch_id, written_at)) GROUP BY ALL)
SELECT table_name, row_key, family, qualifier, coalesce(compacted, 0)::BIGINT AS compacted, total
FROM cells LEFT JOIN compacted USING (table_name, row_key, family, qualifier)
"""


BACKFILL_TABLE, BACKFILL_WRITER = "all_totals", "backfill"


def batch_word_counters_backfill(spark: SparkSession, data_dir: str,
                                 root: str | None = None) -> DataFrame:
    """Rebuild a counter table's word totals from every landed record as one
    batch of a fixed writer; running it again replaces that batch."""
    root = root or fresh_dir(spark, "counter_tables")
    table = CounterTable(spark, f"{root}/{BACKFILL_TABLE}", BACKFILL_TABLE)
    counts = w.count_words(record_words(spark, data_dir))
    table.write_batch(word_increments(counts), BACKFILL_WRITER, 0, one_row_per_cell=True)
    return table.totals().select("row_key", "family", "qualifier", "total")


BATCH_WORD_COUNTERS_BACKFILL_SQL = (
    q.WITH_TOKENS + "SELECT 'Counter' AS row_key, 'c' AS family, word AS qualifier, count(*) AS total "
    "FROM tokens GROUP BY word")


def counter_tables_repair(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recount every configured counter row and write what corrects it, one batch
    per table; return the corrections.

    Each run writes as a writer of its own, on top of what earlier runs on the
    same ``root`` wrote, so a second run finds nothing to correct.
    """
    root = root or fresh_dir(spark, "counter_tables")
    settings = tables.stream_jobs(spark, data_dir)
    # One name per configured table: a small settings table, read on the driver.
    names = [r[0] for r in settings.where("enabled").select("table_name").distinct().collect()]
    opened = [open_with_history(spark, data_dir, name, root) for name in names]
    empty = spark.createDataFrame([], "table_name string, row_key string, family string, qualifier string, total bigint")
    held = reduce(DataFrame.unionByName, [t.totals() for t in opened], empty)
    counts = w.count_words(record_words(spark, data_dir, keep=["topic"]), by=["topic"])
    found = stored(ctr.corrections(held, counts, settings), "counter_corrections")
    writer = f"repair-{uuid.uuid4()}"
    for table in opened:
        cells = found.where(F.col("table_name") == table.name).withColumnRenamed("correction", "delta")
        table.write_batch(cells, writer, 0, one_row_per_cell=True)
    return found


COUNTER_TABLES_REPAIR_SQL = q.WITH_TOKENS + ", " + q.EFFECTIVE + """,
jobs AS (SELECT DISTINCT job_id, table_name, coalesce(row_key, 'Counter') AS row_key, family,
    unnest(string_split(topics, ',')) AS topic FROM stream_jobs WHERE enabled),
w AS (SELECT table_name, row_key, family, word AS qualifier, count(*) AS wanted
    FROM jobs JOIN tokens USING (topic) GROUP BY ALL),
s AS (SELECT * FROM cells SEMI JOIN jobs USING (table_name, row_key, family))
SELECT table_name, row_key, family, qualifier, coalesce(total, 0)::BIGINT AS stored,
    coalesce(wanted, 0)::BIGINT AS wanted, (coalesce(wanted, 0) - coalesce(total, 0))::BIGINT AS correction
FROM s FULL JOIN w USING (table_name, row_key, family, qualifier) WHERE coalesce(wanted, 0) <> coalesce(total, 0)
"""


def counter_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files and bytes that each batch write left in a counter table's storage."""
    return ctr.stored_files(tables.counter_files(spark, data_dir))


COUNTER_TABLE_FILES_SQL = (
    "SELECT split_part(file_path, '/', 1) AS table_name, regexp_replace(file_path, '/[^/]*$', '') AS folder, "
    "count(*) AS files, sum(file_bytes)::BIGINT AS bytes, max(last_modified) AS last_modified FROM "
    "(SELECT *, modified_at AS last_modified FROM counter_files) WHERE contains(file_path, '/') AND "
    "len(list_filter(string_split(file_path, '/'), lambda p: starts_with(p, '_') OR starts_with(p, '.'))) = 0 GROUP BY ALL")
