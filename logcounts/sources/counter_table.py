"""A counter table stored as Parquet delta writes.

Layout under the table folder::

    writer_id=<w>/batch_id=<b>/part-*.parquet   one folder per batch write
    _segments/<n>/writer_id=<w>/batch_id=<b>/   batch writes since compaction n began
    _compactions/<n>/cells, batches, rows       what compaction n folded (see CounterTable.compact)
    _log/                                       compactions begun and finished
    _meta/                                      name, families, storage options
    _resets/                                    reset moments

Each batch write replaces its own ``(writer_id, batch_id)`` folder, even with no
rows, so writing a batch again after a crash changes nothing.
Readers apply the replay rule of ``logcounts.operators.counters`` (latest write
per batch) and ignore writes made before the last reset. Folders starting with
``_`` are invisible to Parquet partition discovery.

A table may also sit on top of read-only history: ``base`` is a DataFrame of
earlier delta rows (for example a landed copy of the table) that reads include.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logcounts.operators import counters
from logcounts.sources.schemas import COUNTER_DELTAS, COUNTER_FILE

# Storage options of every counter table: Snappy compression, 64 KiB pages,
# and Parquet bloom filters on the row key and the qualifier. Adaptive sizing
# fits each filter to the distinct values actually written; a fixed-size
# filter would add about 1 MiB to every file, even a 50-row micro-batch.
STORAGE_OPTIONS = {
    "compression": "snappy",
    "parquet.page.size": str(64 * 1024),
    "parquet.bloom.filter.enabled#row_key": "true",
    "parquet.bloom.filter.enabled#qualifier": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

DEFAULT_ROW_KEY = "Counter"

# Compacted cells in a row group, the least that a lookup of one counter reads.
CELLS_PER_ROW_GROUP = 100_000

_META = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("options", T.MapType(T.StringType(), T.StringType())),
])

_RESETS = T.StructType([T.StructField("reset_at", T.TimestampType())])

# One row when compaction ``number`` begins and one when it is finished. Moments are in
# microseconds since 1970: the latest write it holds and the reset it took into account.
_LOG = "number bigint, finished boolean, latest bigint, reset_at bigint"

_BATCHES = "table_name string, writer_id string, batch_id bigint, written_at timestamp"
_CELLS = "table_name string, row_key string, family string, qualifier string, cell_hash bigint, total bigint, writes bigint"


class CounterTableExists(Exception):
    """Raised when creating a counter table whose folder is already in use."""


def missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


class CounterTable:
    """A counter table folder (see the module docstring), optionally on top of
    read-only ``base`` history rows in the delta schema."""

    def __init__(self, spark: SparkSession, path: str, name: str,
                 base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self.base = base

    # -- creation ---------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, path: str, name: str, families: list[str],
               base: DataFrame | None = None) -> "CounterTable":
        """Create an empty table with its families; fail if ``path`` holds one."""
        options = F.create_map(*[F.lit(x) for pair in STORAGE_OPTIONS.items() for x in pair])
        meta = spark.range(1).select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[F.lit(f) for f in dict.fromkeys(families)])).alias("family"),
            F.current_timestamp().alias("created_at"),
            options.alias("options"))
        try:
            meta.coalesce(1).write.mode("error").parquet(f"{path.rstrip('/')}/_meta")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            raise CounterTableExists(f"counter table {name!r} already exists at {path}") from exc
        return cls(spark, path, name, base)

    @classmethod
    def open_or_create(cls, spark: SparkSession, path: str, name: str, families: list[str]) -> "CounterTable":
        """The table at ``path``, created with ``families`` if there is none yet."""
        try:
            return cls.create(spark, path, name, families)
        except CounterTableExists:
            return cls(spark, path, name)

    def families(self) -> DataFrame:
        """``(table_name, family)`` rows recorded at creation."""
        return self.spark.read.schema(_META).parquet(f"{self.path}/_meta").select("table_name", "family")

    # -- writing ----------------------------------------------------------
    def write_batch(self, cells: DataFrame, writer_id: str, batch_id: int,
                    written_at: dt.datetime | None = None, one_row_per_cell: bool = False) -> None:
        """Write one batch of ``(row_key, family, qualifier, delta)`` rows.

        Rows for the same cell add up, so every write holds each cell once;
        callers whose rows come from an aggregation keyed by the cell pass
        ``one_row_per_cell=True`` to skip that step. The batch replaces any
        earlier write of the same ``(writer_id, batch_id)``; other batches are
        untouched.
        """
        summed = cells.select(F.col("row_key").cast("string"), F.col("family").cast("string"),
                              F.col("qualifier").cast("string"), F.col("delta").cast("bigint"))
        if not one_row_per_cell:
            summed = (summed.groupBy("row_key", "family", "qualifier")
                      .agg(counters.checked_sum("delta").alias("delta")))
        micros = int(written_at.timestamp() * 1_000_000) if written_at else None
        segment = self._compactions()[0]
        while True:
            rows = summed
            if segment:
                # A row without a cell marks the write, which may replace a compacted batch by nothing.
                mark = self.spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in summed.dtypes])
                rows = summed.unionByName(mark).hint("rebalance")
            stamp = F.timestamp_micros(F.lit(micros)) if micros is not None else F.current_timestamp()
            (rows.select(stamp.alias("written_at"), *summed.columns)
             .write.mode("overwrite").options(**STORAGE_OPTIONS)
             .parquet(f"{self._segment(segment)}/writer_id={quote(writer_id, safe='')}/batch_id={batch_id}"))
            latest = self._compactions()[0]
            if latest == segment:
                return
            # A compaction began meanwhile and may have missed this write: write it again, a moment later.
            segment, micros = latest, None if micros is None else micros + 1

    def load(self, deltas: DataFrame) -> None:
        """Add the batch writes of another table as they are, with their writers,
        numbers and moments. ``deltas`` has the delta columns and no repeated rows."""
        (deltas.select("written_at", "row_key", "family", "qualifier", "delta", "writer_id", "batch_id")
         .repartition("writer_id", "batch_id").write.mode("append").options(**STORAGE_OPTIONS)
         .partitionBy("writer_id", "batch_id").parquet(self._segment(self._compactions()[0])))

    def reset(self, at: dt.datetime | None = None) -> None:
        """Empty the table: writes made before ``at`` (default now) stop counting.

        Nothing is deleted; a reset moment is recorded and readers skip older
        batch writes, so later increments start from zero.
        """
        stamp = counters._ts(at) if at is not None else F.current_timestamp()
        (self.spark.range(1).select(stamp.alias("reset_at"))
         .write.mode("append").parquet(f"{self.path}/_resets"))

    # -- compaction -------------------------------------------------------
    def _segment(self, number: int) -> str:
        return f"{self.path}/_segments/{number}" if number else self.path

    def _read(self, schema, path: str) -> DataFrame | None:
        """The Parquet files in ``path``, or None if there is no such folder."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if missing_path(exc):
                return None
            raise

    def _compactions(self) -> tuple[int, list[Row]]:
        """Number of the latest compaction that began (0 for none), and the log rows of
        those that finished."""
        log = self._read(_LOG, f"{self.path}/_log")
        rows = log.collect() if log is not None else []  # two rows per compaction
        return max((r.number for r in rows), default=0), sorted((r for r in rows if r.finished), key=lambda r: r.number)

    def _log(self, number: int, finished: bool, latest: int | None = None, reset_at: int | None = None) -> None:
        row = [F.lit(v).cast(t).alias(c) for v, (c, t) in zip(
            (number, finished, latest, reset_at), (column.split() for column in _LOG.split(", ")))]
        self.spark.range(1).select(*row).write.mode("append").parquet(f"{self.path}/_log")

    def _rows(self, after: int, opened: int, finished: list[Row]) -> DataFrame | None:
        """Delta rows of all writes that compaction ``after`` doesn't hold."""
        packed = [f"{self.path}/_compactions/{r.number}/rows" for r in finished if r.number > after]
        found = [self.spark.read.schema(COUNTER_FILE).parquet(*packed)] if packed else []
        for number in range(finished[-1].number if finished else 0, opened + 1):
            found.append(self._read(COUNTER_FILE, self._segment(number)))
        found = [d for d in found if d is not None]
        if not found:
            return None
        return reduce(DataFrame.unionByName, found).select(
            F.lit(self.name).alias("table_name"), "writer_id", "batch_id",
            "written_at", "row_key", "family", "qualifier", "delta")

    def compact(self) -> None:
        """Fold all batch writes into few files, while readers and writers keep working.

        Each compaction writes three tables: ``rows``, the delta rows written since the
        one before, in few files; ``cells``, one row per cell with its total; and
        ``batches``, the latest write of every batch so far. Readers start from the
        cells and add what was written later. A batch that is written again replaces its
        earlier write, folded or not, and past totals stay as they were.

        Writers go on in a new segment as soon as a compaction begins. What one was
        writing at that moment it writes again, so nothing is missed or counted twice.
        Run one compaction of a table at a time; one that broke off is made up for by
        the next. Folded files are not read any more and may be removed.
        """
        opened, finished = self._compactions()
        number, reset_at = opened + 1, self._reset_micros()
        self._log(number, False)
        folder = f"{self.path}/_compactions/{number}"
        fresh = self._rows(finished[-1].number if finished else 0, opened, finished)
        if fresh is None:
            fresh = self.spark.createDataFrame([], COUNTER_DELTAS)
        # Sorted by batch, so that one can be looked up in few row groups.
        (fresh.drop("table_name").repartitionByRange("writer_id", "batch_id").sortWithinPartitions("writer_id", "batch_id")
         .write.options(**STORAGE_OPTIONS).parquet(f"{folder}/rows"))
        fresh = self.spark.read.schema(COUNTER_FILE).parquet(f"{folder}/rows").select(
            F.lit(self.name).alias("table_name"), *COUNTER_FILE.names)
        batches = counters.latest_writes(fresh)
        if finished:
            before = self.spark.read.schema(_BATCHES).parquet(f"{self.path}/_compactions/{finished[-1].number}/batches")
            batches = counters.latest_writes(before.unionByName(batches))
        batches.write.parquet(f"{folder}/batches")
        # Sorted by hash, so that a lookup passes over most row groups.
        cells = self._cells(fresh, finished, reset_at).withColumn("cell_hash", F.xxhash64("row_key", "qualifier"))
        (cells.repartitionByRange("cell_hash").sortWithinPartitions("cell_hash")
         .write.options(**STORAGE_OPTIONS).option("parquet.block.row.count.limit", CELLS_PER_ROW_GROUP)
         .parquet(f"{folder}/cells"))
        latest = (self.spark.read.schema(_BATCHES).parquet(f"{folder}/batches")
                  .agg(F.unix_micros(F.max("written_at"))).first()[0])
        self._log(number, True, latest, reset_at)

    def _cells(self, later: DataFrame | None, finished: list[Row], reset_at: int | None,
               counters_only: list[tuple[str, str]] | None = None) -> DataFrame:
        """Cells after ``later``, the rows that the last compaction in ``finished`` doesn't hold,
        all or only those of the given ``(row_key, qualifier)``."""
        since = None if reset_at is None else F.timestamp_micros(F.lit(reset_at))
        wanted = by_hash = F.lit(True)
        if counters_only is not None:
            wanted = reduce(Column.__or__, [(F.col("row_key") == r) & (F.col("qualifier") == q)
                                            for r, q in counters_only], F.lit(False))
            by_hash = F.col("cell_hash").isin([F.xxhash64(F.lit(r), F.lit(q)) for r, q in counters_only])
        start = finished[-1] if finished else None
        if start is not None and start.reset_at != reset_at:  # it counts writes from before the reset
            older = self._packed(finished)
            start, later = None, older if later is None else older.unionByName(later)
        if start is None:
            rows = counters.effective_deltas(later, since=since, distinct=False).where("row_key IS NOT NULL")
            return counters.counted_cells(rows.where(wanted))
        folder = f"{self.path}/_compactions/{start.number}"
        cells = self.spark.read.schema(_CELLS).parquet(f"{folder}/cells").where(by_hash).where(wanted)
        if later is None:
            return cells.drop("cell_hash")
        batches = self.spark.read.schema(_BATCHES).parquet(f"{folder}/batches")
        return counters.with_later_writes(cells, batches, self._packed(finished), later, since).where(wanted)

    def _packed(self, finished: list[Row]) -> DataFrame:
        paths = [f"{self.path}/_compactions/{r.number}/rows" for r in finished]
        return self.spark.read.schema(COUNTER_FILE).parquet(*paths).select(
            F.lit(self.name).alias("table_name"), *COUNTER_FILE.names)

    # -- reading ----------------------------------------------------------
    def stored_deltas(self) -> DataFrame:
        """Delta rows written into this table's folder. A table that was neither
        created nor written is an error, unless it stands on history."""
        opened, finished = self._compactions()
        stored = self._rows(0, opened, finished)
        if stored is None and self.base is None:
            self.spark.read.schema(COUNTER_FILE).parquet(self.path)  # raises what is wrong with the path
        return self.spark.createDataFrame([], COUNTER_DELTAS) if stored is None else stored

    def deltas(self) -> DataFrame:
        """History plus stored delta rows, in the common delta schema, each
        row once: landed history may repeat rows, own writes never do."""
        own = self.stored_deltas()
        if self.base is None:
            return own
        return self.base.select(*own.columns).dropDuplicates().unionByName(own)

    def last_reset(self):
        """The latest reset moment, or None (read from the tiny reset log)."""
        try:
            rows = (self.spark.read.schema(_RESETS).parquet(f"{self.path}/_resets")
                    .agg(F.max("reset_at")).collect())
        except AnalysisException as exc:
            if missing_path(exc):
                return None
            raise
        return rows[0][0] if rows else None

    def _reset_micros(self) -> int | None:
        resets = self._read(_RESETS, f"{self.path}/_resets")
        return None if resets is None else resets.agg(F.unix_micros(F.max("reset_at"))).first()[0]

    def effective(self, as_of=None) -> DataFrame:
        """Delta rows that count now (or as of ``as_of``), after the last reset."""
        return counters.effective_deltas(self.deltas(), as_of=as_of, since=self.last_reset(),
                                         distinct=False).where("row_key IS NOT NULL")

    def totals(self, as_of=None, counters_only: list[tuple[str, str]] | None = None) -> DataFrame:
        """Current total of every cell with at least one effective write, or as of a moment.

        In a compacted table this reads the cells of the last compaction before that
        moment and what was written after it. With ``counters_only``, a list of
        ``(row_key, qualifier)``, it reads few of those cells.
        """
        opened, finished = self._compactions()
        if self.base is not None or not finished:
            rows = self.effective(as_of=as_of)
            if counters_only is not None:
                rows = rows.join(F.broadcast(self.spark.createDataFrame(
                    counters_only, "row_key string, qualifier string")), ["row_key", "qualifier"], "left_semi")
            return counters.cell_totals(rows)
        usable = finished
        if as_of is not None:
            moment = self.spark.range(1).select(F.unix_micros(counters._ts(as_of))).first()[0]
            usable = [r for r in finished if r.latest is None or r.latest <= moment]
        later = self._rows(usable[-1].number if usable else 0, opened, finished)
        if as_of is not None and later is not None:
            later = later.where(F.col("written_at") <= counters._ts(as_of))
        return self._cells(later, usable, self._reset_micros(), counters_only).select(*counters.CELL, "total")

    def cell_count(self) -> DataFrame:
        """Cells stored per family, zero for families with none."""
        return cell_counts([self])


def union_totals(tables: list["CounterTable"]) -> DataFrame:
    """Cell totals of several counter tables, read as one plan: one index of
    latest writes and one aggregation for all of them, each table's reset
    applied to its own writes."""
    deltas = tables[0].deltas()
    for t in tables[1:]:
        deltas = deltas.unionByName(t.deltas())
    resets = {t.name: t.last_reset() for t in tables}
    effective = counters.effective_deltas(deltas, since=resets, distinct=False)
    return counters.cell_totals(effective.where("row_key IS NOT NULL"))


def cell_counts(tables: list["CounterTable"]) -> DataFrame:
    """Cells stored per table and family, zero for families with none."""
    families = tables[0].families()
    for t in tables[1:]:
        families = families.unionByName(t.families())
    cells = (union_totals(tables).groupBy("table_name", "family")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    return (families.join(cells, ["table_name", "family"], "left")
            .select("table_name", "family",
                    F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows")))


def word_increments(word_counts: DataFrame, row_key: str = DEFAULT_ROW_KEY,
                    family: str = "c") -> DataFrame:
    """Address word counts ``(word, n)`` to cells of one counter row."""
    return word_counts.select(F.lit(row_key).alias("row_key"), F.lit(family).alias("family"),
                              F.col("word").alias("qualifier"), F.col("n").cast("bigint").alias("delta"))
