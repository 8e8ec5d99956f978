"""Counter table semantics on small hand-built batches."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logcounts.operators import counters as ctr
from logcounts.session import fresh_dir
from logcounts.plans.counters import counter_tables_repair
from logcounts.sources import counter_table
from logcounts.sources.counter_table import CounterTable, CounterTableExists
from logcounts.sources.schemas import COUNTER_DELTAS

CELLS = "row_key string, family string, qualifier string, delta bigint"


def cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def totals(table):
    return {(r.row_key, r.qualifier): r.total for r in table.totals().collect()}


@pytest.fixture
def table(spark):
    root = fresh_dir(spark, "test-table")
    return CounterTable.create(spark, f"{root}/t", "t", ["c"])


def test_batches_add_and_replays_replace(spark, table):
    table.write_batch(cells(spark, [("Counter", "c", "a", 2), ("Counter", "c", "b", 1),
                                    ("Counter", "c", "c", 1)]), "w1", 0)
    table.write_batch(cells(spark, [("Counter", "c", "b", 2)]), "w1", 1)
    table.write_batch(cells(spark, [("Counter", "c", "b", 2)]), "w1", 1)
    assert totals(table) == {("Counter", "a"): 2, ("Counter", "b"): 3, ("Counter", "c"): 1}
    table.write_batch(cells(spark, [("Counter", "c", "a", 1)]), "w2", 0)
    assert totals(table)[("Counter", "a")] == 3


def test_signed_zero_and_separate_rows(spark, table):
    table.write_batch(cells(spark, [("Counter", "c", "x", 5), ("Counter", "c", "y", 0),
                                    ("r1", "c", "x", 1), ("r2", "c", "x", 2)]), "w", 0)
    table.write_batch(cells(spark, [("Counter", "c", "x", -2)]), "w", 1)
    got = totals(table)
    assert got[("Counter", "x")] == 3 and got[("Counter", "y")] == 0
    assert got[("r1", "x")] == 1 and got[("r2", "x")] == 2


def test_reset_then_increment_starts_from_zero(spark, table):
    table.write_batch(cells(spark, [("Counter", "c", "x", 7)]), "w", 0)
    table.reset(at=dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=1))
    import time
    time.sleep(1.5)
    table.write_batch(cells(spark, [("Counter", "c", "x", 1)]), "w", 1)
    assert totals(table) == {("Counter", "x"): 1}


def test_create_fails_on_existing_name(spark, table):
    with pytest.raises(CounterTableExists):
        CounterTable.create(spark, table.path, "t", ["c"])
    assert [r.n_rows for r in table.cell_count().collect()] == [0]


def test_overflow_raises(spark, table):
    table.write_batch(cells(spark, [("Counter", "c", "x", 9223372036854775807)]), "w", 0)
    table.write_batch(cells(spark, [("Counter", "c", "x", 1)]), "w", 1)
    with pytest.raises(Exception, match="(?i)overflow"):
        table.totals().collect()


def test_lookup_missing_key_is_zero_and_creates_nothing(spark, table):
    table.write_batch(cells(spark, [("Counter", "c", "x", 4)]), "w", 0)
    requests = spark.createDataFrame(
        [(1, "t", "Counter", "x"), (2, "t", "Counter", "z"), (3, "t", "Counter", None),
         (4, "other", "Counter", "x"), (5, "t", "Counter", " x")],
        "request_id bigint, table_name string, row_key string, qualifier string")
    got = {r.request_id: r.total for r in ctr.lookup(requests, table.deltas()).collect()}
    assert got == {1: 4, 2: 0, 3: 0, 4: 0, 5: 0}
    assert totals(table) == {("Counter", "x"): 4}


def test_landed_replays_keep_only_the_latest_write(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("t", "w", 0, t0, "Counter", "c", "a", 5),
            ("t", "w", 0, t0 + dt.timedelta(hours=1), "Counter", "c", "a", 3),
            ("t", "w", 0, t0 + dt.timedelta(hours=1), "Counter", "c", "a", 3),
            ("t", "w", 1, t0, "Counter", "c", "b", 2),
            ("t", "w", 2, t0 + dt.timedelta(hours=2), "Counter", "c", "b", 0)]
    deltas = spark.createDataFrame(rows, "table_name string, writer_id string, batch_id bigint, "
                                         "written_at timestamp, row_key string, family string, "
                                         "qualifier string, delta bigint")
    got = {(r.qualifier): r.total for r in ctr.totals(deltas).collect()}
    assert got == {"a": 3, "b": 2}
    early = {(r.qualifier): r.total for r in ctr.totals(deltas, as_of=t0).collect()}
    assert early == {"a": 5, "b": 2}


def test_later_writes_replace_compacted_batches(spark):
    schema = ("table_name string, writer_id string, batch_id bigint, written_at timestamp, "
              "row_key string, family string, qualifier string, delta bigint")
    rows = [("t", "w", b, T0 + dt.timedelta(minutes=b), "Counter", "c", q, b + 1)
            for b in range(4) for q in ("a", "b")]
    late = [("t", "w", 0, T0 + dt.timedelta(days=2), "Counter", "c", "a", 100),  # b is gone from this batch
            ("t", "w", 1, T0 + dt.timedelta(seconds=1), "Counter", "c", "a", 7),  # older than what is compacted
            ("t", "w", 9, T0 + dt.timedelta(days=2), "Counter", "c", "new", 0)]
    deltas, later = spark.createDataFrame(rows, schema), spark.createDataFrame(late, schema)
    effective = ctr.effective_deltas(deltas)
    after = ctr.with_later_writes(ctr.counted_cells(effective), ctr.latest_writes(effective), effective, later)
    assert sorted(after.drop("writes").collect()) == sorted(ctr.totals(deltas.unionByName(later)).collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["x", "y", "", "X"]),
                          st.integers(-5, 5)), min_size=1, max_size=20))
def test_map_round_trip(spark, entries):
    schema = "table_name string, row_key string, family string, qualifier string, total bigint"
    summed = {}
    for row, q, v in entries:
        summed[(row, q)] = summed.get((row, q), 0) + v
    df = spark.createDataFrame([("t", r, "c", q, v) for (r, q), v in summed.items()], schema)
    maps = ctr.row_maps(df)
    back = maps.select("row_key", F.explode("counters").alias("qualifier", "total"))
    assert sorted((r.row_key, r.qualifier, r.total) for r in back.collect()) == sorted(
        (r, q, v) for (r, q), v in summed.items())
    sizes = {r.row_key: r.n_counters for r in maps.collect()}
    assert maps.count() == len(sizes)
    assert sizes == {r: sum(1 for (rr, _) in summed if rr == r) for r in {k[0] for k in summed}}


def test_rows_of_one_cell_in_a_batch_add_up(spark, table):
    table.write_batch(cells(spark, [("Counter", "c", "a", 1), ("Counter", "c", "a", 2),
                                    ("Counter", "c", "b", 1)]), "w", 0)
    table.write_batch(cells(spark, [("Counter", "c", "a", 1), ("Counter", "c", "a", 2),
                                    ("Counter", "c", "b", 1)]), "w", 0)
    assert totals(table) == {("Counter", "a"): 3, ("Counter", "b"): 1}
    per_write = table.stored_deltas().groupBy("row_key", "qualifier").count().collect()
    assert all(r["count"] == 1 for r in per_write)


T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DELTA_SCHEMA = ("table_name string, writer_id string, batch_id bigint, written_at timestamp, "
                "row_key string, family string, qualifier string, delta bigint")


def brute_force_totals(rows, as_of=None):
    """The replay rule written out directly, on Python tuples."""
    if as_of is not None:
        rows = [r for r in rows if r[3] <= as_of]
    latest = {}
    for r in rows:
        key = r[:3]
        latest[key] = max(latest.get(key, r[3]), r[3])
    totals = {}
    for r in set(rows):
        if r[3] == latest[r[:3]]:
            cell = (r[0], r[4], r[5], r[6])
            totals[cell] = totals.get(cell, 0) + r[7]
    return totals


row_strategy = st.tuples(
    st.sampled_from(["t", "u"]), st.sampled_from(["w1", "w2"]), st.integers(0, 3),
    st.integers(0, 3).map(lambda h: T0 + dt.timedelta(hours=h)),
    st.sampled_from(["Counter", "Topic"]), st.sampled_from(["c", "w"]),
    st.sampled_from(["a", "A", "", " a"]), st.integers(-3, 5))


@settings(max_examples=20, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=25), st.integers(0, 3))
def test_replay_rule_matches_brute_force(spark, rows, cutoff_hours):
    # Repeat some rows, as landed copies of a write would.
    rows = rows + rows[: len(rows) // 3]
    df = spark.createDataFrame(rows, DELTA_SCHEMA)
    got = {(r.table_name, r.row_key, r.family, r.qualifier): r.total
           for r in ctr.totals(df).collect()}
    assert got == brute_force_totals(rows)
    as_of = T0 + dt.timedelta(hours=cutoff_hours)
    got_then = {(r.table_name, r.row_key, r.family, r.qualifier): r.total
                for r in ctr.totals(df, as_of=as_of).collect()}
    assert got_then == brute_force_totals(rows, as_of)


def test_an_empty_rewrite_clears_the_batch(spark, table):
    table.write_batch(cells(spark, [("Counter", "c", "x", 5)]), "w:1/a", 0)
    table.write_batch(cells(spark, [("Counter", "c", "y", 1)]), "w:1/a", 1)
    table.write_batch(cells(spark, []), "w:1/a", 0)
    assert totals(table) == {("Counter", "y"): 1}
    assert {r.writer_id for r in table.stored_deltas().collect()} == {"w:1/a"}


def test_compaction_of_a_table_in_use(spark, table):
    for b in range(3):
        table.write_batch(cells(spark, [("Counter", "c", "x", b + 1)]), "w", b)
    table.compact()
    assert totals(table) == {("Counter", "x"): 6}
    again = CounterTable(spark, table.path, "t")
    again.write_batch(cells(spark, [("Counter", "c", "x", 30)]), "w", 2)  # the last batch, replayed
    again.write_batch(cells(spark, [("Counter", "c", "x", 100)]), "w", 3)
    assert totals(again) == {("Counter", "x"): 133}
    again.compact()
    again.compact()
    assert totals(CounterTable(spark, table.path, "t")) == {("Counter", "x"): 133}
    table.write_batch(cells(spark, [("Counter", "c", "x", 40)]), "w", 0)  # by a writer that was never told
    assert totals(again) == {("Counter", "x"): 172}
    again.write_batch(cells(spark, []), "w", 3)  # a compacted batch becomes empty
    assert totals(again) == {("Counter", "x"): 72}
    assert [r.n_rows for r in again.cell_count().collect()] == [1]


def test_past_totals_survive_compaction(spark, table):
    def at(day):
        return {r.qualifier: r.total for r in table.totals(as_of=T0 + dt.timedelta(days=day)).collect()}

    for day in range(6):
        table.write_batch(cells(spark, [("Counter", "c", "x", 10 ** day), ("Counter", "c", f"d{day}", 1)]), "w", day,
                          written_at=T0 + dt.timedelta(days=day))
        if day % 2:
            table.compact()
    table.write_batch(cells(spark, [("Counter", "c", "x", 7)]), "w", 0, written_at=T0 + dt.timedelta(days=9))
    assert at(0) == {"x": 1, "d0": 1}
    assert at(4)["x"] == 11_111 and at(8)["x"] == 111_111 and "d0" in at(8)
    assert at(9)["x"] == 111_117 and "d0" not in at(9)
    assert at(-1) == {}
    read = table.totals(as_of=T0 + dt.timedelta(days=4)).inputFiles()
    assert any("/_compactions/2/cells/" in f for f in read) and not any("/_compactions/1/" in f for f in read)
    table.reset(at=T0 + dt.timedelta(days=4))
    assert {r.qualifier: r.total for r in table.totals().collect()} == {"x": 110_007, "d4": 1, "d5": 1}
    table.compact()
    assert {r.qualifier: r.total for r in table.totals().collect()} == {"x": 110_007, "d4": 1, "d5": 1}


def test_a_write_during_a_compaction_is_not_lost(spark, table, monkeypatch):
    table.write_batch(cells(spark, [("Counter", "c", "x", 1)]), "w", 0)
    real, calls = CounterTable._compactions, []

    def compactions(self):
        calls.append(1)
        if len(calls) == 2:  # the batch is on disk, and the writer looks whether anything changed
            other = CounterTable(spark, table.path, "t")
            monkeypatch.setattr(CounterTable, "_compactions", real)
            other.compact()
        return real(self)

    monkeypatch.setattr(CounterTable, "_compactions", compactions)
    table.write_batch(cells(spark, [("Counter", "c", "x", 5)]), "w", 1)
    assert totals(table) == {("Counter", "x"): 6}


def test_a_lookup_reads_a_small_part_of_the_cells(spark, table, monkeypatch):
    import glob
    import pyarrow.parquet as pq
    monkeypatch.setattr(counter_table, "CELLS_PER_ROW_GROUP", 500)
    many = spark.range(20_000).selectExpr("'Counter' AS row_key", "'c' AS family", "concat('w', id) AS qualifier", "id AS delta")
    table.write_batch(many, "w", 0)
    table.compact()
    table.write_batch(cells(spark, [("Counter", "c", "w77", 1), ("Counter", "c", "w78", 1)]), "w", 1)
    wanted = [("Counter", "w77"), ("Counter", "absent"), ("Other", "w78")]
    found = table.totals(counters_only=wanted)
    assert [(r.qualifier, r.total) for r in found.collect()] == [("w77", 78)]
    assert "In(cell_hash, [" in found._jdf.queryExecution().toString()  # a filter that the scan applies to row groups
    key = spark.range(1).selectExpr("xxhash64('Counter', 'w77')").first()[0]
    groups = []
    for file in glob.glob(table.path.removeprefix("file:") + "/_compactions/1/cells/*.parquet"):
        data = pq.ParquetFile(file).metadata
        column = next(i for i in range(data.num_columns) if data.row_group(0).column(i).path_in_schema == "cell_hash")
        groups += [data.row_group(g).column(column).statistics for g in range(data.num_row_groups)]
    assert len(groups) >= 40 and sum(g.min <= key <= g.max for g in groups) == 1


def test_a_mistyped_path_is_an_error(spark, table):
    with pytest.raises(AnalysisException):
        CounterTable(spark, table.path + "-typo", "t").totals().collect()


def test_storage_options_reach_the_files(spark, table):
    import glob
    import pyarrow.parquet as pq
    table.write_batch(cells(spark, [("Counter", "c", "x", 5)]), "w", 0)
    files = glob.glob(table.path.removeprefix("file:") + "/writer_id=w/batch_id=0/*.parquet")
    column = pq.ParquetFile(files[0]).metadata.row_group(0).column(0)
    assert column.compression == "SNAPPY"


def test_stored_files_leaves_out_markers_and_leftovers(spark):
    at = dt.datetime(2026, 3, 2)
    listing = spark.createDataFrame(
        [("t/writer_id=w/batch_id=0/part-0.parquet", 10, at), ("t/writer_id=w/batch_id=0/part-1.parquet", 5, at),
         ("t/writer_id=w/batch_id=0/_SUCCESS", 0, at), ("t/writer_id=w/batch_id=0/.part-0.parquet.crc", 1, at),
         ("t/_temporary/0/part-0.parquet", 7, at), ("stray", 3, at)],
        "file_path string, file_bytes bigint, modified_at timestamp")
    got = [(r.table_name, r.folder, r.files, r.bytes) for r in ctr.stored_files(listing).collect()]
    assert got == [("t", "t/writer_id=w/batch_id=0", 2, 15)]


def test_second_repair_finds_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "tables")
    assert counter_tables_repair(spark, sf0001, root).count()
    assert counter_tables_repair(spark, sf0001, root).count() == 0


def test_past_lookups_follow_rewritten_batches(spark, tmp_path):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    writes = [("t", "w", 0, at(2), "r", "c", "x", 5), ("t", "w", 1, at(3), "r", "d", "x", 7),
              ("t", "w", 0, at(5), "r", "c", "x", 1), ("t", "w", 1, at(6), "r", "c", "y", 9)]
    deltas = spark.createDataFrame(writes, COUNTER_DELTAS)
    asked = [("x", at(1)), ("x", at(2)), ("x", at(2, 5)), ("x", at(4)), ("x", at(5)), ("x", at(7)), ("y", at(7)), (None, at(7)), ("z", at(7))]
    requests = spark.createDataFrame([(i, "t", "r", name, moment) for i, (name, moment) in enumerate(asked)],
                                     "request_id bigint, table_name string, row_key string, qualifier string, requested_at timestamp")
    history = ctr.counter_history(deltas)
    found = ctr.past_lookups(requests, history).orderBy("request_id").collect()
    assert [r.total for r in found] == [0, 5, 5, 12, 8, 1, 9, 0, 0]
    ctr.write_history(history, str(tmp_path / "history"))
    stored = spark.read.parquet(str(tmp_path / "history"))
    one = ctr.past_total(stored, "t", "r", "x", at(4))
    assert one.first().total == 12
    assert "EqualTo(table" in one._jdf.queryExecution().toString()
