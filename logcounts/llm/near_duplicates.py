"""Groups of near-duplicate documents, found with a multi-index over MinHash signatures.

A document is the set of its distinct five-word shingles. Its signature holds
60 MinHash values of 11 bits in 10 chunks of 6. Two signatures that differ in
at most 19 positions differ in at most one position of some chunk (pigeonhole),
so each chunk is indexed once per position left out, and every pair under that
distance meets in an index entry. At the similarity of 0.85, where 9 positions
differ on average, a pair is missed with a chance of about 3 in 10 million. Below
0.85, down to 0.8, signatures have 14 chunks, which keeps the chance as small.

Documents that meet are gathered into units, and inside a unit all links are
settled on the full shingle sets. Equal sets are collapsed first, so copies cost
one row each and never meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcounts.llm import texts
from logcounts.llm.components import connected_components
from logcounts.llm.work import stored
from logcounts.operators.joins import broadcast_if_small

CHUNKS, CHUNK_SIZE, SYMBOL_BITS = 10, 6, 11
MOST_CHUNKS = 14

# Shingles whose documents one task compares; larger units are compared in parts.
UNIT_SHINGLES = 1_000_000

_U = np.uint64
_SEEDS = texts.mix(np.arange(1000, 1000 + MOST_CHUNKS * CHUNK_SIZE, dtype=_U)) | _U(1)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Blocks of (all shingle hashes, first of each text, distinct sorted ones of each text)."""
    data, offsets = texts.flat(column)
    for low, high in texts.blocks(offsets):
        keys, _, first = texts.hash_words(data, offsets[low:high + 1], texts.SPACED_WORDS)
        hashes, bounds = texts.hash_shingles(keys, first, size)
        yield hashes, bounds, [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def _index_entries(hashes: np.ndarray, bounds: np.ndarray, chunks: int = CHUNKS) -> np.ndarray:
    """For each text with shingles, one key per chunk and position left out of it."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    if not len(starts):
        return np.zeros((0, chunks * CHUNK_SIZE), np.int64)
    low = np.stack([np.minimum.reduceat(hashes * seed, starts) for seed in _SEEDS[:chunks * CHUNK_SIZE]], axis=1)
    symbols = (texts.mix(low) & _U((1 << SYMBOL_BITS) - 1)).reshape(-1, chunks, CHUNK_SIZE)
    entries = []
    for left_out in range(CHUNK_SIZE):
        key = np.zeros(symbols.shape[:2], _U)
        for j in range(CHUNK_SIZE):
            if j != left_out:
                key = (key << _U(SYMBOL_BITS)) | symbols[:, :, j]
        entry = np.arange(chunks, dtype=_U) * _U(CHUNK_SIZE) + _U(left_out)
        entries.append((key << _U(7)) | entry)
    return np.concatenate(entries, axis=1).astype(np.int64)


def signatures(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = 5, chunks: int = CHUNKS) -> DataFrame:
    """``(id, n_shingles, set_id, entries)`` per row: the size and 128-bit digest of the
    shingle set, and the document's index entries. No words: size 0 and nulls."""

    def compute(column: pa.Array) -> list[pa.Array]:
        sizes, digests, entries = [], [], []
        for hashes, bounds, sets in _shingle_sets(column, shingle_words):
            keys = iter(_index_entries(hashes, bounds, chunks))
            for s in sets:
                sizes.append(len(s))
                digests.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                entries.append(next(keys) if len(s) else None)
        return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(entries, pa.list_(pa.int64()))]

    fields = "n_shingles bigint, set_id binary, entries array<bigint>"
    return texts.map_texts(docs, [id_column], fields, compute)


def _sets(docs: DataFrame, keep: list[str], shingle_words: int) -> DataFrame:
    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array([s.tobytes() for _, _, sets in _shingle_sets(column, shingle_words) for s in sets],
                         pa.binary())]

    return texts.map_texts(docs, keep, "shingles binary", compute)


def links_in_unit(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents of the unit which are linked, directly or not:
    one from each document to the smallest id of its group.

    Documents are linked when ``100 * intersection >= percent * union``. The sizes
    of all intersections with one document come from lists of who holds each shingle.
    """
    count = len(ids)
    order = sorted(range(count), key=ids.__getitem__)
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    _, shingle, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), sizes)[np.argsort(shingle, kind="stable")]
    first = np.concatenate([[0], np.cumsum(held_by)])
    group, at = np.arange(count), 0
    for i in range(count):
        mine = shingle[at:at + sizes[i]]
        at += sizes[i]
        mine = mine[held_by[mine] > 1]
        lengths = held_by[mine]
        total = int(lengths.sum())
        if not total:
            continue
        where = np.arange(total) + np.repeat(first[mine] - (np.cumsum(lengths) - lengths), lengths)
        common = np.bincount(owner[where], minlength=count)
        linked = 100 * common >= percent * (sizes + sizes[i] - common)
        linked[i] = True
        groups = np.unique(group[linked])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return [(ids[i], ids[g]) for i, g in enumerate(group.tolist()) if i != g]


def _settle(percent: int):
    """Arrow batches sorted by unit -> links; holds one unit at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = links_in_unit(ids, sets, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                              names=["a", "b"])

        for batch in batches:
            for u, i, s in zip(*(c.to_pylist() for c in batch.columns)):
                if u != unit:
                    if len(ids) > 1:
                        yield links()
                    unit, ids, sets = u, [], []
                ids.append(i)
                sets.append(np.frombuffer(s, np.uint64))
        if len(ids) > 1:
            yield links()

    return run


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", percent: int = 85,
                          shingle_words: int = 5, unit_shingles: int = UNIT_SHINGLES) -> DataFrame:
    """Each row's shingle count and near-duplicate group: ``(id, n_shingles, component_id, kept)``.

    Two documents are linked when their sets of distinct shingles have an
    intersection of at least ``percent`` percent of their union; groups are what
    links connect. ``component_id`` is the smallest id of the group and ``kept``
    marks the document that has it.

    * No text or no words: 0 shingles and a group of its own. Fewer words than a
      shingle: the whole sequence is the one shingle.
    * Rows that share an id stay separate rows with equal results if their texts
      are linked; a row without an id gets the group of its text's copies, and no
      group if there are none.
    * Other columns are not read. An empty table gives no rows.
    """
    if percent < 80:
        raise ValueError("the signature index is laid out for a similarity of 80 percent or more")
    chunks = CHUNKS if percent >= 85 else MOST_CHUNKS
    signed = stored(signatures(docs, id_column, shingle_words, chunks).withColumnRenamed(id_column, "id"), "signatures")
    sets = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"))
    sets = stored(sets, "sets")

    entries = (signed.join(sets.select("set_id", F.col("first_id").alias("id")), ["set_id", "id"], "left_semi")
               .select("id", F.explode("entries").alias("entry")))
    shared = stored(entries.groupBy("entry").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
                    .where("hub < last").select("entry", "hub"), "shared-entries")
    meetings = (entries.join(broadcast_if_small(shared), "entry").where("id <> hub")
                .select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    units = stored(connected_components(meetings), "units")

    sizes = signed.select(F.col("id").alias("node"), "n_shingles").where("n_shingles > 0")
    weights = (units.join(sizes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node")
               .groupBy("component").agg(F.sum("n_shingles").alias("weight")))
    parts = F.when(F.col("weight") <= unit_shingles, 1).otherwise(
        F.ceil(2 * F.col("weight") / unit_shingles)).cast("int")
    weights = stored(weights.select("component", parts.alias("parts")), "unit-sizes")
    # A unit in parts is compared once for each pair of its parts.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = (units.join(broadcast_if_small(weights), "component")
              .select("node", "component", "parts", part.alias("part"), other.alias("other"))
              .where("parts = 1 OR part <> other")
              .select(F.col("node").alias("id"), F.struct(
                  "component", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).alias("unit")))
    members = broadcast_if_small(units.select(F.col("node").alias(id_column)))
    shingled = _sets(docs.select(id_column, "text").join(members, id_column, "left_semi"), [id_column], shingle_words)
    work = (shingled.withColumnRenamed(id_column, "id").join(placed, "id")
            .select(F.xxhash64("unit").alias("unit"), "id", "shingles")
            .repartition("unit").sortWithinPartitions("unit"))
    links = stored(work.mapInArrow(_settle(percent), "a bigint, b bigint"), "confirmed-links")
    if weights.where("parts > 1").isEmpty():
        grouped = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    else:
        grouped = connected_components(links)

    # Only sets that moved to another id, by being a copy or by a link, need the join.
    moved = (sets.join(grouped, sets.first_id == grouped.node, "left")
             .select("set_id", F.coalesce("component", "first_id").alias("component"), "copies", "first_id")
             .where("copies > 1 OR component <> first_id").select("set_id", "component"))
    found = signed.select("id", "n_shingles", "set_id").join(broadcast_if_small(stored(moved, "moved")), "set_id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))
