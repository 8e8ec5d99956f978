"""The trie of all conversation prefixes, with what storing shared prefixes once would save.

A conversation may branch off another one: it then goes on from the first turns of its
base. Its turns are never copied for that. A sequence of turns has a fingerprint that
forms a monoid: the product of two sequences' fingerprints is that of one after the other,
and a known start can be divided out. So the fingerprint of every prefix of a branch comes
from prefixes of its base and of its own turns, and with it go references to both.

Every node of the trie belongs to its smallest member. The nodes that one conversation
owns are the last ones on its way, from some depth on. Sums over subtrees therefore become
sums over members: each conversation adds what it says before that depth, which is what it
shares with a smaller one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcounts.llm.work import ship_package, stored

# A sequence of turns t1, t2, ... has the values t1 + t2 * base + t3 * base^2 ... modulo
# four primes.
PRIMES = np.array([2147483647, 2147483629, 2147483587, 2147483579])
BASES = np.array([1103515245, 1566083941, 1812433253, 1664525])
_INVERSES = np.array([pow(int(b), -1, int(p)) for b, p in zip(BASES, PRIMES)])

EMPTY = bytes(16)
_NODE = ["depth", "prefix"]


def _power(bases: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    result, square, left = np.ones((len(exponents), 4), np.int64), bases.copy(), exponents.copy()
    while left.any():
        result = np.where((left & 1)[:, None] == 1, result * square % PRIMES, result)
        square, left = square * square % PRIMES, left >> 1
    return result


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").astype(np.int64).reshape(-1, 4)


def _packed(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * 16
    data = np.ascontiguousarray(values.astype("<u4"))
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def continued(start: np.ndarray, start_turns: np.ndarray, own: np.ndarray, cut: np.ndarray,
              cut_turns: np.ndarray) -> np.ndarray:
    """Fingerprint of the turns ``start`` followed by those of ``own`` after its prefix ``cut``.

    ``start`` must not be longer than what is cut off.
    """
    rest = (own - cut) % PRIMES
    return (start + rest * _power(_INVERSES, cut_turns - start_turns)) % PRIMES


def _read_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation -> all prefixes. Holds a batch and the last prefix."""
    last, turns, value, size = None, 0, np.zeros(4, np.int64), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, digest, length = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_numpy()
        start = np.concatenate([[conv[0] != last], conv[1:] != conv[:-1]])
        row = np.arange(len(conv))
        first = np.maximum.accumulate(np.where(start, row, -1))  # -1 where the batch before began it
        fresh = (first >= 0)[:, None]
        at = row - first + np.where(first >= 0, 1, turns)
        sums = np.cumsum(_values(digest) % PRIMES * _power(BASES, at - 1) % PRIMES, axis=0)
        sums = np.concatenate([np.zeros((1, 4), np.int64), sums])
        known = np.where(fresh, -sums[np.maximum(first, 0)], value)
        sizes = np.concatenate([[0], np.cumsum(length)])
        known_size = np.where(first >= 0, -sizes[np.maximum(first, 0)], size)
        prefix, before = (sums[1:] + known) % PRIMES, (sums[:-1] + known) % PRIMES
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(at), _packed(prefix), _packed(before), digest, pa.array(length),
             pa.array(sizes[:-1] + known_size)],
            names=["conv_id", "turns", "prefix", "before", "turn_ref", "size", "size_before"])
        last, turns, value, size = conv[-1], at[-1], prefix[-1], (sizes[1:] + known_size)[-1]


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: fingerprint with and without its last turn, a
    reference to that turn's content, and the text bytes of the turn and of those before it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    read = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("turn_ref"),
        F.octet_length(text).cast("bigint").alias("size"), "turn", role.alias("role"))
    return (read.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "turn_ref")
            .select("conv_id", "turn_ref", "size")
            .mapInArrow(_read_turns, "conv_id bigint, turns bigint, prefix binary, before binary, "
                                     "turn_ref binary, size bigint, size_before bigint"))


def _join_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [batch.column(c).to_numpy() for c in ("head", "cut")]
        start, cut = _values(batch.column("head_prefix")), _values(batch.column("cut_prefix"))
        made = [_packed(continued(start, turns[0], _values(batch.column(c)), cut, turns[1]))
                for c in ("prefix", "before")]
        names = ["conv_id", "length", "depth", "turn_ref", "size", "size_before"]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + made, names=[*names, "prefix", "before"])


def rebuilt_prefixes(own: DataFrame, branches: DataFrame) -> DataFrame:
    """The prefixes of all conversations after branching, the empty one included, by reference.

    ``own`` comes from :func:`prefixes`; see :func:`conversation_trie` for ``branches``.
    """
    lengths = own.groupBy("conv_id").agg(F.max("turns").alias("total"))
    place = own.select(F.col("conv_id").alias("at"), F.col("turns").alias("at_turns"), F.col("prefix").alias("at_prefix"),
                       (F.col("size") + F.col("size_before")).alias("at_size"))

    def with_prefix(rows: DataFrame, conv: str, turns: str, name: str) -> DataFrame:
        found = rows.join(place, (F.col(conv) == F.col("at")) & (F.col(turns) == F.col("at_turns")), "left")
        return found.select(*rows.columns, F.coalesce("at_prefix", F.lit(EMPTY)).alias(f"{name}_prefix"),
                            F.coalesce("at_size", F.lit(0)).alias(f"{name}_size"))

    wanted = F.greatest(F.coalesce("head_turns", F.lit(0)), F.lit(0)).cast("bigint")
    plan = lengths.join(branches, "conv_id", "left").select("conv_id", "total", "base_id", wanted.alias("wanted"))
    bases = lengths.select(F.col("conv_id").alias("base_id"), F.col("total").alias("base_total"))
    plan = plan.join(bases, "base_id", "left").select(
        "conv_id", "base_id", F.least("wanted", F.coalesce("base_total", F.lit(0))).alias("head"),
        F.least("wanted", "total").alias("cut"), "total")
    plan = plan.withColumn("length", F.col("head") + F.col("total") - F.col("cut"))
    plan = stored(with_prefix(with_prefix(plan, "base_id", "head", "head"), "conv_id", "cut", "cut"), "branches")

    columns = ["conv_id", "length", "depth", "turn_ref", "size", "size_before", "prefix", "before"]
    root = plan.select("conv_id", "length", F.lit(0).cast("bigint").alias("depth"), F.lit(EMPTY).alias("turn_ref"),
                       F.lit(0).cast("bigint").alias("size"), F.lit(0).cast("bigint").alias("size_before"),
                       F.lit(EMPTY).alias("prefix"), F.lit(EMPTY).alias("before"))
    from_base = (own.withColumnRenamed("conv_id", "base_id")
                 .join(plan.select("conv_id", "base_id", "head", "length"), "base_id")
                 .where("turns <= head").withColumnRenamed("turns", "depth").select(columns))
    after = own.join(plan.drop("base_id"), "conv_id").where("turns > cut").select(
        "*", (F.col("turns") - F.col("cut") + F.col("head")).alias("depth"),
        (F.col("size_before") - F.col("cut_size") + F.col("head_size")).alias("new_size_before"))
    after = after.drop("size_before").withColumnRenamed("new_size_before", "size_before").mapInArrow(
        _join_branches, "conv_id bigint, length bigint, depth bigint, turn_ref binary, size bigint, "
                        "size_before bigint, prefix binary, before binary")
    return root.unionByName(from_base).unionByName(after)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by node and id -> the SHA-256 of each node's ids, read one batch at a time."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        values = [pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.binary()), pa.array([digest.hexdigest()])]
        return pa.RecordBatch.from_arrays(values, names=[*_NODE, "ends_sha256"])

    for batch in batches:
        for key, group in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[:2]):
            ids = ",".join(str(r[2]) for r in group).encode()
            if key == node:
                digest.update(b"," + ids)
                continue
            if node:
                yield finished()
            node, digest = key, hashlib.sha256(ids)
    if node:
        yield finished()


def _same_content(*columns: str) -> Column:
    """True if all rows of a group agree in ``columns``; an error stops the job otherwise."""
    content = F.xxhash64(*columns)
    return F.when(F.min(content) == F.max(content), F.lit(True)).otherwise(
        F.raise_error(F.lit("different turns have one fingerprint")).cast("boolean"))


def conversation_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """All nodes of the trie that the conversations' prefixes form.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. ``branches`` holds
    ``conv_id``, ``base_id`` and ``head_turns`` with one row per conversation at most: it
    consists of the first ``head_turns`` turns of the base (all if there are fewer, none
    without a base) and of its own turns after as many. Others are taken as they are.

    A node is a distinct sequence of turns (role and text), its members are the
    conversations that start with it. Returned per node: ``conv_id`` (smallest member),
    ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included), ``saved_tokens``
    (text bytes that its subtree repeats) and ``ends_sha256`` (of the ids of the members
    that end here, in ascending order with commas).

    Null roles and texts are empty; rows without ``conv_id`` are passed over. Turns are
    ordered by ``turn``, null first, then by role and by a digest of their content. Repeated
    rows are turns of their own, and an empty table has no nodes. Other columns are not read.
    """
    ship_package(turns.sparkSession)
    own = stored(prefixes(turns), "turn-prefixes")
    members = stored(rebuilt_prefixes(own, branches.select("conv_id", "base_id", "head_turns")), "prefix-members")

    nodes = members.groupBy(_NODE).agg(F.min("conv_id").alias("owner"), _same_content("before", "turn_ref").alias("same"))
    nodes = stored(nodes.where("same").select(*_NODE, "owner"), "trie-nodes")
    starts = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("depth").alias("start"))
    owned = stored(members.join(starts, "conv_id", "left").withColumn(
        "start", F.coalesce("start", F.col("length") + 1)).drop("turn_ref"), "owned-prefixes")

    # Where a conversation leaves what smaller ones say: a child of a node that another one owns.
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("before"), F.col("owner").alias("parent"))
    tops = stored(owned.where("depth = start AND depth > 0").select("depth", "prefix", "before")
                  .join(above, ["depth", "before"]), "branching-nodes")
    forks = tops.groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("prefix")).agg(
        F.count("*").alias("forks"))
    leaves = owned.where("depth = length AND depth >= start").join(forks, _NODE, "left_anti").select(
        "conv_id", F.lit(1).alias("leaf"))
    shared = owned.where("depth = least(start, length)").select(
        "conv_id", F.when(F.col("start") > F.col("length"), F.col("size")).otherwise(0).alias("size"), "size_before")
    shared = shared.select("conv_id", (F.col("size") + F.col("size_before")).alias("shared"))
    told = owned.join(shared.join(leaves, "conv_id", "left"), "conv_id")

    none = F.lit(None).cast("bigint")
    zero = F.lit(0).cast("bigint")
    adds = told.select(
        *_NODE, "conv_id", F.when(F.col("depth") > F.col("start"), F.col("conv_id")).alias("parent"),
        F.lit(1).alias("convs"), F.when((F.col("depth") >= F.col("start")) & (F.col("depth") < F.col("length")), 1)
        .otherwise(0).alias("children"), F.coalesce("leaf", F.lit(0)).alias("leaves"),
        F.greatest(F.col("shared") - F.col("size_before"), zero).alias("saved"))
    adds = adds.union(forks.select(*_NODE, none, none, zero, "forks", zero, zero))
    adds = adds.union(tops.select(*_NODE, none, "parent", zero, zero, zero, zero))
    found = adds.groupBy(_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.sum("convs").alias("n_convs"),
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ends = (owned.where("depth = length").select(*_NODE, "conv_id").repartition(*_NODE)
            .sortWithinPartitions(*_NODE, "conv_id")
            .mapInArrow(_hash_ids, "depth bigint, prefix binary, ends_sha256 string"))
    return found.join(ends, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
