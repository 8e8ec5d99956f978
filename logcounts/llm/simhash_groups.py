"""Groups of documents whose SimHash fingerprints differ in few bits, found by decoding
parts of the fingerprints with a Golay code.

The binary Golay code puts every word of 23 bits within three errors of one codeword.
A segment of a fingerprint gets that codeword as its key, and if it lies at the full
three errors also the five codewords at four. Two segments that differ in at most two
bits then share a key. A fingerprint has three segments, and at most four differing
bits spread over them in one of two ways (pigeonhole):

* One segment is free of errors, and one of the other two has two at most: the first
  taken as it is and a Golay key of the second make the index key.
* Every segment has an error, so at least two have just one: one half of each of those
  two, taken as it is, and a Golay key of the third make the index key.

So all pairs up to four bits apart meet under a key of 34 bits, where they are
verified. Links come as a few per group that meets, not as all its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcounts.llm import texts
from logcounts.llm.components import connected_components
from logcounts.llm.work import ship_package, stored
from logcounts.operators.joins import broadcast_if_small

MOST_BITS = 4
HASH_SEED = 42

# Lowest bit and width of each segment.
SEGMENTS = [(42, 22), (21, 21), (0, 21)]

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code.
GENERATOR = 0b110001110101

# Fingerprints under one key that are compared with each other. Those under a more
# frequent key are compared by the fingerprints that lie between them instead.
MOST_COMPARED = 4096

# Shingles hashed at a time, which bounds the memory that a long text takes.
STEP = 1 << 16

_U = np.uint64
_UNEVEN_SPACE = re.compile(rb"[\t-\r][ \t-\r]*| [ \t-\r]+")


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The 64 majority bits over the XXH64 hashes of all shingles of a UTF-8 text.

    A-Z count as a-z, words stand between white space, and fewer words than a shingle
    make one. No words give 0.
    """
    text = _UNEVEN_SPACE.sub(b" ", text.lower()).strip(b" ")
    if not text:
        return 0
    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts = np.concatenate([[0], blanks + 1])
    ends = np.append(blanks, len(text))[shingle_words - 1:]
    if not len(ends):
        ends = np.array([len(text)])
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for low in range(0, len(ends), STEP):
        spans = zip(starts[low:low + STEP].tolist(), ends[low:low + STEP].tolist())
        hashes = b"".join([digest(text[a:b], HASH_SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = 4) -> DataFrame:
    """``(id, fingerprint)`` per row, the fingerprint as a signed 64-bit integer."""

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [fingerprint(t.as_py() or b"", shingle_words) for t in column.cast(pa.binary())]
        return [pa.array(np.array(found, _U).astype(np.int64))]

    return texts.map_texts(docs, [id_column], "fingerprint bigint", compute)


@cache
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each 23-bit word's halves, and by remainder the errors that lead
    to codewords nearby: one within three bits, or one at three and five at four."""
    powers = [1]
    for _ in range(22):
        power = powers[-1] << 1
        powers.append(power ^ GENERATOR if power >> 11 else power)
    remainders = np.zeros(1, np.int64)
    for power in powers:
        remainders = np.concatenate([remainders, remainders ^ power])
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainders[pattern]].append(pattern)
    return remainders, np.array([e if len(e) == 6 else [e[0]] + [-1] * 5 for e in errors])


def codewords_near(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to six 12-bit codeword numbers for each segment, and which of the six count."""
    remainders, errors = _error_patterns()
    pattern = errors[remainders[segment]]
    return (segment[:, None] ^ pattern) >> 11, pattern >= 0


def index_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index keys of the fingerprints, and the fingerprint that each belongs to."""
    whole = [((prints.astype(_U) >> _U(at)) & _U((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    halves = [(s >> 11, s & 0x7FF) for s in whole]
    coded = [codewords_near(s) for s in whole]
    exact = [(whole[i], j) for i, j in permutations(range(3), 2)]
    for k in range(3):
        i, j = (x for x in range(3) if x != k)
        exact += [((a << 11) | b, k) for a in halves[i] for b in halves[j]]
    keys, owners = [], []
    for layout, (kept, k) in enumerate(exact):
        codeword, counts = coded[k]
        key = (np.int64(layout) << 40) | (kept[:, None] << 12) | codeword
        keys.append(key[counts])
        owners.append(np.broadcast_to(prints[:, None], key.shape)[counts])
    return np.concatenate(keys), np.concatenate(owners)


def links_under_keys(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is directly or indirectly within ``MOST_BITS`` under one key.

    ``keys`` are sorted. Pairs are compared by their distance in the list; those that
    earlier links already join are passed over.
    """
    group = np.arange(len(keys))
    at, gap = np.flatnonzero(keys[1:] == keys[:-1]), 1
    found = []
    while len(at):
        open_ = at[group[at] != group[at + gap]]
        near = open_[np.bitwise_count(prints[open_] ^ prints[open_ + gap]) <= MOST_BITS]
        if len(near):
            found.append((prints[near], prints[near + gap]))
            a, b = group[near], group[near + gap]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group != group[group]).any():
                group = group[group]
        gap += 1
        at = at[at + gap < len(keys)]
        at = at[keys[at] == keys[at + gap]]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _batch(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
    """Links as unique rows; without ``b``, fingerprints under a key that is too frequent."""
    if b is None:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64())], names=["a", "b"])
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, owners = index_keys(batch.column(0).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(owners)], names=["key", "fingerprint"])


def _link(most_compared: int):
    """Index entries sorted by key -> links. Holds a batch and the key that it ends with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.int64)
        frequent = None
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            if keys[0] == frequent:  # goes on from before
                stop = int(np.searchsorted(keys, frequent, "right"))
                yield _batch(prints[:stop], None)
                keys, prints = keys[stop:], prints[stop:]
                if not len(keys):
                    continue
            bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            last = int(bounds[-2])  # the last key may go on in the next batch
            long = np.diff(bounds) > most_compared
            if long.any():
                is_long = np.repeat(long, np.diff(bounds))
                yield _batch(prints[is_long], None)
                if long[-1]:
                    frequent, last = keys[-1], len(keys)
                is_long[last:] = False
                rest = ~is_long
                last = int(np.count_nonzero(rest[:last]))
                keys, prints = keys[rest], prints[rest]
            yield _batch(*links_under_keys(keys[:last], prints[:last]))
            keys, prints = keys[last:], prints[last:]
        if len(keys):
            yield _batch(*links_under_keys(keys, prints))

    return run


@cache
def _masks() -> np.ndarray:
    """All 64-bit words with at most two bits set."""
    bits = [1 << i for i in range(64)]
    return np.array([0, *bits, *(a | b for a, b in combinations(bits, 2))], _U).astype(np.int64)


def _surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for low in range(0, len(prints), 256):
            some = prints[low:low + 256]
            between = (some[:, None] ^ _masks()).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(between), pa.array(np.repeat(some, len(_masks())))],
                                             names=["between", "fingerprint"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, before = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([key, batch.column(0).to_numpy()])
        prints = np.concatenate([before, batch.column(1).to_numpy()])
        same = np.flatnonzero(keys[1:] == keys[:-1])
        yield _batch(prints[same], prints[same + 1])
        key, before = keys[-1:], prints[-1:]


def links_between(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` among the distinct values of the column ``fingerprint``, in time and
    space proportional to their number however close together they are.

    Two fingerprints are at most four bits apart if one that lies between them is within
    two bits of both. Each is listed under the 2,081 around it, and all that stand
    under one are linked in a chain.
    """
    around = prints.mapInArrow(_surround, "between bigint, fingerprint bigint")
    return (around.repartition("between").sortWithinPartitions("between")
            .mapInArrow(_chain, "a bigint, b bigint").distinct())


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = 4,
                   most_compared: int = MOST_COMPARED) -> DataFrame:
    """Each row's SimHash fingerprint and group: ``(id, fingerprint, component_id)``.

    ``fingerprint`` is 16 hexadecimal digits. Rows are linked when their fingerprints
    differ in at most four bits; groups are what links connect, and ``component_id`` is
    the smallest id in the group.

    * A null text is an empty one. Texts without words have the fingerprint zero, which
      is linked like any other.
    * Rows that share an id stay separate rows. Rows without an id link others and get
      their group's id, null if no row of the group has one.
    * Other columns are not read. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    signed = stored(fingerprints(docs, id_column, shingle_words).withColumnRenamed(id_column, "id"), "simhashes")
    kinds = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("rows")),
                   "distinct-simhashes")

    entries = kinds.select("fingerprint").mapInArrow(_index, "key bigint, fingerprint bigint")
    links = stored(entries.repartition("key").sortWithinPartitions("key")
                   .mapInArrow(_link(most_compared), "a bigint, b bigint").distinct(), "simhash-links")
    frequent = links.where("b IS NULL").select(F.col("a").alias("fingerprint"))
    links = links.where("b IS NOT NULL")
    if not frequent.isEmpty():
        links = links.union(links_between(frequent))

    joined = kinds.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", "rows", F.coalesce("component", "fingerprint").alias("component"))
    first = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Rows whose fingerprint stands alone keep their own id and need no join.
    moved = stored(joined.join(first, "component").where("rows > 1 OR NOT first_id <=> component_id")
                   .select("fingerprint", "component_id"), "moved-simhashes")
    found = signed.join(broadcast_if_small(moved.withColumn("moved", F.lit(True))), "fingerprint", "left")
    return found.select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("moved"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
