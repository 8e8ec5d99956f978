"""Texts of an Arrow batch as flat byte arrays, so that words and their hashes
come from array operations instead of a Python loop per word.

A text is UTF-8. Word tables (:func:`word_table`) decide per byte what belongs to
a word, which is exact for word classes that hold all or no non-ASCII characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logcounts.llm.work import ship_package

# Bytes hashed at a time, and text bytes handed out as one block. Both bound the
# memory of a task; a longer text is a block of its own.
STEP = 1 << 18
BLOCK = 1 << 20

ASCII_SPACE = bytes([9, 10, 11, 12, 13, 32])
ASCII_WORD = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, _U)
_inverses = np.ones(1, _U)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each 64-bit value (one to one)."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def word_table(word_bytes: bytes, fold_case: bool = True) -> np.ndarray:
    """A random 64-bit value for each byte of a word, 0 for bytes between words.

    Bytes from 0x80 on always belong to words. With ``fold_case`` A-Z count as a-z.
    """
    values = mix(np.arange(1, 257, dtype=_U)) | _U(1)
    keep = np.zeros(256, bool)
    keep[list(word_bytes)] = True
    keep[128:] = True
    if fold_case:
        values[65:91] = values[97:123]
    return np.where(keep, values, _U(0))


SPACED_WORDS = word_table(bytes(b for b in range(128) if b not in ASCII_SPACE))
LETTER_DIGIT_WORDS = word_table(ASCII_WORD)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1] or bytes(8), np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows with at most ``size`` text bytes, one row at least."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high
        low = high


def release_memory() -> None:
    """Give freed memory back to the system. Arrow and the C library would keep it, and a
    Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, size: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose last column, its texts, holds at most ``size``
    bytes, one row at least. What is computed from a part is freed before the next."""
    _, offsets = flat(batch.column(batch.num_columns - 1))
    for low, high in blocks(offsets, size):
        yield batch.slice(low, high - low)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, STEP + 4096)
        _powers = np.concatenate([[_U(1)], np.full(n - 1, _BASE, _U)]).cumprod(dtype=_U)
        _inverses = np.concatenate([[_U(1)], np.full(n - 1, _BASE_INVERSE, _U)]).cumprod(dtype=_U)
    return _powers, _inverses


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
               kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts between ``offsets``.

    Returns the words' 64-bit hashes, the byte at which each starts, and the
    index of each text's first word (one more entry than texts). ``kinds`` gives
    each byte a class; a word also ends where the class changes.
    """
    keys, starts = [], []
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        to = min(at + STEP, stop)
        while to < stop and table[data[to - 1]] and table[data[to]]:
            to += 1
        piece = data[at:to]
        value = table[piece]
        inside = value != 0
        cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to)] - at
        same = inside[1:] & inside[:-1]
        if kinds is not None:
            kind = kinds[piece]
            same &= kind[1:] == kind[:-1]
        joined = np.zeros(len(piece) + 1, bool)  # whether a byte goes on from the one before
        joined[1:-1] = same
        joined[cuts] = False
        begin = np.flatnonzero(inside & ~joined[:-1])
        end = np.flatnonzero(inside & ~joined[1:]) + 1
        powers, inverses = _powers_to(len(piece))
        sums = np.zeros(len(piece) + 1, _U)
        np.cumsum(value * powers[:len(piece)], out=sums[1:])
        keys.append(mix((sums[end] - sums[begin]) * inverses[begin]))
        starts.append(begin + at)
        at = to
    if not keys:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    start = np.concatenate(starts)
    return np.concatenate(keys), start, np.searchsorted(start, offsets)


def word_key(word: str, table: np.ndarray = LETTER_DIGIT_WORDS) -> int:
    """The hash that :func:`hash_words` gives a word."""
    raw = np.frombuffer(word.encode(), np.uint8)
    keys, _, _ = hash_words(raw, np.array([0, len(raw)]), table)
    if len(keys) != 1:
        raise ValueError(f"not one word: {word!r}")
    return int(keys[0])


def hash_shingles(keys: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within each text, and each text's first.

    A text with fewer words, but not none, has one: its whole sequence.
    """
    words = np.diff(first)
    counts = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    stop = np.repeat(first[1:], counts)
    total = np.zeros(len(at), _U)
    for j in range(size):
        where = at + j
        value = keys[np.minimum(where, max(len(keys) - 1, 0))] * _U(2 * j + 3)
        value ^= value >> _U(29)
        total += np.where(where < stop, value * _U(_BASE), _U(0))
    return mix(total), bounds


def pack_bytes(values: np.ndarray, size: int) -> np.ndarray:
    """Each ``size`` consecutive bytes as one integer, the first byte highest."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, _U)
    packed = values[:count].astype(_U)
    for j in range(1, size):
        packed <<= _U(8)
        packed |= values[j:j + count]
    return packed


class Tally:
    """Counts of 64-bit values, added up in parts so that their number stays bounded."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, values: np.ndarray) -> None:
        found, n = np.unique(values, return_counts=True)
        self.parts.append((found, n))
        self.held += len(found)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All (value, count) since the last call, each value once."""
        if not self.parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        value, where = np.unique(np.concatenate([v for v, _ in self.parts]), return_inverse=True)
        n = np.bincount(where, np.concatenate([c for _, c in self.parts]), len(value)).astype(np.int64)
        self.parts, self.held = [], 0
        return value.astype(np.int64), n


def map_texts(rows: DataFrame, keep: list[str], fields: str,
              compute: Callable[[pa.Array], list[pa.Array]], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``rows`` and, beside them, what ``compute`` returns for
    each Arrow batch of texts: one array per field, one entry per text. ``fields``
    names them with their SQL types."""
    ship_package(rows.sparkSession)
    # A kept text is sent once: it goes last and returns to its place.
    others = [c for c in keep if c != text]
    source = rows.select(*[f"`{c}`" for c in others], F.col(text).alias("text to read"))
    schema = T.StructType([rows.schema[c] for c in keep] + T.StructType.fromDDL(fields).fields)
    order = [others.index(c) if c != text else len(others) for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                made = compute(part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays([part.column(i) for i in order] + made, names=schema.names)
                part = made = None
            batch = None
            release_memory()

    return source.mapInArrow(run, schema)
