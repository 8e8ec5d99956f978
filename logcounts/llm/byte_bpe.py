"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one token that can stand last in its
encoding: the one that the merge rules leave beside the last token of what comes
before it. The encoder finds that token for each prefix, and reads the encoding off
backwards. It does so for all distinct pieces of many texts at once, prefix length by
prefix length, with array operations. Text that is appended to a piece, or changed near
its end, costs only the prefixes after the last common one (:meth:`Encoder.last_tokens`).
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cache, cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from logcounts.llm import texts

# Pieces that are encoded separately (the split pattern of the rank files).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes up to which pieces are worked on together; longer ones are read one by one.
SHORT_PIECE = 40

# Pairs of tokens that are remembered, as a power of two.
PAIR_BITS = 20


def read_ranks(raw: str) -> dict[bytes, int]:
    """Token bytes and their ranks from the text of a rank file: base64, space, rank."""
    pairs = (line.split() for line in raw.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Encoder:
    """Encodes and decodes texts with the given token ranks.

    The ranks are those of a learned BPE vocabulary: every token of several bytes is
    made from two tokens of lower rank.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.longest = max(map(len, ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.token_bytes = pa.array([self.tokens.get(rank) for rank in range(self.size)], pa.large_binary())
        self.lengths = np.array([len(self.tokens.get(rank, b"")) for rank in range(self.size)], np.int32)
        self.split = regex.compile(pattern).findall
        self._learn_merges()
        self._grow_tree()
        # The pair of tokens last seen in each slot, doubled, plus 1 if it stays.
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)

    def _learn_merges(self) -> None:
        """The two parts that each token is made from; a single byte is its own part."""
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        for token, rank in self.ranks.items():
            if len(token) > 1:
                parts = self.merge(token, rank)
                if len(parts) != 2:
                    raise ValueError(f"no two tokens of lower rank make {token!r}")
                self.left[rank], self.right[rank] = map(self.ranks.__getitem__, parts)
        made = np.flatnonzero(self.left != np.arange(self.size))
        keys = self.left[made] * self.size + self.right[made]
        order = np.argsort(keys)
        self.merge_keys, self.merged = keys[order], made[order]

    def _grow_tree(self) -> None:
        """A tree of all beginnings of tokens: a branch is a node and the next byte."""
        nodes, branches = {b"": 0}, {}
        for token in self.ranks:
            node = 0
            for end in range(1, len(token) + 1):
                start, node = node, nodes.setdefault(token[:end], len(nodes))
                branches[start << 8 | token[end - 1]] = node
        self.branches = np.array(sorted(branches))
        self.reached = np.array([branches[key] for key in self.branches.tolist()], np.int64)
        self.token_at = np.array([self.ranks.get(beginning, -1) for beginning in nodes], np.int32)

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Finds all tokens that end at a byte."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            found.add_word(token.decode("latin-1"), (rank, len(token)))
        found.make_automaton()
        return found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the bounds between texts; null is empty."""
        cut = [pa.array(self.split(text) if text else [], pa.large_string()) for text in column.to_pylist()]
        pieces = pa.chunked_array(cut, pa.large_string()).combine_chunks().dictionary_encode()
        ids, first = self._encode_pieces(pieces.dictionary)
        which = pieces.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(np.diff(first)[which])])
        at = np.arange(ends[-1]) + np.repeat(first[which] - ends[:-1], np.diff(ends))
        return ids[at], ends[np.cumsum([0, *map(len, cut)])]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts one after another, and the bounds between texts."""
        data = self.token_bytes.take(pa.array(ids)).buffers()[2]
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids], dtype=np.int64)])
        return np.frombuffer(data or b"", np.uint8), ends[bounds]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each piece, and the index of each piece's first (one more entry than pieces)."""
        data, offsets = texts.flat(pieces)
        last = np.empty(len(data), np.int32)
        sizes = np.diff(offsets)
        for low, high in texts.blocks(offsets, texts.STEP):
            short = np.flatnonzero(sizes[low:high] <= SHORT_PIECE) + low
            self._last_of_short(data, offsets[short], sizes[short], last)
        for i in np.flatnonzero(sizes > SHORT_PIECE):
            last[offsets[i]:offsets[i + 1]] = self.last_tokens(data[offsets[i]:offsets[i + 1]].tobytes())

        # Read off backwards: the last token of each piece, then the one before it, and so on.
        counts, steps = np.zeros(len(sizes), np.int64), []
        piece = np.flatnonzero(sizes <= SHORT_PIECE)
        end = offsets[piece + 1]
        while len(piece):
            token = last[end - 1]
            counts[piece] += 1
            steps.append((piece, token))
            end = end - self.lengths[token]
            more = end > offsets[piece]
            piece, end = piece[more], end[more]
        long = {i: self.read_off(last[offsets[i]:offsets[i + 1]]) for i in np.flatnonzero(sizes > SHORT_PIECE)}
        for i, found in long.items():
            counts[i] = len(found)
        first = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(first[-1], np.int32)
        for back, (piece, token) in enumerate(steps, 1):
            ids[first[piece + 1] - back] = token
        for i, found in long.items():
            ids[first[i]:first[i + 1]] = found
        return ids, first

    def _last_of_short(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, last: np.ndarray) -> None:
        """Fill in the last token of each prefix of the pieces that start at ``starts``."""
        if not len(starts):
            return
        # Every token in the pieces: where it begins, its rank, and the length of the prefix that it ends.
        before = np.concatenate([[0], np.cumsum(sizes)])
        done = np.arange(before[-1]) - np.repeat(before[:-1], sizes)
        begin, left = np.repeat(starts, sizes) + done, np.repeat(sizes, sizes) - done
        node, length, found = np.zeros(len(begin), np.int64), 0, []
        while len(begin):
            at, there = _find(self.branches, node << 8 | data[begin + length])
            length += 1
            begin, done, left, node = begin[there], done[there], left[there], self.reached[at[there]]
            token = self.token_at[node]
            is_token = token >= 0
            found.append((begin[is_token], token[is_token], (done[is_token] + length).astype(np.uint8)))
            more = left > length
            begin, done, left, node = begin[more], done[more], left[more], node[more]
        begin, token, prefix = map(np.concatenate, zip(*found))
        order = np.argsort(prefix, kind="stable")
        begin, token = begin[order], token[order]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(prefix))])
        for size, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            start, right = begin[low:high], token[low:high]
            length = self.lengths[right]
            stays = length == size  # the whole prefix is a token
            inner = np.flatnonzero(~stays)
            stays[inner] = self._stay(last[start[inner] - 1], right[inner])
            last[(start + length - 1)[stays]] = right[stays]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``piece``.

        ``known`` holds those of its first prefixes, for instance from the text
        that ``piece`` continues; it is not changed.
        """
        done = len(known) if known else 0
        last = (known or []) + [-1] * (len(piece) - done)
        stays = self.stays
        text = piece.decode("latin-1")
        for at, (token, length) in self.endings.iter(text, max(0, done - self.longest)):
            if last[at] < 0:
                start = at - length
                if start < 0 or stays(last[start], token):
                    last[at] = token
        return last

    def read_off(self, last: np.ndarray) -> list[int]:
        """The ids of a piece from the last tokens of its prefixes."""
        ids, end = [], len(last)
        while end:
            ids.append(int(last[end - 1]))
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    @cached_property
    def stays(self):
        """:meth:`_stay` for one pair, remembering the latest."""
        return lru_cache(1 << 16)(lambda left, right: bool(self._stay(np.array([left]), np.array([right]))[0]))

    def _stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merge rules turn the bytes of both tokens of each pair into just these two."""
        pair = left.astype(np.int64) * self.size + right
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        known = self.pairs[slot]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            known[new] = pair[new] << 1 | self._stay_apart(left[new], right[new])
            self.pairs[slot[new]] = known[new]
        return (known & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`_stay`, worked out by taking both tokens apart, the latest merge first.

        The tokens don't stay if parts that touch would have been joined before the
        merge that was undone, since merges of lower rank come first, and of equal rank the left one.
        """
        stay = np.ones(len(left), bool)
        pair, a, b = np.arange(len(left)), left.astype(np.int64), right.astype(np.int64)
        limit = np.full(len(left), self.size)  # merges of lower rank come before the one undone
        while len(pair):
            at, there = _find(self.merge_keys, a * self.size + b)
            joined = there & (self.merged[at] < limit)
            stay[pair[joined]] = False
            whole_a, whole_b = self.right[a] == a, self.left[b] == b
            undo_a = ~whole_a & ((a > b) | whole_b)
            limit = np.where(undo_a, a, b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            go_on = ~joined & ~(whole_a & whole_b)
            pair, a, b, limit = pair[go_on], a[go_on], b[go_on], limit[go_on]
        return stay

    def merge(self, raw: bytes, below: int | None = None) -> list[bytes]:
        """BPE as defined: join the neighbours of lowest rank until none can be joined,
        or none to a token of a rank ``below`` the given one."""
        parts = [raw[i:i + 1] for i in range(len(raw))]
        none = self.size if below is None else below
        ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], none)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], none)
        return parts


@cache
def _encoder(raw: str) -> Encoder:
    """The encoder of a rank file's text, which a Python worker keeps for its later tasks."""
    return Encoder(read_ranks(raw))


def encode_documents(docs: DataFrame, rank_file: str, keep: list[str] | None = None,
                     digests_only: bool = False) -> DataFrame:
    """Encode each ``text`` and decode it again.

    Keeps the columns ``keep`` (default ``doc_id``) and adds ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded bytes), and unless ``digests_only`` also
    ``ids``. ``rank_file`` is read once where the job starts.

    Null and empty texts have no tokens. Rows are independent of each other, so
    repeated ids and an empty table need no care.
    """
    with open(rank_file, encoding="ascii") as f:
        raw = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(column: pa.Array) -> list[pa.Array]:
        encoder = _encoder(raw.value)
        ids, bounds = encoder.encode(column)
        data, ends = encoder.decode(ids, bounds)
        packed = ids.astype("<u4", copy=False)
        ids_digests = [hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
        text_digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
        made = [pa.array(np.diff(bounds)), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
        return made if digests_only else [*made, pa.ListArray.from_arrays(bounds.astype(np.int32), ids)]

    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ("" if digests_only else ", ids array<int>")
    return texts.map_texts(docs, ["doc_id"] if keep is None else keep, fields, compute)


def rank_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
