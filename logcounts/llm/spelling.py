"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes the counts of a word's letters by two
in all at most. So the words near another one lie in a small box around its letter
counts, among the words of its own length and of the next. A k-d tree over a bounded
sample of each length's words cuts them into cells; every word goes to its own cell and
to those that its box reaches. Inside a cell a second tree finds what the box holds,
and the order of the letters decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcounts.llm.work import ship_package, stored

WORD = re.compile("[a-zÀ-ÿ]+")
NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")

# Words of the sample that the cells are laid out with, and words in a cell if the
# sample represents all of them well. Neither changes the result.
SAMPLE_WORDS = 50_000
CELL_WORDS = 30_000

# Words in a leaf of the tree inside a cell.
LEAF_WORDS = 64

# Distinct words counted in a task before they are passed on, and characters read at a time.
HELD_WORDS = 200_000
STEP = 1 << 20

# Letters beyond a-z share six counts. That can bring words closer, never apart.
LETTER_COUNTS = 32
_PLACE = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])


def fold(text: str) -> str:
    """A-Z in lower case; every other character stays."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: words with enough letters that occur often enough in all texts."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = [w for w in tally if len(w) >= least_letters]
            made = [pa.array(kept, pa.string()), pa.array([tally[w] for w in kept], pa.int64())]
            tally.clear()
            return pa.RecordBatch.from_arrays(made, names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                text, at = fold(text.as_py() or ""), 0
                while at < len(text):
                    gap = NO_LETTER.search(text, at + STEP)
                    stop = gap.start() if gap else len(text)
                    tally.update(WORD.findall(text, at, stop))
                    at = stop
                if len(tally) > HELD_WORDS:
                    yield counted()
        yield counted()

    return (docs.select("text").mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def letters(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row per word."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each letter stands in each row, up to 100 times."""
    at = np.arange(len(rows))[:, None] * LETTER_COUNTS + _PLACE[rows]
    counts = np.bincount(at.ravel(), minlength=len(rows) * LETTER_COUNTS)
    return np.minimum(counts, 100).astype(np.int8).reshape(-1, LETTER_COUNTS)


def _unary(counts: np.ndarray) -> np.ndarray:
    """Counts as 64 bits, two for each letter. They differ in no more bits than the counts do."""
    bits = np.stack([counts > 0, counts > 1], axis=2).reshape(len(counts), -1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


class Tree:
    """A k-d tree over letter counts, which splits the most varied letter at its median.

    ``low`` and ``high`` bound the box of each node: with ``tight`` boxes, by the points
    in it, otherwise by the splits alone, so that all boxes together fill the space.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, tight: bool = True):
        self.low, self.high, self.children, self.leaves = [], [], [], []
        full = np.zeros(LETTER_COUNTS, np.int8), np.full(LETTER_COUNTS, 100, np.int8)
        todo = [(np.arange(len(points)), *full, None)]
        while todo:
            rows, low, high, parent = todo.pop()
            node = len(self.low)
            if parent is not None:
                self.children[parent].append(node)
            here = points[rows]
            if tight and len(rows):
                low, high = here.min(axis=0), here.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            self.children.append([])
            self.leaves.append(rows)
            letter = int(here.var(axis=0).argmax()) if len(rows) > leaf_size else 0
            values = here[:, letter]
            if len(rows) <= leaf_size or values.min() == values.max():
                continue
            cut = min(int(np.median(values)), int(values.max()) - 1)
            self.leaves[node] = None
            left_high, right_low = high.copy(), low.copy()
            left_high[letter], right_low[letter] = cut, cut + 1
            todo.append((rows[values <= cut], low, left_high, node))
            todo.append((rows[values > cut], right_low, high, node))

    def search(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """``(leaf, numbers of the points whose box of size reach touches that of the leaf)``."""
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, who = todo.pop()
            here = points[who]
            away = np.maximum(self.low[node] - here, 0) + np.maximum(here - self.high[node], 0)
            who = who[away.sum(axis=1, dtype=np.int32) <= reach]
            if len(who):
                if self.leaves[node] is not None:
                    yield node, who
                todo += [(child, who) for child in self.children[node]]


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters of ``a`` becomes that of ``b`` by replacing one letter
    or, where ``b`` has one column more, by inserting one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


class Cell:
    """Words of one length, searched for words that are near others."""

    def __init__(self, words: list[str], counts: list[int]):
        self.words, self.n = np.array(words, object), np.array(counts)
        self.letters = letters(words)
        points = letter_counts(self.letters)
        self.tree, self.unary = Tree(points, LEAF_WORDS), _unary(points)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(i, j)``: given word i, of this length or one letter shorter, is near word j of the cell."""
        theirs = letters(words)
        points = letter_counts(theirs)
        unary = _unary(points)
        reach = 2 if theirs.shape[1] == self.letters.shape[1] else 1
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for leaf, who in self.tree.search(points, reach):
            rows = self.tree.leaves[leaf]
            for low in range(0, len(rows), 1024):  # more than a leaf's worth only if all have the same counts
                some = rows[low:low + 1024]
                i, j = np.nonzero(np.bitwise_count(unary[who][:, None] ^ self.unary[some]) <= reach)
                i, j = who[i], some[j]
                good = one_edit_apart(theirs[i], self.letters[j])
                left.append(i[good])
                right.append(j[good])
        return np.concatenate(left), np.concatenate(right)


def _found(words: np.ndarray, others: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """For each distinct word how many others it is given with, and the most frequent of them."""
    rows = sorted(zip(words.tolist(), (-n).tolist(), others.tolist()))
    best = [(word, *next(group), sum(1 for _ in group) + 1) for word, group in groupby(rows, lambda r: r[0])]
    columns = [pa.array([b[0] for b in best], pa.string()), pa.array([b[4] for b in best], pa.int64()),
               pa.array([-b[2] for b in best], pa.int64()), pa.array([b[3] for b in best], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "near_n", "near"])


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by cell, its own words first -> near words, each pair from both sides.

    Holds the words of one cell; those that visit it are read batch by batch.
    """
    key, cell, words, counts = None, None, [], []

    def pairs(visitors: list[str], n: np.ndarray, own: bool) -> Iterator[pa.RecordBatch]:
        names = np.array(visitors, object)
        for _, part in groupby(range(len(visitors)), lambda k: len(visitors[k])):
            part = np.array(list(part))
            i, j = cell.near([visitors[k] for k in part])
            i = part[i]
            yield _found(names[i], cell.words[j], cell.n[j])
            if not own:
                yield _found(cell.words[j], names[i], n[i])

    def own_pairs() -> Iterator[pa.RecordBatch]:
        nonlocal cell
        cell = Cell(words, counts)
        for low in range(0, len(words), 10_000):
            yield from pairs(words[low:low + 10_000], None, own=True)

    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns))
        for (at, visits), part in groupby(rows, lambda r: (r[0], r[1])):
            if at != key:
                if cell is None and words:
                    yield from own_pairs()
                key, cell, words, counts = at, None, [], []
            found = list(part)
            if not visits:
                words += [r[2] for r in found]
                counts += [r[3] for r in found]
            elif words:
                if cell is None:
                    yield from own_pairs()
                found.sort(key=lambda r: len(r[2]))
                yield from pairs([r[2] for r in found], np.array([r[3] for r in found]), own=False)
    if cell is None and words:
        yield from own_pairs()


def _cells(words: DataFrame) -> dict[int, Tree]:
    """For each word length a tree whose leaves are the cells, laid out with a sample."""
    total = max(words.count(), 1)
    share = min(1.0, SAMPLE_WORDS / total)
    sampled = words.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(1_000_000 * share))
    sample = sorted((r[0] for r in sampled.select("word").limit(2 * SAMPLE_WORDS).collect()), key=len)
    leaf = max(1, int(CELL_WORDS * share))
    return {length: Tree(letter_counts(letters(list(group))), leaf, tight=False)
            for length, group in groupby(sample, len)}


def _place(trees: dict[int, Tree]):
    """Words -> their own cell, and those of the same and the next length that they visit.

    Of two cells that words of one length lie in, only the lower one is visited, so
    each pair is found once.
    """
    everywhere = Tree(np.zeros((0, LETTER_COUNTS), np.int8), 1, tight=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = sorted(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: len(r[0]))
            for length, group in groupby(words, lambda r: len(r[0])):
                group = list(group)
                points = letter_counts(letters([w for w, _ in group]))
                home = np.zeros(len(group), np.int64)
                same, longer = trees.get(length, everywhere), trees.get(length + 1, everywhere)
                placed = [(leaf, who, False) for leaf, who in same.search(points, 0)]
                for leaf, who, _ in placed:
                    home[who] = leaf
                placed += [(leaf, who[home[who] > leaf], True) for leaf, who in same.search(points, 2)]
                for tree_length, found in ((length, placed), (
                        length + 1, [(leaf, who, True) for leaf, who in longer.search(points, 1)])):
                    for leaf, who, visits in found:
                        some = [group[k] for k in who.tolist()]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(some), (tree_length << 32) | leaf)),
                             pa.array([visits] * len(some), pa.bool_()),
                             pa.array([w for w, _ in some], pa.string()), pa.array([n for _, n in some], pa.int64())],
                            names=["cell", "visits", "word", "n"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)`` for each word of ``words(word, n)`` that has others
    one edit away: how many, and the most frequent one (the first in code-point order)."""
    placed = words.mapInArrow(_place(_cells(words)), "cell bigint, visits boolean, word string, n bigint")
    found = (placed.repartition("cell").sortWithinPartitions("cell", "visits")
             .mapInArrow(_search_cells, "word string, n_near bigint, near_n bigint, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def follow_to_roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: the last word on the way from form to form.

    Each turn doubles the steps taken, so the number of turns grows with the logarithm
    of the longest way. Forms must not lead in a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """Words of all texts with the more frequent word that each seems to be a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case,
    that have at least ``least_letters`` letters and occur ``least_count`` times in all.
    Returns ``word``, its ``form`` (the most frequent word one edit away, the first in
    code-point order among equals, if it occurs at least ``least_ratio`` times as often;
    else null), ``root`` (the end of the chain of forms; the word itself without one),
    ``n``, ``n_near`` (words one edit away) and ``form_n``.

    Null and empty texts have no words, and an empty table gives no rows. Each row
    counts, also repeated ones. Columns other than ``text`` are not read.
    """
    if least_ratio < 2:
        raise ValueError("a form has to be more frequent than its variants")
    words = stored(count_words(docs, least_letters, least_count), "words")
    near = words.join(near_words(words), "word", "left")
    known = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                               F.when(F.col("near_n") >= least_ratio * F.col("n"), F.struct("near", "near_n")).alias("form")),
                   "near-words")
    roots = follow_to_roots(known.where("form IS NOT NULL").select("word", F.col("form.near").alias("form")))
    return known.join(roots, "word", "left").select(
        "word", F.col("form.near").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", "n_near", F.col("form.near_n").alias("form_n"))
