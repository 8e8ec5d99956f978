"""Language-model scores from a probabilistic suffix tree over bytes.

A text is read as its words in ASCII lower case with one space between them and an
end symbol. The tree keeps a context of up to four bytes if it was seen more than once
and the symbols after it differ enough from those after the next shorter context. Each
state's distribution is smoothed towards that of its longest kept suffix, and a
symbol is scored by the longest kept suffix of what precedes it.

Next to it stands a plain word model. The contexts and the words stay distributed
tables: the most frequent of each are looked up where the text is read, all others by
a join.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcounts.llm import texts
from logcounts.llm.folds import in_fold
from logcounts.llm.work import ship_package, stored
from logcounts.operators.joins import broadcast_if_small

DEPTH = 4

# What follows a context seen once tells nothing about its distribution.
LEAST_COUNT = 2
LEAST_DIVERGENCE = 0.01
SMOOTHING = 5.0

# Words and contexts that are sent to all tasks; the others are joined.
FREQUENT_WORDS = 65_536
FREQUENT_CONTEXTS = 65_536

# Values a task counts before it hands them on.
PENDING = 1_000_000

# No byte of UTF-8; stands before, between and after texts.
EDGE = 0xFF

_SPACE = np.zeros(256, bool)
_SPACE[list(texts.ASCII_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[_SPACE] = 32


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one stream, each after ``DEPTH`` edges and followed by one.

    Returns the stream and where each text's first symbol and its end symbol are.
    """
    base = offsets[0]
    piece = _LOWER[data[base:offsets[-1]]]
    bounds = offsets - base
    blank = piece == 32
    keep = ~blank
    keep[:-1] |= blank[:-1] & ~blank[1:]  # the last blank of each gap
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(piece))]
    keep[inner - 1] &= ~blank[inner - 1]  # but none at the end of a text
    at = np.flatnonzero(keep)
    first = np.searchsorted(at, bounds)
    start = first[:-1][np.diff(first) > 0]
    leading = start[blank[at[start]]]  # nor at its start
    if len(leading):
        at = np.delete(at, leading)
        first = np.searchsorted(at, bounds)
    lengths = np.diff(first)
    begins = np.arange(len(lengths)) * (DEPTH + 1) + first[:-1] + DEPTH
    stream = np.full(len(at) + len(lengths) * (DEPTH + 1), EDGE, np.uint8)
    stream[np.arange(len(at)) + np.repeat(begins - first[:-1], lengths)] = piece[at]
    return stream, begins, begins + lengths


def _scored_places(length: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the symbols that a model predicts: all but the edges before a text."""
    change = np.zeros(length + 1, np.int8)
    change[begins] += 1
    change[ends + 1] -= 1
    return np.cumsum(change[:-1], dtype=np.int8).astype(bool)


def _count(docs: DataFrame) -> DataFrame:
    """``(kind, value, n)``: words (0) and sequences of ``DEPTH + 1`` symbols (1) of all texts."""
    ship_package(docs.sparkSession)

    def run(batches):
        tallies = texts.Tally(), texts.Tally()

        def flush(least: int):
            for kind, tally in enumerate(tallies):
                if tally.held > least:
                    value, n = tally.take()
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(value), kind, np.int32)), pa.array(value),
                                                      pa.array(n)], names=["kind", "value", "n"])

        for batch in batches:
            data, offsets = texts.flat(batch.column(0))
            for low, high in texts.blocks(offsets):
                tallies[0].add(texts.hash_words(data, offsets[low:high + 1], texts.SPACED_WORDS)[0])
                stream, begins, ends = symbols(data, offsets[low:high + 1])
                places = _scored_places(len(stream), begins, ends)
                tallies[1].add(texts.pack_bytes(stream, DEPTH + 1)[places[DEPTH:]])
                yield from flush(PENDING)
        yield from flush(0)

    counted = docs.select("text").mapInArrow(run, "kind int, value bigint, n bigint")
    return counted.groupBy("kind", "value").agg(F.sum("n").alias("n"))


class SuffixTree(NamedTuple):
    children: np.ndarray  # (inner nodes + 1, 256): the node one byte further back; the last node is nowhere
    state: np.ndarray  # each node's longest kept suffix; nodes of the full depth come after nowhere
    log10: np.ndarray  # (states, 256): log10 probability of the next symbol

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each symbol from ``DEPTH`` on, given those before it,
        and how many of these the tree knows as a context."""
        nowhere = len(self.children) - 1
        children = self.children.reshape(-1)
        node = best = np.zeros(len(stream) - DEPTH, np.int32)
        depth = np.zeros(len(node), np.int8)
        for back in range(1, DEPTH + 1):
            node = children[node * 256 + stream[DEPTH - back:len(stream) - back]]
            found = node != nowhere
            best = np.where(found, node, best)
            depth += found
        return self.log10.reshape(-1)[self.state[best] * 256 + stream[DEPTH:]], depth

    def score(self, stream: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol from ``DEPTH`` on, given those before it."""
        return self.find(stream)[0]


def _least_level(counts: DataFrame, level: Column, most: int) -> int:
    """The lowest level from which on ``counts`` has at most ``most`` rows."""
    taken, least = 0, 1 << 30
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # at most 252 rows
        taken += row["count"]
        if taken > most:
            break
        least = row.level
    return least


def _split() -> list[Column]:
    """The last ``depth`` bytes before the symbol that ends ``value``, and the symbol."""
    mask = F.expr("shiftleft(1L, 8 * depth) - 1")
    return [F.shiftright("value", 8).bitwiseAND(mask).alias("context"), F.col("value").bitwiseAND(255).alias("symbol")]


def learn_contexts(sequences: DataFrame, frequent: int = FREQUENT_CONTEXTS) -> tuple[DataFrame, DataFrame]:
    """The contexts in ``(value, n)``, counts of sequences of ``DEPTH + 1`` symbols.

    Returns ``(depth, context, total, kept, sent)`` and, for the kept ones,
    ``(depth, context, symbol, n, total, sent)``. At most about ``frequent`` are marked
    ``sent``: the most frequent, so that all suffixes of one are among them.
    """
    depth = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth")
    after = (sequences.select("value", "n", depth).select("depth", *_split(), "n")
             .groupBy("depth", "context", "symbol").agg(F.sum("n").alias("n")))
    after = stored(after, "contexts")
    sizes = after.groupBy("depth", "context").agg(F.sum("n").alias("total"))
    common = stored(sizes.where((F.col("depth") == 0) | (F.col("total") >= LEAST_COUNT)), "common-contexts")
    known = after.join(common, ["depth", "context"]).withColumn("share", F.col("n") / F.col("total"))
    shorter = known.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("parent"), "symbol",
                           F.col("share").alias("expected"))
    # A suffix of a context is seen at least as often, so every parent is there.
    parent = F.col("context").bitwiseAND(F.expr("shiftleft(1L, 8 * (depth - 1)) - 1"))
    kept = (known.where("depth > 0").withColumn("parent", parent).join(shorter, ["depth", "parent", "symbol"])
            .groupBy("depth", "context").agg(F.sum(F.col("share") * F.log(F.col("share") / F.col("expected"))).alias("gain"))
            .where(F.col("gain") >= LEAST_DIVERGENCE).select("depth", "context", F.lit(True).alias("diverges")))
    level = F.floor(4 * F.log2("total")).cast("int")
    sent = (F.col("depth") == 0) | (level >= _least_level(common, level, frequent))
    contexts = stored(common.join(kept, ["depth", "context"], "left").select(
        "depth", "context", "total", ((F.col("depth") == 0) | F.col("diverges").isNotNull()).alias("kept"),
        sent.alias("sent")), "judged-contexts")
    return contexts, after.join(contexts.where("kept").drop("kept"), ["depth", "context"])


def build_tree(contexts: DataFrame, counts: DataFrame) -> SuffixTree:
    """The tree of the contexts marked ``sent``; see :func:`learn_contexts`.

    No contexts give a uniform model.
    """
    nodes = contexts.where("sent").select("depth", "context", "kept").toArrow().to_pandas().sort_values(["depth", "context"])
    rows = counts.where("sent").select("depth", "context", "symbol", "n").toArrow().to_pandas()
    inner = max(int((nodes.depth < DEPTH).sum()), 1)
    children = np.full((inner + 1, 256), inner, np.int32)
    state = np.zeros(max(inner, len(nodes)) + 1, np.int32)
    chance = np.full((max(int(nodes.kept.sum()), 1), 256), 1 / 256, np.float32)
    shorter, shorter_node, node, states = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    for depth in range(DEPTH + 1):
        level, seen = nodes[nodes.depth == depth], rows[rows.depth == depth]
        context, kept = level.context.to_numpy(), level.kept.to_numpy(bool)
        if not len(context):
            break
        node += depth == DEPTH  # steps over nowhere
        here = np.arange(node, node + len(context))
        if depth:
            parent = shorter_node[np.searchsorted(shorter, context & ((1 << 8 * (depth - 1)) - 1))]
            children[parent, context >> 8 * (depth - 1)] = here
            state[here] = state[parent]
        n = np.zeros((int(kept.sum()), 256), np.float32)
        n[np.searchsorted(context[kept], seen.context.to_numpy()), seen.symbol.to_numpy()] = seen.n.to_numpy()
        smooth = n + np.float32(SMOOTHING) * chance[state[here[kept]]]
        chance[states:states + len(n)] = smooth / smooth.sum(axis=1, keepdims=True, dtype=np.float64)
        state[here[kept]] = np.arange(states, states + len(n))
        shorter, shorter_node, node, states = context, here, node + len(context), states + len(n)
    return SuffixTree(children, state, np.log10(chance))


def learn_suffix_tree(sequences: DataFrame, frequent: int = FREQUENT_CONTEXTS) -> SuffixTree:
    """The tree of the ``frequent`` contexts in ``(value, n)``, counts of sequences of ``DEPTH + 1`` symbols."""
    return build_tree(*learn_contexts(sequences, frequent))


def _changes(values: DataFrame, counts: DataFrame, sent: Broadcast) -> DataFrame:
    """``(value, change)``: what contexts outside the tree add to the log10 probability
    of the last symbol of each distinct sequence ``value``."""

    def run(batches):
        for batch in batches:
            value = batch.column(0).to_numpy()
            if len(value):
                stream = value.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 7 - DEPTH:].reshape(-1)
                score, depth = (found[::DEPTH + 1] for found in SuffixTree(*sent.value[0]).find(stream))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score.astype(float)), pa.array(depth.astype(np.int32))],
                                                 names=["value", "known", "reached"])

    rare = counts.where("NOT sent")
    found = (values.mapInArrow(run, "value bigint, known double, reached int").where(F.col("reached") < DEPTH)
             .select("value", "known", F.explode(F.sequence(F.col("reached") + 1, F.lit(DEPTH))).alias("depth"))
             .select("value", "known", "depth", *_split())
             .join(rare.select("depth", "context", "total").distinct(), ["depth", "context"])
             .join(rare.select("depth", "context", "symbol", "n"), ["depth", "context", "symbol"], "left")
             .groupBy("value", "known").agg(F.sort_array(F.collect_list(F.struct(
                 "depth", F.coalesce("n", F.lit(0)).alias("n"), "total"))).alias("steps")))
    chance = F.aggregate("steps", F.pow(F.lit(10.0), F.col("known")),
                         lambda p, step: (step["n"] + SMOOTHING * p) / (step["total"] + SMOOTHING))
    return found.select("value", (F.log10(chance) - F.col("known")).alias("change"))


def _frequent(words: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The words beyond the ``FREQUENT_WORDS`` most frequent, and those words' keys and counts."""
    level = F.floor(4 * F.log2("n")).cast("int")
    least = _least_level(words, level, FREQUENT_WORDS)
    top = words.where(level >= least).toArrow()
    keys, n = top["value"].to_numpy().astype(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    return words.where(level < least), keys[order], n[order]


def score_documents(docs: DataFrame, held_out: tuple[int, int] = (1, 5),
                    frequent_contexts: int = FREQUENT_CONTEXTS) -> DataFrame:
    """Score each document with models of the documents outside the fold ``held_out``.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words between ASCII white space,
    A-Z in lower case, and one end), ``n_known`` (tokens that training documents
    have), ``train_tokens``, ``base_score`` (log10 probability of the tokens from
    their smoothed counts) and ``score`` (that of the whole text from the suffix tree).

    Null and empty texts hold just the end. Repeated rows are separate rows with
    equal results. Without training documents all tokens are unknown and symbols
    equally likely. ``frequent_contexts`` are looked up where a text is read, which
    changes the time it takes but no result. Other columns are not read.
    """
    train = docs.where(~in_fold(*held_out)).select("text")
    counted = stored(_count(train), "token-counts")
    words = counted.where("kind = 0").select("value", "n")
    contexts, context_counts = learn_contexts(counted.where("kind = 1").select("value", "n"), frequent_contexts)
    tree = build_tree(contexts, context_counts)
    more_contexts = not contexts.where("kept AND NOT sent").isEmpty()
    rare, frequent, frequent_n = _frequent(words)
    ends = train.count()
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    weight = math.log10(total + 0.5 * (distinct + 1))
    sent = docs.sparkSession.sparkContext.broadcast((tuple(tree), frequent, np.log10(frequent_n + 0.5)))

    def compute(column: pa.Array) -> list[pa.Array]:
        model, known, logs = SuffixTree(*sent.value[0]), sent.value[1], sent.value[2]
        data, offsets = texts.flat(column)
        made: list[list] = [[] for _ in range(6)]
        for low, high in texts.blocks(offsets):
            keys, _, first = texts.hash_words(data, offsets[low:high + 1], texts.SPACED_WORDS)
            at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
            hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            sums = np.concatenate([[0], np.cumsum(np.where(hit, logs[at] if len(known) else 0.0, 0.0))])
            hits = np.concatenate([[0], np.cumsum(hit)])
            other = keys[~hit].astype(np.int64)
            bounds = first - hits[first]
            stream, begins, ends_at = symbols(data, offsets[low:high + 1])
            logp = np.zeros(len(stream))
            logp[DEPTH:], depth = model.find(stream)
            places = _scored_places(len(stream), begins, ends_at)
            logp[~places] = 0
            unsettled = np.flatnonzero(places[DEPTH:] & (depth < DEPTH)) if more_contexts else np.zeros(0, np.int64)
            sequences = texts.pack_bytes(stream, DEPTH + 1)[unsettled].astype(np.int64)
            cuts = np.searchsorted(unsettled + DEPTH, [*begins, len(stream)])
            made[0] += np.diff(first).tolist()
            made[1] += np.diff(hits[first]).tolist()
            made[2] += np.diff(sums[first]).tolist()
            made[3] += np.add.reduceat(logp, begins).tolist()
            made[4] += [other[a:b] for a, b in zip(bounds, bounds[1:])]
            made[5] += [sequences[a:b] for a, b in zip(cuts, cuts[1:])]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return [pa.array(m, k) for m, k in zip(made, kinds)]

    source = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    read = stored(texts.map_texts(source, ["row", "doc_id"], "words bigint, hits bigint, logs double, score double, "
                                  "rare array<bigint>, unsettled array<bigint>", compute), "read-documents")
    looked_up = (read.select("row", F.explode("rare").alias("value")).join(rare, "value")
                 .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 0.5)).alias("more")))
    found = F.coalesce("found", F.lit(0))
    unknown = F.col("words") - F.col("hits") - found
    base = (F.col("logs") + F.coalesce("more", F.lit(0.0)) + unknown * math.log10(0.5) + math.log10(ends + 0.5)
            - (F.col("words") + 1) * weight)
    scored = read.drop("rare", "unsettled")
    if more_contexts:
        unsettled = read.select("row", F.explode("unsettled").alias("value"))
        changes = stored(_changes(unsettled.select("value").distinct(), context_counts, sent), "context-changes")
        changed = unsettled.join(broadcast_if_small(changes), "value").groupBy("row").agg(F.sum("change").alias("change"))
        scored = (scored.join(changed, "row", "left")
                  .withColumn("score", F.col("score") + F.coalesce("change", F.lit(0.0))).drop("change"))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", in_fold(*held_out).alias("held_out"), (F.col("words") + 1).alias("n_tokens"),
        (F.col("hits") + found + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score")
