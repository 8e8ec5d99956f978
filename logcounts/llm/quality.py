"""Document quality from random-indexing word vectors and a small neural network.

Each word has a fixed sparse random index vector. A word's meaning vector is the sum
of the index vectors of its neighbours over the whole corpus, so words used alike get
like vectors. Words are hashed into a fixed number of rows, which bounds the table. A
document is described by the mean of its words' vectors, how much its words repeat,
how alike neighbours are, and its length. A two-layer network turns that into a
probability, with its temperature fitted on documents that it was not trained on.

Words here are runs of letters (case kept), of digits, or of other characters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcounts.llm import texts
from logcounts.llm.folds import in_fold
from logcounts.llm.work import ship_package

ROWS, SIZE, NONZERO, REACH = 8192, 64, 2, 2
SLICE_ROWS = 512

# The network is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
HIDDEN, EPOCHS, BATCH = 32, 60, 256

_U = np.uint64
_WORDS = texts.word_table(bytes(b for b in range(128) if b not in texts.ASCII_SPACE), fold_case=False)
_KINDS = np.full(256, 3, np.uint8)
_KINDS[48:58] = 2
_KINDS[65:91] = _KINDS[97:123] = _KINDS[128:] = 1


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, _, first = texts.hash_words(data, offsets, _WORDS, _KINDS)
    return keys, first


def _row(keys: np.ndarray) -> np.ndarray:
    return (keys >> _U(51)).astype(np.int64)


def _index_vectors(keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The non-zero places of each word's index vector and their signs."""
    found = []
    for j in range(NONZERO):
        bits = keys >> _U(8 * j)
        found.append(((bits & _U(SIZE - 1)).astype(np.int64), ((bits >> _U(6)) & _U(1)).astype(np.float32) * 2 - 1))
    return found


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word rows, from neighbours in every text of ``docs``.

    Each task adds up its own table, which is then summed in slices, so the
    driver gets ``ROWS * SIZE`` numbers whatever the size of ``docs``.
    """
    ship_package(docs.sparkSession)

    def gather(batches):
        table = np.zeros(ROWS * SIZE)
        for batch in batches:
            data, offsets = texts.flat(batch.column(0))
            for low, high in texts.blocks(offsets):
                keys, first = _words(data, offsets[low:high + 1])
                row, text = _row(keys) * SIZE, np.repeat(np.arange(high - low), np.diff(first))
                index = _index_vectors(keys)
                for reach in range(1, REACH + 1):
                    same = text[reach:] == text[:-reach]
                    for place, sign in index:
                        table += np.bincount(row[:-reach] + place[reach:], sign[reach:] * same, len(table))
                        table += np.bincount(row[reach:] + place[:-reach], sign[:-reach] * same, len(table))
        slices = table.astype(np.float32).reshape(-1, SLICE_ROWS * SIZE)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()),
                                          pa.array([s.tobytes() for s in slices], pa.binary())], names=["slice", "sums"])

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[number] = totals.get(number, 0) + np.frombuffer(sums, np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         names=["slice", "sums"])

    parts = docs.select("text").mapInArrow(gather, "slice int, sums binary").repartition("slice")
    vectors = np.zeros((ROWS, SIZE), np.float32)
    for r in parts.mapInArrow(add, "slice int, sums binary").collect():
        vectors[r.slice * SLICE_ROWS:(r.slice + 1) * SLICE_ROWS] = np.frombuffer(r.sums).reshape(-1, SIZE)
    vectors -= vectors.mean(axis=0) * (np.abs(vectors).sum(axis=1) > 0)[:, None]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]


def describe(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One row of ``SIZE + 4`` features per text; a text without words has zeros."""
    keys, first = _words(data, offsets)
    counts = np.diff(first)
    found = np.zeros((len(counts), SIZE + 4), np.float32)
    used = np.flatnonzero(counts)
    if not len(used):
        return found
    starts, n = first[used], counts[used]
    row = _row(keys)
    words = vectors[row]
    found[used, :SIZE] = np.add.reduceat(words, starts, axis=0) / n[:, None]
    next_to = np.zeros(len(keys), np.float32)
    next_to[:-1] = np.einsum("ij,ij->i", words[:-1], words[1:])
    again = np.zeros(len(keys), np.float32)
    again[:-1] = keys[1:] == keys[:-1]
    ends = first[1:][counts > 0] - 1
    next_to[ends] = again[ends] = 0
    text = np.repeat(np.arange(len(used)), n)
    sums = sum(np.bincount(text * SIZE + place, sign, len(used) * SIZE) for place, sign in _index_vectors(keys))
    found[used, SIZE] = np.add.reduceat(next_to, starts) / n
    found[used, SIZE + 1] = np.add.reduceat(again, starts) / n
    found[used, SIZE + 2] = np.linalg.norm(sums.reshape(-1, SIZE), axis=1) / n
    found[used, SIZE + 3] = np.log1p(n)
    return found


class Network(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.mean) / self.scale
        return np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit by Adam on four fifths of the rows and choose the temperature on the rest.

    With fewer than ten rows, or one label only, the result is the smoothed share of ones.
    """
    width = features.shape[1]
    if len(labels) < 10 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1),
                       float(np.log(share / (1 - share))), 1.0)
    random = np.random.default_rng(0)
    order = random.permutation(len(labels))
    check, learn = order[:len(order) // 5], order[len(order) // 5:]
    mean, scale = features[learn].mean(axis=0), features[learn].std(axis=0) + 1e-3
    x, y = (features[learn] - mean) / scale, labels[learn].astype(float)
    weights = [random.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        turn = random.permutation(len(y))
        for at in range(0, len(y), BATCH):
            part = turn[at:at + BATCH]
            step += 1
            hidden = np.maximum(x[part] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[part]) / len(part)
            back = np.outer(error, weights[2]) * (hidden > 0)
            slopes = [x[part].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2],
                      error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] = weights[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    found = Network(mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    logits, truth = found.logits(features[check]), labels[check]
    choices = np.geomspace(0.25, 8, 41)
    losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in choices]
    return found._replace(temperature=float(choices[int(np.argmin(losses))]))


def _features(docs: DataFrame, vectors: np.ndarray, keep: list[str], finish, fields: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(vectors)

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = texts.flat(column)
        return finish(np.concatenate([describe(data, offsets[a:b + 1], sent.value)
                                      for a, b in texts.blocks(offsets, texts.BLOCK // 4)]))

    return texts.map_texts(docs, keep, fields, compute)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] = (0, 5),
                  threshold: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: how likely each text is of good quality.

    ``labels`` holds ``doc_id`` and ``quality`` (1 or 0). Word vectors come from all
    texts. The network learns from labelled documents outside the fold ``held_out``,
    at most ``TRAINING_DOCUMENTS``. ``predicted`` is 1 from ``threshold`` on.

    Null and empty texts have no words and get the network's score for that.
    Without usable labels every score is 0.5. Documents with several labels count
    once per label. Repeated rows get equal results; other columns are not read.
    """
    vectors = learn_word_vectors(docs)
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
              .where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold(*held_out))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_DOCUMENTS))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = _features(labelled, vectors, ["quality"], lambda found: [pa.array(list(found), pa.list_(pa.float32()))],
                     "features array<float>").toArrow()
    features = np.array(rows["features"].to_pylist(), float).reshape(rows.num_rows, SIZE + 4)
    network = fit_network(features, rows["quality"].to_numpy())

    scored = _features(docs, vectors, ["doc_id"], lambda found: [pa.array(network.probability(found), pa.float64())],
                       "score double")
    return scored.select("doc_id", in_fold(*held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
