"""Language identification with one Bloom filter that answers for all languages.

The filter is bit-sliced: each slot holds one bit per language, and the bits that
all slots of an n-gram have in common are the languages that contain it. A text's
n-grams are counted per language, the counts are corrected for the filter's false
positives, and the language with the highest share wins.

An n-gram is five bytes of the lower-case text, with everything that is no letter
as one kind of gap. It belongs to a language if its share there is at least a
tenth of its largest share in any language, so stray foreign lines don't count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcounts.llm import texts
from logcounts.llm.folds import in_fold
from logcounts.llm.work import ship_package, stored

GRAM_BYTES = 5
PROBES = 2
LEAST_SHARE = 0.1

# The filter has eight slots for each n-gram or more, so about one unknown n-gram in 20 at
# most seems known. If there are more n-grams than this, the most frequent ones are kept.
SLOTS_PER_GRAM = 8
MOST_GRAMS = 500_000

# Pairs of (language, n-gram) that a task adds up before it hands them on.
PENDING = 1_000_000

_U = np.uint64
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _places(packed: np.ndarray, slots: int) -> list[np.ndarray]:
    """The slots of each n-gram in a filter of ``slots``, a power of two."""
    shift = _U(65 - slots.bit_length())
    return [(texts.mix(packed + _U(p)) >> shift).astype(np.int64) for p in range(PROBES)]


def grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte but the last few, packed into an integer."""
    return texts.pack_bytes(_LETTERS[data], GRAM_BYTES)


def _lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes, each text between gaps so that word ends are seen."""
    column = pc.utf8_lower(pc.fill_null(column, ""))
    return texts.flat(pc.binary_join_element_wise("  ", column, "  ", ""))


def count_grams(docs: DataFrame, label: str) -> DataFrame:
    """``(label, gram, n)`` over all texts whose ``label`` is not null."""
    rows = docs.where(F.col(label).isNotNull()).select(F.col(label).cast("string").alias("label"), "text")
    ship_package(docs.sparkSession)

    def run(batches):
        tallies: dict[str, texts.Tally] = {}

        def flush():
            for name, tally in tallies.items():
                gram, n = tally.take()
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                                                 names=["label", "gram", "n"])

        for batch in (part for whole in batches for part in texts.slices(whole)):
            labels = batch.column(0)
            for name in pc.unique(labels).to_pylist():
                tally = tallies.setdefault(name, texts.Tally())
                data, offsets = _lowered(batch.column(1).filter(pc.equal(labels, name)))
                for low, high in texts.blocks(offsets):
                    found = grams(data[offsets[low]:offsets[high]])
                    tally.add(found[found != 0])
            if sum(tally.held for tally in tallies.values()) > PENDING:
                yield from flush()
        yield from flush()

    counted = rows.mapInArrow(run, "label string, gram bigint, n bigint")
    return counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))


class LanguageFilter(NamedTuple):
    languages: list[str]
    slots: np.ndarray  # (words of 63 languages, slots)
    false_positives: np.ndarray  # chance of each language that an unknown n-gram seems to belong

    def languages_with(self, packed: np.ndarray) -> list[np.ndarray]:
        """For each n-gram the bits of the languages that contain it."""
        places = _places(packed, self.slots.shape[1])
        masks = []
        for word in self.slots:
            mask = word[places[0]]
            for place in places[1:]:
                mask &= word[place]
            masks.append(mask)
        return masks


def learn_languages(docs: DataFrame, label: str = "lang") -> LanguageFilter:
    """A filter of the n-grams of each value of ``label``, counted over all of ``docs``.

    The number of slots follows from that of the n-grams, of which the ``MOST_GRAMS`` most
    frequent ones are kept at most; the filled slots are all that reaches the driver.
    """
    counted = stored(count_grams(docs, label), "language-grams")
    totals = {r.label: r.n for r in counted.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    words = max(1, -(-len(languages) // 63))
    slots = np.zeros((words, 1), _U)
    if languages:
        index = docs.sparkSession.createDataFrame(
            [(name, float(totals[name]), i // 63, 1 << (i % 63)) for i, name in enumerate(languages)],
            "label string, total double, word int, bit bigint")
        shares = counted.join(F.broadcast(index), "label").withColumn("share", F.col("n") / F.col("total"))
        best = stored(shares.groupBy("gram").agg(F.max("share").alias("best"),
                                                 F.collect_list(F.struct("share", "word", "bit")).alias("found")), "best-grams")
        known = best.count()
        if known > MOST_GRAMS:
            least = best.agg(F.percentile_approx("best", 1 - MOST_GRAMS / known, 100_000)).first()[0]
            best = best.where(F.col("best") > least)
        size = 1 << (SLOTS_PER_GRAM * min(known, MOST_GRAMS)).bit_length()
        slots = np.zeros((words, size), _U)
        kept = (best.select("gram", "best", F.explode("found").alias("f")).where(F.col("f.share") >= LEAST_SHARE * F.col("best"))
                .groupBy("gram", "f.word").agg(F.bit_or("f.bit").alias("mask")))

        def place(batches):
            for batch in batches:
                gram = batch.column(0).to_numpy().astype(_U)
                for slot in _places(gram, size):
                    yield pa.RecordBatch.from_arrays([pa.array(slot), batch.column(1), batch.column(2)],
                                                     names=["slot", "word", "mask"])

        filled = (kept.mapInArrow(place, "slot bigint, word int, mask bigint")
                  .groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toArrow())
        slots[filled["word"].to_numpy(), filled["slot"].to_numpy()] = filled["mask"].to_numpy().astype(_U)
    filled_share = [float(((slots[i // 63] >> _U(i % 63)) & _U(1)).mean()) for i in range(len(languages))]
    return LanguageFilter(languages, slots, np.array(filled_share) ** PROBES)


def predict_language(docs: DataFrame, model: LanguageFilter, keep: list[str] | None = None,
                     names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Columns ``keep`` (default ``doc_id``), the language of each ``text`` and a score.

    The score is the share of the text's n-grams that the language contains, 0 to 1,
    after correction for false positives. Texts that are null or without a letter
    get ``und`` and 0, and so does every text if no language was learned. Ties go to
    the first language by name. Repeated rows get equal results.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def compute(column: pa.Array) -> list[pa.Array]:
        filter_ = LanguageFilter(*sent.value)
        data, offsets = _lowered(column)
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        shares = np.zeros((len(column), len(filter_.languages)))
        for low, high in texts.blocks(offsets):
            start = offsets[low]
            packed = grams(data[start:offsets[high]])
            at = np.flatnonzero(packed)
            bounds = np.searchsorted(at, offsets[low:high + 1] - start)
            rows = np.flatnonzero(np.diff(bounds))
            counts = np.diff(bounds)[rows]
            if not len(rows):
                continue
            masks = filter_.languages_with(packed[at])
            for i, chance in enumerate(filter_.false_positives):
                bits = ((masks[i // 63] >> _U(i % 63)) & _U(1)).astype(np.uint8)
                share = np.add.reduceat(bits, bounds[rows], dtype=np.int64) / counts
                shares[low + rows, i] = (share - chance) / max(1 - chance, 1e-9)
        best = shares.argmax(axis=1) if shares.shape[1] else np.zeros(len(column), int)
        known = lettered & bool(shares.shape[1])
        names = [filter_.languages[b] if k else "und" for b, k in zip(best, known)]
        score = [min(max(float(shares[i, b]), 0.0), 1.0) if k else 0.0 for i, (b, k) in enumerate(zip(best, known))]
        return [pa.array(names, pa.string()), pa.array(score, pa.float64())]

    return texts.map_texts(docs, ["doc_id"] if keep is None else keep,
                           f"`{names[0]}` string, `{names[1]}` double", compute)


def identify_languages(docs: DataFrame, held_out: tuple[int, int] = (1, 3)) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``: learn from the labelled documents outside
    the fold ``held_out`` and predict all; see :func:`predict_language`."""
    model = learn_languages(docs.where(~in_fold(*held_out)).select("lang", "text"))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_fold(*held_out).alias("held_out"), "lang_pred", "score")


def predict_by_others(docs: DataFrame, keep: list[str], names: tuple[str, str], label: str = "lang") -> DataFrame | None:
    """:func:`predict_language` with a filter that has not learned from the document itself.

    Documents are parted in two by a hash of their text, so that copies stay together,
    and each part is judged by what the other one teaches. If one part has no labelled
    text, all are judged by one filter; without any label there is no result.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(2))
    models = [learn_languages(docs.where(part != p).select(label, "text"), label) for p in (0, 1)]
    if all(m.languages for m in models):
        found = [predict_language(docs.where(part == p), model, keep, names) for p, model in enumerate(models)]
        return found[0].union(found[1])
    model = learn_languages(docs.select(label, "text"), label)
    return predict_language(docs, model, keep, names) if model.languages else None
