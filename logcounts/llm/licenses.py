"""Licence notices in documents, found by the positions of their rarest words.

Document frequencies over the whole table tell which words of each notice are rare.
Where two of a notice's rarest words stand in a document at the distance they have
in the notice, the whole notice is laid over that place and compared word by word.
It counts if most of its weight is there and its mandatory phrase is complete.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcounts.llm import texts

# Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# (label, notice, mandatory phrase in it)
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
     "in compliance with the license"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU",
     "is free software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", "with or without fee"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
]

LOOKUP_WORDS = 4
ENOUGH = 0.75


class Notice(NamedTuple):
    label: str
    keys: np.ndarray
    weights: np.ndarray
    phrase: slice


def _keys(text: str) -> np.ndarray:
    data, offsets = texts.flat(pa.array([text]))
    return texts.hash_words(data, offsets, texts.LETTER_DIGIT_WORDS)[0]


def _place(keys: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Starts of ``phrase`` in ``keys``."""
    last = len(keys) - len(phrase) + 1
    if last <= 0:
        return np.zeros(0, int)
    found = np.ones(last, bool)
    for j, key in enumerate(phrase):
        found &= keys[j:j + last] == key
    return np.flatnonzero(found)


def _documents_with(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, dict[int, int]]:
    """The number of documents, and of those that hold each word of ``vocabulary``."""

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = texts.flat(column)
        counts = np.zeros(len(vocabulary), np.int64)
        for low, high in texts.blocks(offsets):
            keys, _, first = texts.hash_words(data, offsets[low:high + 1], texts.LETTER_DIGIT_WORDS)
            at = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
            hits = np.flatnonzero(vocabulary[at] == keys)
            row = np.searchsorted(first, hits, "right")
            counts += np.bincount(np.unique(row * len(vocabulary) + at[hits]) % len(vocabulary), minlength=len(vocabulary))
        return [pa.array([counts if i == 0 else None for i in range(len(column))], pa.list_(pa.int64()))]

    counted = texts.map_texts(docs, [], "counts array<bigint>", compute)
    totals = counted.select(F.posexplode_outer("counts").alias("word", "n")).groupBy("word").agg(F.sum("n").alias("n"))
    found = {r.word: r.n for r in totals.where("word IS NOT NULL").collect()}  # one row per vocabulary word
    return docs.count(), {int(vocabulary[w]): n for w, n in found.items()}


def weighted_notices(docs: DataFrame, notices: list[tuple[str, str, str]]) -> list[Notice]:
    """The notices with each word weighted by its inverse document frequency in ``docs``."""
    keyed = [(label, _keys(text), _keys(phrase)) for label, text, phrase in notices]
    total, counts = _documents_with(docs, np.unique(np.concatenate([k for _, k, _ in keyed])))
    made = []
    for label, keys, phrase in keyed:
        start = _place(keys, phrase)
        if not len(start):
            raise ValueError(f"the notice of {label} does not hold its mandatory phrase")
        weights = np.array([math.log((total + 1) / (counts.get(int(k), 0) + 0.5)) for k in keys])
        made.append(Notice(label, keys, np.maximum(weights, 0.01), slice(int(start[0]), int(start[0]) + len(phrase))))
    return made


def _matches(keys: np.ndarray, hits: np.ndarray, postings: dict[int, list[tuple[int, int]]],
             notices: list[Notice]) -> dict[str, float]:
    """Labels of the notices that stand in one document, with the weight share found."""
    votes = Counter((notice, int(at) - place) for at in hits for notice, place in postings[int(keys[at])])
    found: dict[str, float] = {}
    for (number, offset), count in votes.items():
        notice = notices[number]
        if count < 2 or offset + notice.phrase.start < 0 or offset + notice.phrase.stop > len(keys):
            continue
        where = offset + np.arange(len(notice.keys))
        inside = (where >= 0) & (where < len(keys))
        same = inside & (keys[np.where(inside, where, 0)] == notice.keys)
        share = float(notice.weights[same].sum() / notice.weights.sum())
        if share >= ENOUGH and same[notice.phrase].all():
            found[notice.label] = max(share, found.get(notice.label, 0.0))
    return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Which licences each document names or quotes.

    Words are runs of letters and digits, A-Z in lower case. Columns: ``doc_id``,
    ``n_words``, ``n_base`` (places of ``phrases``), ``first_word`` and
    ``last_word`` (the first and last such place, null without any),
    ``base_labels`` (from phrases), ``labels`` (also from notices), both sorted and
    comma-joined, and ``score``: 1 with a phrase, else the best notice's share.

    Null and empty texts have no words and no labels. Rows are judged one by one;
    other columns are not read. An empty table gives no rows.
    """
    named = [(_keys(phrase), label) for phrase, label in (phrases or PHRASES).items()]
    weighted = weighted_notices(docs, notices or NOTICES)
    postings: dict[int, list[tuple[int, int]]] = {}
    for number, notice in enumerate(weighted):
        for place in np.argsort(-notice.weights, kind="stable")[:LOOKUP_WORDS].tolist():
            postings.setdefault(int(notice.keys[place]), []).append((number, place))
    lookup = np.array(sorted(postings), np.uint64)

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = texts.flat(column)
        rows = []
        for low, high in texts.blocks(offsets):
            keys, _, first = texts.hash_words(data, offsets[low:high + 1], texts.LETTER_DIGIT_WORDS)
            at = np.minimum(np.searchsorted(lookup, keys), len(lookup) - 1)
            hits = np.flatnonzero(lookup[at] == keys)
            bounds = np.searchsorted(hits, first)
            places = [(_place(keys, phrase), len(phrase), label) for phrase, label in named]
            for i, (start, stop) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                base = [(p, label) for where, size, label in places if len(where)
                        for p in where[np.searchsorted(where, start):np.searchsorted(where, stop - size, "right")].tolist()]
                mine = hits[bounds[i]:bounds[i + 1]] - start
                found = _matches(keys[start:stop], mine, postings, weighted) if len(mine) > 1 else {}
                labels = {label for _, label in base}
                rows.append((stop - start, len(base), min(base)[0] - start if base else None,
                             max(base)[0] - start if base else None, ",".join(sorted(labels)),
                             ",".join(sorted(labels | found.keys())), 1.0 if base else max(found.values(), default=0.0)))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]

    fields = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")
    return texts.map_texts(docs, ["doc_id"], fields, compute)
