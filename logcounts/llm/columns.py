"""Column expressions over word arrays, evaluated in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, between: str) -> Column:
    """Non-empty words of a text, separated by the pattern ``between``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def gram_hashes(words: str, size: int, whole_if_shorter: bool = False) -> Column:
    """64-bit hashes of each ``size`` consecutive words of the array column ``words``.

    Fewer words give no hash, or with ``whole_if_shorter`` (and one word at
    least) that of the whole sequence.
    """
    array = F.col(words)
    last = F.size(array) - size
    grams = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                        lambda i: F.xxhash64(*[F.get(array, i + j) for j in range(size)]))
    enough = F.size(array) >= (1 if whole_if_shorter else size)
    return F.when(enough, grams).otherwise(F.array().cast("array<bigint>"))
