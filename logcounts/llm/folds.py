"""Splits of documents by id, for learning on one part and checking on another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(fold: int, folds: int) -> Column:
    """Whether the CRC-32 of ``doc_id`` as text leaves ``fold`` when divided by ``folds``.

    Rows without an id are in no fold.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
