"""Epoch-aligned time buckets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the Unix epoch, that
    holds ``ts``. Exact integer arithmetic on microseconds."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def floor_seconds(micros) -> Column:
    """Whole seconds of a signed microsecond count, rounded down."""
    exact = _col(micros).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)
    return F.floor(exact).cast("bigint")


def micros_between(later, earlier) -> Column:
    """Signed microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
