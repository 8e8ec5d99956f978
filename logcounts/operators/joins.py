"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast after a count. Index tables joined
# with it here have a handful of narrow columns, so this stays well under the
# usual broadcast memory budget.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs now, as a separate job over ``df``'s (usually tiny,
    pre-aggregated) plan. Larger inputs are returned unmarked and the join falls
    back to a shuffle join, where adaptive execution splits skewed keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
