"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every task as a broadcast.
# Beyond it the join falls back to a shuffle join that adaptive execution
# may still turn into a broadcast once it has measured the real size.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_rows(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` when it has at most ``limit`` rows, else None.

    Counts at most ``limit + 1`` rows, so a huge table is never fully scanned
    just to find out that it is huge.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small."""
    return F.broadcast(df) if bounded_rows(df, max_rows) is not None else df
