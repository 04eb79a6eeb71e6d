"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a data-derived side that is broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is measured to hold at most ``max_rows`` rows.

    Otherwise it is returned unmarked and the join falls back to a shuffled,
    skew-aware join planned by adaptive execution.  The count runs once, at
    plan time, over what is meant to be a small side (threads, games, per-game
    play lists).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
