"""Joins against the small code tables (genders, transaction types, campaigns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code tables above this many rows are joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unmarked, so the planner falls back to a shuffle join instead of shipping
    an unbounded table to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
