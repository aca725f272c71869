"""Joins against small tables, broadcast only under a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that the jobs broadcast on their own.  Above
# it the join is left to the planner (sort-merge, or AQE's run-time switch).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(small: DataFrame, max_rows: int | None) -> DataFrame:
    """Hint a broadcast when ``max_rows`` (a known upper bound) is small enough."""
    if max_rows is not None and max_rows <= BROADCAST_ROW_LIMIT:
        return F.broadcast(small)
    return small


def broadcast_if_small(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Count ``small`` and hint a broadcast only if it has at most ``limit`` rows."""
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small
