"""Join helpers that broadcast only sides with a checked row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are broadcast; above it the planner
# picks a shuffle join (and adaptive execution may still convert it).
MAX_BROADCAST_ROWS = 2_000_000


def within_rows(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Meant for stored dimension tables, whose count comes from file footers.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if its row count is within ``max_rows``."""
    return F.broadcast(df) if within_rows(df, max_rows) else df
