"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows shipped to every executor; larger sides take a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, n_rows: int | None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the side is known to hold at most ``limit`` rows."""
    if n_rows is not None and n_rows <= limit:
        return F.broadcast(df)
    return df
