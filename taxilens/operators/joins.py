"""Joins of large trip tables with small computed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.session import checkpointed

# Largest computed table, in rows, that is broadcast to every task.
SMALL_SIDE_ROW_LIMIT = 1_000_000


def small_side(df: DataFrame, row_limit: int = SMALL_SIDE_ROW_LIMIT) -> DataFrame:
    """Materialise a computed table once and hint it for broadcast when its size is proven small.

    The table is written with a reliable ``checkpoint()`` (so it is computed once and survives the
    loss of an executor), then counted up to ``row_limit + 1`` rows. Within the bound it is
    broadcast, so the large side of the join is never shuffled, however skewed its keys; beyond
    it the join shuffles both sides and adaptive execution splits skewed keys.
    """
    stored = checkpointed(df)
    fits = stored.limit(row_limit + 1).count() <= row_limit
    return F.broadcast(stored) if fits else stored
