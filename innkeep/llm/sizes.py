"""Joins that broadcast a side only after its size was measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes, that is sent to every executor.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(stored: DataFrame, row_bytes: Column,
                       limit: int = BROADCAST_BYTES) -> DataFrame:
    """``stored`` with a broadcast hint if its rows' ``row_bytes`` add up to ``limit`` at most.

    Beyond that it comes back as it is, for a join by shuffle. The table should
    be stored or checkpointed, since measuring it reads it once.
    """
    size = stored.agg(F.sum(row_bytes + 32)).first()[0] or 0
    return F.broadcast(stored) if size <= limit else stored
