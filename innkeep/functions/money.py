"""Exact decimal money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def channel_fee(gross: Column | str, rate: Column | str) -> Column:
    """gross x rate, rounded to cents with halves away from zero."""
    return F.round(_c(gross) * _c(rate), 2).cast(MONEY)


def net_of_fee(gross: Column | str, rate: Column | str) -> Column:
    """gross x (1 - rate), rounded on its own, so fee + net may be off by a cent."""
    return F.round(_c(gross) * (F.lit(1) - _c(rate)), 2).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of a money column rounded to cents, as ``decimal(22,2)``; NULLs skipped."""
    return F.round(F.sum(_c(c)), 2).cast("decimal(22,2)")
