"""Incremental loads: high-water marks, lookback slices, merge and delete+insert by key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import ntz

DEFAULT_LOOKBACK = dt.timedelta(days=3)


def high_water_mark(target: DataFrame, column: str = "updated_at") -> dt.datetime | None:
    """The newest ``column`` value of the target (one scalar to the driver)."""
    return target.agg(F.max(column)).collect()[0][0]


def lookback_cutoff(hwm: dt.datetime | None,
                    lookback: dt.timedelta = DEFAULT_LOOKBACK) -> dt.datetime | None:
    """Rows updated at or after this time are re-pulled; ``None`` means load everything."""
    return None if hwm is None else hwm - lookback


def changed_since(source: DataFrame, cutoff: dt.datetime | None,
                  column: str = "updated_at") -> DataFrame:
    """Source rows with ``column >= cutoff`` (all rows when ``cutoff`` is ``None``).

    The cutoff is a literal, so the filter reaches the Parquet scan and skips
    row groups that hold only older rows.
    """
    if cutoff is None:
        return source
    return source.filter(F.col(column) >= ntz(cutoff))


def _require_key(delta: DataFrame, key: str) -> DataFrame:
    bad = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"NULL {key} in the delta")))
    return delta.filter(F.coalesce(bad.cast("boolean"), F.lit(True)))


def one_row_per_key(delta: DataFrame, key: str) -> DataFrame:
    """The rows of ``delta``; the job fails on a NULL ``key`` or on two rows that share one."""
    counted = _require_key(delta, key).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    dup = F.when(F.col("_n") > 1, F.raise_error(F.lit(f"two delta rows share one {key}")))
    return counted.filter(F.coalesce(dup.cast("boolean"), F.lit(True))).drop("_n")


def merge_by_key(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """MERGE: delta rows update matching target rows or are inserted; nothing is deleted.

    The delta must hold one row per key (and no NULL key); otherwise the job
    fails, as a MERGE does when two source rows match one target row. The
    target's columns and their order are kept. Only the delta's keys are joined
    with the target, so Spark can broadcast a small delta and leave the target
    where it is. A delta that is expensive to compute should be stored first.
    """
    cols = target.columns
    delta = one_row_per_key(delta.select(*cols), key)
    return target.join(delta.select(key), key, "left_anti").select(*cols).unionByName(delta)


def delete_insert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Delete the target rows whose key arrives, then insert every delta row."""
    delta = _require_key(delta.select(*target.columns), key)
    arriving = delta.select(key).distinct()
    return target.join(arriving, key, "left_anti").unionByName(delta)


def latest_delivery(delta: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: greatest by ``order`` with NULLs lowest; ``order`` must end unique."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return delta.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")
