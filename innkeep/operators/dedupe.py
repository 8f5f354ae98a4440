"""Reduce a table to one row per key.

All reductions shuffle once on the key. A conflict (two different rows that
tie for first place) is detected inside the same stage with ``raise_error``,
so checking costs no extra job and no row ever travels to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ConflictingRows(RuntimeError):
    """Two different rows claim the same key with the same rank."""


def _order_desc_nulls_last(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last())
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                   what: str = "rows") -> DataFrame:
    """Keep, per key, the row that is greatest by ``order_by`` (NULL lowest).

    Exact repeats of the winning row count once. If two *different* rows tie
    for first place the job fails. Columns and their order are kept.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    part = Window.partitionBy(*keys)
    ordered = part.orderBy(*_order_desc_nulls_last(order_by))
    top = df.withColumn("_rank", F.rank().over(ordered)).filter("_rank = 1").drop("_rank")
    # Each row that ties for first place is compared with the one before it. All windows
    # use one order, so a task sorts its rows once and holds no copies of them.
    unlike = (F.col("_n") > 1) & ~F.col("_before").eqNullSafe(row)
    checked = (top.withColumns({"_n": F.row_number().over(ordered), "_before": F.lag(row).over(ordered)})
               .select(*cols, "_n", unlike.alias("_differs"))
               .withColumn("_tied", F.max("_differs").over(part)).filter("_n = 1"))
    ok = F.when(F.col("_tied"),
                F.raise_error(F.concat(F.lit(f"conflicting {what} for key "),
                                       F.to_json(F.struct(*[F.col(k) for k in keys])))))
    return checked.filter(F.coalesce(ok.cast("boolean"), F.lit(True))).select(*cols)


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the greatest row by ``order_by`` (NULL lowest); ties must not exist.

    Use when ``order_by`` ends in a column that is unique within a key (an
    offset, a sequence number), so that the winner is always defined.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_desc_nulls_last(order_by))
    return df.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def unique_rows_per_key(df: DataFrame, keys: Sequence[str], what: str = "rows") -> DataFrame:
    """Drop exact repeats; fail if a key still has two different rows."""
    return latest_per_key(df, keys, [F.lit(0)], what)
