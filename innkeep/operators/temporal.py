"""Calendars, interval expansion, collapsing to a grain, dense grids and gap filling.

Intervals are half-open ``[start, end)`` throughout.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date,
               name: str = "calendar_date") -> DataFrame:
    """One row per day in ``[start, end)``, generated in parallel by ``range``."""
    days = (end - start).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def expand_days(df: DataFrame, start: str, end: str, out: str,
                clip: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """One row per day ``d`` with ``start <= d < end``, optionally clipped to ``clip``.

    Written as a generator rather than a range join against a calendar: the
    work is proportional to the nights produced, and no nested-loop join is
    planned. Rows with a NULL bound or an empty interval produce nothing.
    """
    lo, hi = F.col(start), F.col(end)
    if clip is not None:
        lo = F.greatest(lo, F.lit(clip[0]))
        hi = F.least(hi, F.lit(clip[1]))
    valid = F.col(start).isNotNull() & F.col(end).isNotNull() & (lo < hi)
    return (df.filter(valid)
            .withColumn(out, F.explode(F.sequence(lo, F.date_sub(hi, 1))))
            )


def collapse_min(df: DataFrame, grain: Sequence[str], pick: str) -> DataFrame:
    """One row per ``grain``: the smallest ``pick`` wins (binary order for text).

    ``min`` is partially aggregated before the shuffle, so a hot grain key
    (a listing with many overlapping stays) is combined map-side.
    """
    return df.groupBy(*grain).agg(F.min(pick).alias(pick))


def bounds(df: DataFrame, col: str) -> tuple[Column, Column]:
    """The smallest and largest value of ``col``, as fields of one scalar subquery.

    Both bounds come from the same subquery, which Spark runs once.
    """
    both = df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()
    return both.getField("lo"), both.getField("hi")


def dense_grid(entities: DataFrame, first: Column, last: Column, out: str) -> DataFrame:
    """Every entity row on every day from ``first`` to ``last``, both included.

    Each entity row generates its own days, so the grid is built without a
    join. The entities are dealt out first, since a small table in one
    partition would make the whole grid in one task. Empty when a bound is NULL.
    """
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (entities.repartition(tasks).withColumn("_lo", first).withColumn("_hi", last)
            .filter(F.col("_lo").isNotNull() & F.col("_hi").isNotNull())
            .withColumn(out, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
            .drop("_lo", "_hi"))


def dense_cells(entities: DataFrame, first: Column, last: Column, observed: str, day: str) -> DataFrame:
    """One row per entity and day from ``first`` to ``last``, with what was observed on it.

    ``observed`` is an array of structs, one at most per ``day``, and may be NULL. Their
    fields take its place; all but ``day`` are NULL on other days. Empty when a
    bound is NULL.
    """
    item = entities.schema[observed].dataType.elementType
    others = [f for f in item.fields if f.name != day]
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (entities.repartition(tasks).withColumn("_lo", first).withColumn("_hi", last)
            .filter(F.col("_lo").isNotNull() & F.col("_hi").isNotNull()))
    seen = F.filter(F.coalesce(observed, F.array().cast(entities.schema[observed].dataType)),
                    lambda o: o[day].between(F.col("_lo"), F.col("_hi")))
    unseen = F.array_except(F.sequence("_lo", "_hi"), F.transform("_seen", lambda o: o[day]))
    blank = F.transform(unseen, lambda d: F.struct(*[
        (d if f.name == day else F.lit(None).cast(f.dataType)).alias(f.name) for f in item.fields]))
    kept = [c for c in entities.columns if c != observed]
    return (rows.withColumn("_seen", seen).select(*kept, F.explode(F.concat("_seen", blank)).alias("_o"))
            .select(*kept, f"_o.{day}", *[f"_o.{f.name}" for f in others]))


def fill_gaps(grid: DataFrame, observed: DataFrame, on: Sequence[str], flag: str,
              marker: str) -> DataFrame:
    """Left-join observations onto a dense grid; ``flag`` says whether a cell was observed.

    ``marker`` must be a column of ``observed`` that is never NULL there.
    """
    return (grid.join(observed, list(on), "left")
            .withColumn(flag, F.col(marker).isNotNull()))
