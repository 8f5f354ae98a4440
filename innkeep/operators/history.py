"""Type-2 (slowly changing) history: snapshot runs, replay, flags and point-in-time joins.

A history table holds the entity's columns plus ``valid_from``, ``valid_to``
(half-open; an open version ends at ``END_OF_TIME``) and ``is_deleted``. A key
that leaves the source gets a *tombstone*: a copy of its last version marked
deleted, which is closed again when the key returns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import BEGINNING_OF_TIME, END_OF_TIME, ntz
from innkeep.operators.dedupe import unique_rows_per_key

VALIDITY = ["valid_from", "valid_to", "is_deleted"]


def _same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """True when every pair is equal, NULL equal to NULL."""
    out = F.lit(True)
    for x, y in zip(a, b):
        out = out & x.eqNullSafe(y)
    return out


def _version(attrs: Sequence[Column], names: Sequence[str], valid_from: Column,
             valid_to: Column, deleted: Column) -> Column:
    fields = [a.alias(n) for a, n in zip(attrs, names)]
    return F.struct(*fields, valid_from.alias("valid_from"), valid_to.alias("valid_to"),
                    deleted.alias("is_deleted"))


def snapshot(history: DataFrame | None, source: DataFrame, key: str, tracked: Sequence[str],
             run_ts: dt.datetime, open_end: dt.datetime = END_OF_TIME,
             names: Sequence[str] = tuple(VALIDITY)) -> DataFrame:
    """One snapshot run: compare ``source`` with the open versions of ``history``.

    ``source`` must have one row per ``key`` (see ``unique_rows_per_key``).
    Per key, with its open version:

    ======================  ==============  =========================================
    open version            source row      result
    ======================  ==============  =========================================
    none                    present         open ``[run_ts, open_end)``
    live                    tracked equal   nothing (other columns may differ)
    live                    tracked differ  close at ``run_ts``; open the source row
    live                    absent          close at ``run_ts``; open a tombstone
    tombstone               absent          nothing
    tombstone               present         close at ``run_ts``; open the source row
    ======================  ==============  =========================================

    Closed versions pass through untouched. The run fails if ``run_ts`` is
    not later than every open version's ``valid_from``. ``names`` are the
    history's own names for ``valid_from``, ``valid_to`` and ``is_deleted``.
    """
    if tuple(names) != tuple(VALIDITY):
        stored = history and history.withColumnsRenamed(dict(zip(names, VALIDITY)))
        return snapshot(stored, source, key, tracked, run_ts, open_end).withColumnsRenamed(
            dict(zip(VALIDITY, names)))
    attrs = [c for c in source.columns]
    others = [c for c in attrs if c != key]
    run, end = ntz(run_ts), ntz(open_end)
    if history is None:
        spark = source.sparkSession
        history = spark.createDataFrame([], source.schema).select(
            *attrs, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
            F.lit(None).cast("boolean").alias("is_deleted"))
    history = history.select(*attrs, *VALIDITY)
    is_open = F.col("valid_to") == end
    closed = history.filter(~is_open)
    open_rows = history.filter(is_open)

    h = open_rows.select(F.col(key), F.struct(*[F.col(c) for c in others + VALIDITY]).alias("h"))
    s = source.select(F.col(key), F.struct(*[F.col(c) for c in others]).alias("s"))
    j = h.join(s, key, "full_outer")

    has_h, has_s = F.col("h").isNotNull(), F.col("s").isNotNull()
    live = has_h & ~F.coalesce(F.col("h.is_deleted"), F.lit(False))
    dead = has_h & F.coalesce(F.col("h.is_deleted"), F.lit(False))
    differs = ~_same([F.col(f"h.{c}") for c in tracked], [F.col(f"s.{c}") for c in tracked])
    opens_source = has_s & (~has_h | dead | (live & differs))
    tombstone = live & ~has_s
    closes = (opens_source & has_h) | tombstone

    h_attrs = [F.col(key)] + [F.col(f"h.{c}") for c in others]
    s_attrs = [F.col(key)] + [F.col(f"s.{c}") for c in others]
    too_early = F.when(has_h & (F.col("h.valid_from") >= run),
                       F.raise_error(F.lit(f"snapshot run at {run_ts} is not later than "
                                           "a stored version")))
    versions = F.array(
        F.when(has_h, _version(h_attrs, attrs, F.col("h.valid_from"),
                               F.when(closes, run).otherwise(F.col("h.valid_to")),
                               F.col("h.is_deleted"))),
        F.when(opens_source, _version(s_attrs, attrs, run, end, F.lit(False))),
        F.when(tombstone, _version(h_attrs, attrs, run, end, F.lit(True))),
    )
    changed = (j.filter(F.coalesce(too_early.cast("boolean"), F.lit(True)))
               .select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("v"))
               .select("v.*"))
    return closed.unionByName(changed)


def replay_snapshots(extracts: DataFrame, key: str, tracked: Sequence[str], run_col: str,
                     open_end: dt.datetime = END_OF_TIME) -> DataFrame:
    """History that successive snapshot runs over ``extracts`` would leave behind.

    ``extracts`` stacks full source extracts; ``run_col`` tells them apart and
    is the time of each run. The result equals calling ``snapshot`` once per
    extract in ascending ``run_col`` order, but is computed in one pass of
    window functions over the key, so it shuffles once however many runs
    there are. Each extract must hold one row per key (exact repeats are
    dropped; two different rows for a key fail the job).
    """
    attrs = [c for c in extracts.columns if c != run_col]
    end = ntz(open_end)

    # The run after each run. There is one row per extract, so this table is
    # as small as the number of snapshot runs ever taken.
    runs = (extracts.select(run_col).distinct()
            .withColumn("_next_run", F.lead(run_col).over(Window.orderBy(run_col))))

    # Partition by key once; every later window clusters on the key (plus
    # the run), so no further shuffle is needed.
    src = extracts.repartition(key)
    src = unique_rows_per_key(src, [key, run_col], what="source rows")
    src = src.join(F.broadcast(runs), run_col, "inner")

    by_key = Window.partitionBy(key).orderBy(run_col)
    t_now = [F.col(c) for c in tracked]
    t_prev = [F.lag(c).over(by_key) for c in tracked]
    prev_run = F.lag(run_col).over(by_key)
    prev_next = F.lag("_next_run").over(by_key)
    next_present = F.lead(run_col).over(by_key)

    flagged = (src
               .withColumn("_first", prev_run.isNull())
               .withColumn("_returns", prev_run.isNotNull() & (prev_next != F.col(run_col)))
               .withColumn("_same", _same(t_now, t_prev))
               .withColumn("_next_present", next_present))
    opens = F.col("_first") | F.col("_returns") | ~F.col("_same")
    flagged = flagged.withColumn("_opens", opens)
    row = F.struct(*[F.col(c) for c in attrs])
    # The attributes of the version open at this run: the last row that opened one.
    open_attrs = F.last(F.when(F.col("_opens"), row), ignorenulls=True).over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    flagged = flagged.withColumn("_open_attrs", open_attrs)
    tomb = F.col("_next_run").isNotNull() & (
        F.col("_next_present").isNull() | (F.col("_next_present") != F.col("_next_run")))

    live_version = F.struct(*[F.col(c).alias(c) for c in attrs],
                            F.col(run_col).alias("valid_from"), F.lit(False).alias("is_deleted"))
    tomb_version = F.struct(*[F.col(f"_open_attrs.{c}").alias(c) for c in attrs],
                            F.col("_next_run").alias("valid_from"), F.lit(True).alias("is_deleted"))
    events = (flagged
              .select(F.explode(F.filter(F.array(F.when(F.col("_opens"), live_version),
                                                 F.when(tomb, tomb_version)),
                                         lambda v: v.isNotNull())).alias("v"))
              .select("v.*"))
    by_key_vf = Window.partitionBy(key).orderBy("valid_from")
    return (events
            .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(by_key_vf), end))
            .select(*attrs, "valid_from", "valid_to", "is_deleted"))


def backdate_first_version(history: DataFrame, key: str, floor: dt.datetime = BEGINNING_OF_TIME,
                           col: str = "valid_from") -> DataFrame:
    """Move each key's earliest ``valid_from`` back to ``floor``.

    Facts older than the first snapshot then still find a version.
    """
    first = F.min(col).over(Window.partitionBy(key))
    return history.withColumn(col, F.when(F.col(col) == first, ntz(floor)).otherwise(F.col(col)))


def version_flags(history: DataFrame, open_end: dt.datetime = END_OF_TIME) -> DataFrame:
    """Add ``is_current`` (open-ended) and coerce ``is_deleted`` (NULL means false)."""
    deleted = F.lower(F.coalesce(F.col("is_deleted").cast("string"), F.lit("false"))) == "true"
    return (history.withColumn("is_current", F.col("valid_to") == ntz(open_end))
            .withColumn("is_deleted", deleted))


def current_versions(dim: DataFrame) -> DataFrame:
    """Open-ended, not deleted versions: the entity as it stands now."""
    return dim.filter(F.col("is_current") & ~F.col("is_deleted"))


def versions_at(history: DataFrame, at: Column) -> DataFrame:
    """Versions in force at ``at``: ``valid_from <= at < valid_to``."""
    return history.filter((F.col("valid_from") <= at) & (at < F.col("valid_to")))


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, at: str,
               columns: Sequence[str]) -> DataFrame:
    """Left point-in-time join: attach the version with ``valid_from <= at < valid_to``.

    A date ``at`` compares as midnight. Facts with no matching version (or a
    NULL key or time) keep their row with NULL ``columns``. The join is an
    equi-join on ``key`` with a range residual, so Spark plans a hash or
    sort-merge join, never a nested loop; a hot key on the fact side is split
    by AQE's skew-join handling because the fact side is the preserved one.
    """
    v = versions.select(F.col(key).alias("_vkey"), F.col("valid_from").alias("_vf"),
                        F.col("valid_to").alias("_vt"), *[F.col(c) for c in columns])
    t = F.col(at).cast("timestamp_ntz")
    cond = (F.col(key) == F.col("_vkey")) & (t >= F.col("_vf")) & (t < F.col("_vt"))
    return facts.join(v, cond, "left").drop("_vkey", "_vf", "_vt")
