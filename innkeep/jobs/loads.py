"""Incremental loads of the booking fact and the booking state table.

An incremental load re-pulls source bookings updated at or after the target's
newest ``updated_at`` minus a three-day lookback and merges them by
``booking_id``. Taking the latest row per booking commutes with that filter
(a booking's latest row passes it exactly when some row of it does), so each
load filters first and reads only the tail of the sources from Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import hours_between, ntz
from innkeep.jobs.context import Warehouse
from innkeep.operators.dedupe import latest_per_key
from innkeep.operators.incremental import (
    DEFAULT_LOOKBACK, changed_since, delete_insert, high_water_mark, latest_delivery,
    lookback_cutoff, merge_by_key, one_row_per_key,
)
from innkeep.plans import models as m
from innkeep.plans import staging as st
from innkeep.session import new_run_dir
from innkeep.sources.schemas import BOOKING_COLUMNS
from innkeep.sources.tables import write_table

# The first load of the incremental fact takes raw rows updated before this.
FIRST_LOAD_BEFORE = dt.datetime(2026, 6, 1)
# No batch has a greater number.
ALL_BATCHES = 2 ** 31 - 1


def booking_rows(wh: Warehouse, upto_batch: int | None) -> DataFrame:
    """Raw bookings plus feed rows of batches up to ``upto_batch``, which keep their ``feed_offset``."""
    if upto_batch is None:
        return wh.raw("raw_bookings")
    feed = wh.raw("booking_feed").filter(F.col("batch_id") <= upto_batch)
    return wh.raw("raw_bookings").unionByName(feed.select("feed_offset", *BOOKING_COLUMNS),
                                              allowMissingColumns=True)


def latest_states(rows: DataFrame) -> DataFrame:
    """The latest staged state of each booking in raw ``rows``, with or without ``feed_offset``.

    Where two states have the same ``updated_at``, or none, one from the feed beats
    an extracted one, and the greatest offset wins.
    """
    if "feed_offset" not in rows.columns:
        return st.latest_bookings(st.stg_bookings(rows))
    staged = st.stg_bookings(rows, keep=("feed_offset",))
    return latest_per_key(staged, ["booking_id"], ["updated_at", "feed_offset"],
                          what="booking rows").drop("feed_offset")


def fact_rows(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Booking-fact rows for raw booking rows: latest per booking, enriched, keyed."""
    current = latest_states(rows)
    return wh.fct_bookings_from(m.bookings_enriched(current, wh.fees))


def incremental_load(wh: Warehouse, target: DataFrame, rows: DataFrame,
                     lookback: dt.timedelta = DEFAULT_LOOKBACK) -> tuple[DataFrame, dt.datetime | None]:
    """Merge re-pulled source rows into ``target``; returns the merged fact and the cutoff.

    An empty target (no high-water mark) counts as a first run and loads everything.
    """
    cutoff = lookback_cutoff(high_water_mark(target), lookback)
    changed = write_table(fact_rows(wh, changed_since(rows, cutoff)),
                          new_run_dir(wh.spark, "changed-bookings"))
    return merge_by_key(target, changed, "booking_id"), cutoff


def fct_bookings_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """One incremental load of the stored booking fact from the full raw bookings.

    The stored target is the fact as first loaded from rows updated before
    2026-06-01; the new version is written next to it and returned.
    """
    wh = Warehouse(spark, source_dir)
    run = new_run_dir(spark, "fct-incremental")
    wh.store_dimensions(f"{run}/dims")
    first = wh.raw("raw_bookings").filter(F.col("updated_at") < ntz(FIRST_LOAD_BEFORE))
    target = write_table(fact_rows(wh, first), f"{run}/fct_bookings/v=0")
    merged, _ = incremental_load(wh, target, wh.raw("raw_bookings"))
    return write_table(merged, f"{run}/fct_bookings/v=1")


def incremental_lookback_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows an incremental load would re-pull against the current bookings."""
    wh = Warehouse(spark, source_dir)
    hwm = wh.current_bookings.agg(F.max("updated_at")).scalar()
    feed = wh.raw("booking_feed")
    return (feed.filter(F.col("updated_at") >= hwm - F.expr("INTERVAL 3 DAYS"))
            .select("feed_offset", "booking_id", "updated_at"))


def _feed_delta(wh: Warehouse, batch_id: int) -> DataFrame:
    """Feed rows of one batch, staged, one per booking: greatest (updated_at, feed_offset)."""
    feed = wh.raw("booking_feed").filter(F.col("batch_id") == batch_id)
    staged = st.stg_bookings(feed, keep=("feed_offset",))
    return latest_delivery(staged, "booking_id", ["updated_at", "feed_offset"]) \
        .select(*st.STAGED_BOOKING_COLUMNS)


def booking_upsert_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge feed batch 1 into the booking state table by booking id."""
    wh = Warehouse(spark, source_dir)
    return merge_by_key(wh.current_bookings, _feed_delta(wh, 1), "booking_id")


def booking_delete_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply feed batch 1 by deleting arriving ids from the state table, then inserting."""
    wh = Warehouse(spark, source_dir)
    return delete_insert(wh.current_bookings, _feed_delta(wh, 1), "booking_id")


def fact_after(spark: SparkSession, run: str, batch: int) -> DataFrame:
    """The booking fact as ``replay_feed`` left it in ``run`` after ``batch`` (0: before the first)."""
    stored = spark.read.parquet(f"{run}/fct_bookings").filter(F.col("batch") <= batch)
    newest = (stored.filter("batch > 0").groupBy("booking_id").agg(F.max("batch").alias("_newest")))
    return (stored.join(newest, "booking_id", "left")
            .filter(F.col("batch") == F.coalesce("_newest", F.lit(0))).select(*m.FACT_COLUMNS))


def replay_feed(wh: Warehouse, run: str) -> DataFrame:
    """Apply every feed batch in order as an incremental load; persist each step.

    A batch writes the fact rows that it replaces or inserts under
    ``run/fct_bookings/batch=<b>``, beside the first load in ``batch=0``, so the
    fact is stored once however many batches follow. ``fact_after`` reads it as
    any batch left it. The cutoff used by each batch goes to ``run/cutoffs``.
    Returns the fact after the last batch.
    """
    spark = wh.spark
    wh.store_dimensions(f"{run}/dims")
    fact = write_table(fact_rows(wh, booking_rows(wh, None)), f"{run}/fct_bookings/batch=0")
    batches = [r[0] for r in wh.raw("booking_feed").select("batch_id").distinct()
               .orderBy("batch_id").collect()]
    cutoffs, newest = [], high_water_mark(fact)
    for b in batches:
        cutoff = lookback_cutoff(newest)
        changed = write_table(
            one_row_per_key(fact_rows(wh, changed_since(booking_rows(wh, b), cutoff)), "booking_id"),
            f"{run}/fct_bookings/batch={b}")
        # A row is only ever replaced by one as new or newer.
        newest = max(filter(None, (newest, high_water_mark(changed))), default=None)
        cutoffs.append((int(b), cutoff))
    write_table(spark.createDataFrame(cutoffs, "batch_id int, cutoff timestamp_ntz").coalesce(1),
                f"{run}/cutoffs")
    return fact_after(spark, run, max(batches, default=0))


def booking_feed_batch_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking fact after applying all feed batches as incremental loads."""
    wh = Warehouse(spark, source_dir)
    return replay_feed(wh, new_run_dir(spark, "feed-replay"))


def feed_batch_cutoffs(raw_bookings: DataFrame, feed: DataFrame,
                       lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """The cutoff each feed batch's incremental load uses, without replaying the loads.

    Loads only ever replace a row with a newer one, so the fact's newest
    ``updated_at`` before batch ``b`` is the newest over the raw bookings and
    the feed batches before ``b``. One aggregate per batch, then a running
    maximum over the (few) batches.
    """
    raw_max = raw_bookings.agg(F.max("updated_at")).scalar()
    per_batch = feed.groupBy("batch_id").agg(F.max("updated_at").alias("batch_max"))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    secs = int(lookback.total_seconds())
    return (per_batch
            .withColumn("hwm", F.greatest(raw_max, F.max("batch_max").over(before)))
            .select("batch_id", (F.col("hwm") - F.make_dt_interval(secs=F.lit(secs)))
                    .alias("cutoff")))


def missed_late_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows that incremental loads skip because they are older than the cutoff."""
    wh = Warehouse(spark, source_dir)
    feed = wh.raw("booking_feed")
    cutoffs = feed_batch_cutoffs(wh.raw("raw_bookings"), feed)
    return (feed.join(F.broadcast(cutoffs), "batch_id")
            .filter(F.col("updated_at").isNotNull() & (F.col("updated_at") < F.col("cutoff")))
            .select("feed_offset", "batch_id", "booking_id", "updated_at", "cutoff",
                    hours_between("received_at", "updated_at").alias("lag_hours")))


def incremental_vs_rebuild_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings where the incrementally loaded fact differs from a full rebuild."""
    wh = Warehouse(spark, source_dir)
    incremental = replay_feed(wh, new_run_dir(spark, "feed-replay"))
    rebuild = fact_rows(wh, booking_rows(wh, ALL_BATCHES))
    cols = ["booking_status", "gross_amount", "net_revenue", "property_key"]
    a = incremental.select("booking_id", F.struct(*cols).alias("a"))
    b = rebuild.select("booking_id", F.struct(*cols).alias("b"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return (a.join(b, "booking_id", "full_outer")
            .filter(F.col("a").isNull() | F.col("b").isNull() | ~same)
            .select("booking_id", F.col("a").isNotNull().alias("in_incremental"),
                    F.col("b").isNotNull().alias("in_rebuild"),
                    F.col("a.booking_status").alias("incremental_status"),
                    F.col("b.booking_status").alias("rebuild_status")))
