"""Scheduled warehouse runs over one lasting store.

Every run loads the bookings that changed since the published fact, sets invalid
ones aside, audits the rest, publishes and writes one line to a log. A scheduler
may stop between runs or during one: the next call goes on with the first run
that has no line, from the state that the run before it left.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.jobs.context import DIMENSIONS, Warehouse
from innkeep.operators.incremental import changed_since, high_water_mark, lookback_cutoff
from innkeep.plans import models as m
from innkeep.plans import quality as q
from innkeep.plans import staging as st
from innkeep.session import new_run_dir
from innkeep.sources.layers import LayeredTable
from innkeep.sources.publish import candidate_path, path_exists, publish, published_path
from innkeep.sources.tables import write_table

RUN_LOG = ("run_id int, cutoff timestamp_ntz, quarantined bigint, inserted bigint, "
           "replaced bigint, fact_rows bigint, published boolean")


def booking_fact(spark: SparkSession, root: str) -> LayeredTable:
    """The booking fact that the runs below ``root`` keep; ``latest()`` reads it."""
    return LayeredTable(spark, root, "fct_bookings", "booking_id")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run below ``root``."""
    if not path_exists(spark, f"{root}/run_log"):
        return spark.createDataFrame([], RUN_LOG)
    return spark.read.schema(RUN_LOG).parquet(f"{root}/run_log").orderBy("run_id")


def _use_stored_dimensions(wh: Warehouse, root: str) -> None:
    folder = published_path(wh.spark, root, "dimensions")
    if folder:
        wh.read_stored(folder, *DIMENSIONS)
        return
    version = uuid.uuid4().hex[:12]
    folder = candidate_path(root, "dimensions", version)
    wh.store_dimensions(folder)
    publish(wh.spark, root, "dimensions", folder, version)


def _changed_bookings(wh: Warehouse, batch_id: int, cutoff: dt.datetime | None) -> DataFrame:
    """The newest state of every booking updated since ``cutoff``, feed batches up to ``batch_id`` included.

    A booking's newest row passes the filter exactly when some row of it does, so
    rows are filtered first and only the newest part of the sources is read.
    """
    known = st.latest_bookings(changed_since(wh.stg_bookings, cutoff))
    feed = wh.raw("booking_feed").filter(F.col("batch_id") <= batch_id)
    arrived = changed_since(st.stg_bookings(feed, keep=("feed_offset",)), cutoff)
    return st.states_with_feed(known, arrived).drop("feed_offset")


def scheduled_run(wh: Warehouse, root: str, run_id: int) -> None:
    """One run: load, quarantine, audit, publish and log.

    Run 0 loads the bookings of the extract, any other the feed batch of its number.
    """
    spark, fact = wh.spark, booking_fact(wh.spark, root)
    # A booking is only ever replaced by a state as new or newer, so replaced rows do no harm here.
    before = fact.stored_before(run_id)
    cutoff = lookback_cutoff(None if before is None else high_water_mark(before))
    last = run_log(spark, root).filter(F.col("run_id") < run_id).orderBy(F.desc("run_id")).first()
    # Valid and quarantined bookings, the latter with their reasons, come out of one write.
    loaded = q.quarantine_reasons(_changed_bookings(wh, run_id, cutoff)).withColumn(
        "quarantined", F.size("reasons") > 0)
    folder = f"{root}/loaded/run={run_id}-{uuid.uuid4().hex[:12]}"
    write_table(loaded, folder, ["quarantined"])
    loaded = spark.read.schema(loaded.schema).parquet(folder)
    quarantined = loaded.filter("quarantined").count()

    valid = m.bookings_enriched(loaded.filter("NOT quarantined"), wh.fees)
    layer = fact.write(wh.fct_bookings_from(valid), run_id)
    # Rows that the run does not change were audited when they were written.
    audit = {r["check_name"]: r["violations"] for r in q.booking_fact_audit(layer.rows, wh.dimensions).collect()}
    if audit["booking_id_unique"] or audit["booking_id_not_null"]:
        raise ValueError("rows for the booking fact share one booking_id or have none")
    clean = not any(audit.values())
    inserted = replaced = 0
    if clean:
        fact.publish(layer)
        changed = loaded.filter("NOT quarantined").select("booking_id")
        if before is not None:
            replaced = changed.join(before.select("booking_id"), "booking_id", "left_semi").count()
        inserted = changed.count() - replaced
    rows = (last["fact_rows"] if last else 0) + inserted
    line = (run_id, cutoff, quarantined, inserted, replaced, rows, clean)
    spark.createDataFrame([line], RUN_LOG).coalesce(1).write.mode("append").parquet(f"{root}/run_log")


def warehouse_scheduled_runs(spark: SparkSession, source_dir: str, root: str | None = None,
                             most_runs: int | None = None) -> DataFrame:
    """Run the first load and then one load per feed batch below ``root``; returns the log.

    Runs that are in the log already are not repeated. ``most_runs`` stops after
    so many runs; a later call with the same ``root`` does the others.
    """
    wh = Warehouse(spark, source_dir)
    root = root or new_run_dir(spark, "scheduled-runs")
    _use_stored_dimensions(wh, root)
    done = {r["run_id"] for r in run_log(spark, root).select("run_id").collect()}
    batches = wh.raw("booking_feed").select("batch_id").distinct().collect()
    due = sorted({0, *(r["batch_id"] for r in batches)} - done)
    for run_id in due[:most_runs]:
        scheduled_run(wh, root, run_id)
    return run_log(spark, root)
