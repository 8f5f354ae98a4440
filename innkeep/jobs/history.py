"""Listing history jobs, each taking ``(spark, source_dir)``.

History comes from replaying the stored listing extracts oldest first as
snapshot runs, then one run over the current listing table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import ntz
from innkeep.jobs.context import Warehouse
from innkeep.operators.history import snapshot, versions_at
from innkeep.plans import models as m
from innkeep.plans import staging as st
from innkeep.session import new_run_dir
from innkeep.sources.publish import candidate_path, publish, read_published
from innkeep.sources.tables import write_table

TRACKED = st.TRACKED_PROPERTY_COLUMNS


def property_snapshot_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing history from every stored extract and the current listing table."""
    return Warehouse(spark, source_dir).property_history


def property_snapshot_run(spark: SparkSession, source_dir: str,
                          run_ts: dt.datetime = m.CURRENT_EXTRACT_TS,
                          root: str | None = None) -> DataFrame:
    """One snapshot run of the current listing table against the history stored below ``root``.

    The new history is stored as the next version, from which the next run goes
    on. ``run_ts`` must be later than that of every run before. Where nothing is
    stored yet, the history starts as the replay of the stored extracts.
    """
    wh = Warehouse(spark, source_dir)
    root = root or new_run_dir(spark, "listing-history")
    stored = read_published(spark, root, "property_history")
    if stored is None:
        stored = write_table(m.property_history(wh.raw("property_extracts"), None),
                             candidate_path(root, "property_history"))
    source = st.staged_listings(wh.raw("raw_properties"))
    history = snapshot(stored, source, "property_id", TRACKED, run_ts)
    version = uuid.uuid4().hex[:12]
    path = candidate_path(root, "property_history", version)
    written = write_table(history.select(*m.HISTORY_COLUMNS), path)
    publish(spark, root, "property_history", path, version)
    return written


def _with_previous(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("property_id").orderBy("valid_from")
    out = history
    for c in TRACKED + ["is_deleted"]:
        out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
    return out.withColumn("_has_prev", F.row_number().over(w) > 1)


def property_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing version after the first, with the tracked columns that changed."""
    h = _with_previous(Warehouse(spark, source_dir).property_history).filter("_has_prev")
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c))
                                 for c in sorted(TRACKED)]), lambda x: x.isNotNull())
    deleted = F.coalesce(F.col("is_deleted"), F.lit(False))
    prev_deleted = F.coalesce(F.col("_prev_is_deleted"), F.lit(False))
    kind = F.when(deleted, "deleted").when(prev_deleted, "returned").otherwise("changed")
    return h.select("property_id", F.col("valid_from").alias("changed_at"),
                    kind.alias("change_kind"),
                    F.when(deleted | prev_deleted, F.array().cast("array<string>"))
                    .otherwise(changed).alias("changed_columns"))


def rate_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly rate changes per listing with old and new rate and the relative change."""
    h = _with_previous(Warehouse(spark, source_dir).property_history).filter("_has_prev")
    old, new = F.col("_prev_nightly_rate"), F.col("nightly_rate")
    pct = F.when(old.isNotNull() & new.isNotNull() & (old != 0),
                 (100 * (new - old) / old).cast("double"))
    return (h.filter(~new.eqNullSafe(old))
            .select("property_id", F.col("valid_from").alias("changed_at"),
                    old.alias("old_rate"), new.alias("new_rate"), pct.alias("pct_change")))


def property_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delisted listings: when, and whether and when they came back."""
    h = Warehouse(spark, source_dir).property_history
    w = Window.partitionBy("property_id").orderBy("valid_from")
    returned = F.when(F.lead("valid_from").over(w).isNotNull(), F.col("valid_to"))
    tomb = h.withColumn("returned_at", returned).filter(F.coalesce("is_deleted", F.lit(False)))
    days = F.floor((F.unix_micros(F.col("returned_at").cast("timestamp"))
                    - F.unix_micros(F.col("valid_from").cast("timestamp"))) / 86_400_000_000)
    return tomb.select("property_id", F.col("valid_from").alias("deleted_at"), "returned_at",
                       days.cast("int").alias("days_away"))


def property_history_as_of(spark: SparkSession, source_dir: str,
                           at: dt.datetime = dt.datetime(2025, 8, 1)) -> DataFrame:
    """The listing table as it stood at ``at``."""
    h = Warehouse(spark, source_dir).property_history
    live = versions_at(h, ntz(at)).filter(~F.coalesce("is_deleted", F.lit(False)))
    return live.select("property_id", "property_name", "status", "nightly_rate", "city",
                       "bedrooms")
