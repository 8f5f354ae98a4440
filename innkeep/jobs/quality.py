"""Data tests, data-quality reports and the publishing gate, each taking ``(spark, source_dir)``."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.jobs.context import Warehouse
from innkeep.operators.contracts import observed
from innkeep.plans import quality as q
from innkeep.plans import staging as st
from innkeep.session import new_run_dir
from innkeep.sources.publish import candidate_path, publish
from innkeep.sources.tables import write_table

SOURCE_TABLES = ["raw_bookings", "raw_properties", "raw_guests", "raw_channels"]


def _raw(wh: Warehouse) -> dict:
    return {t: wh.raw(t) for t in SOURCE_TABLES}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of every column the warehouse requires to be filled."""
    wh = Warehouse(spark, source_dir)
    return q.not_null_checks(_raw(wh), wh.stg_bookings)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the source tables' natural keys."""
    return q.unique_checks(_raw(Warehouse(spark, source_dir)))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking statuses outside the accepted set, with their counts."""
    return q.accepted_status_violations(Warehouse(spark, source_dir).stg_bookings)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign keys of staged bookings with no parent row."""
    wh = Warehouse(spark, source_dir)
    return q.relationship_orphans(wh.stg_bookings, q.booking_parents(_raw(wh)))


def check_stay_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged bookings whose check-out is not after check-in."""
    return q.stay_date_violations(Warehouse(spark, source_dir).stg_bookings)


def check_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking facts with negative net revenue."""
    return q.net_revenue_violations(Warehouse(spark, source_dir).fct_bookings)


def orphan_booking_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings with unknown listings, guests or channels, by kind and check-in month."""
    wh = Warehouse(spark, source_dir)
    return q.orphan_references_by_month(wh.current_bookings, q.booking_parents(_raw(wh)))


def fee_rounding_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings whose rounded fee and net revenue do not add up to the gross."""
    return q.fee_rounding_discrepancies(Warehouse(spark, source_dir).enriched)


def duplicate_booking_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking ids sent more than once, identical or conflicting."""
    return q.duplicate_booking_rows(Warehouse(spark, source_dir).raw("raw_bookings"))


def feed_duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-feed rows delivered more than once with identical content."""
    return q.feed_duplicate_deliveries(Warehouse(spark, source_dir).raw("booking_feed"))


def guest_duplicate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guest ids that appear with conflicting attributes."""
    return q.guest_duplicate_records(Warehouse(spark, source_dir).raw("raw_guests"))


def source_freshness_check(spark: SparkSession, source_dir: str,
                           as_of: dt.datetime = dt.datetime(2026, 7, 1, 12)) -> DataFrame:
    """How stale the booking source is at ``as_of``."""
    return q.freshness(Warehouse(spark, source_dir).raw("raw_bookings"), "raw_bookings",
                       "updated_at", as_of)


def quarantine_invalid_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split current bookings into a clean table and a quarantine table with reasons.

    Both tables come out of one write partitioned by outcome, so the input is
    computed once. Returns the quarantined bookings.
    """
    wh = Warehouse(spark, source_dir)
    flagged = q.quarantine_reasons(wh.current_bookings).withColumn(
        "quarantined", F.size("reasons") > 0)
    out = new_run_dir(spark, "quarantine")
    write_table(flagged, out, partition_by=["quarantined"])
    return spark.read.schema(flagged.schema).parquet(out).filter("quarantined").select(
        "booking_id", "reasons")


def contract_test_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data test of the warehouse with its violation count and pass/fail.

    The dimensions and facts are built and stored once, then every check
    scans the stored tables instead of rebuilding them per check.
    """
    wh = Warehouse(spark, source_dir)
    run = new_run_dir(spark, "contract-suite")
    wh.store_dimensions(f"{run}/dims")
    wh.store_bookings(run)
    wh.store(run, "occupied_nights", "fct_bookings", "fct_occupancy_daily")
    counts = q.warehouse_suite({
        **_raw(wh), **wh.dimensions, "stg_bookings": wh.stg_bookings,
        "stg_properties": st.stg_properties(wh.raw("raw_properties")),
        "stg_guests": st.stg_guests(wh.raw("raw_guests")),
        "stg_channels": st.stg_channels(wh.raw("raw_channels")),
        "int_bookings_enriched": wh.enriched,
        "fct_bookings": wh.fct_bookings, "fct_occupancy_daily": wh.fct_occupancy_daily})
    return counts.withColumn("status", F.when(F.col("violations") == 0, "pass").otherwise("fail"))


def write_audited_fact(fact: DataFrame, dims: dict[str, DataFrame],
                       path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the booking fact to ``path``; returns it with the violations of each of its checks.

    Checks of single rows are counted while the fact is written. The others read
    the stored fact and the dimensions, which should be stored too.
    """
    watched, seen = observed(fact, q.booking_fact_rules())
    stored = write_table(watched, path)
    counts = {r["check_name"]: r["violations"]
              for r in q.booking_fact_audit(stored, dims, rules={}).collect()}
    return stored, {**seen.get, **counts}


def publish_with_contract_gate(spark: SparkSession, source_dir: str,
                               root: str | None = None) -> DataFrame:
    """Audit a freshly built booking fact and publish it only if every check passes.

    The candidate is written to its own version folder first and audited
    there; only a clean audit appends it to the publication log, so a
    failed audit leaves the previously published fact as it was.
    """
    wh = Warehouse(spark, source_dir)
    root = root or new_run_dir(spark, "published")
    version = uuid.uuid4().hex[:12]
    wh.store_dimensions(f"{root}/dimensions/v={version}")
    path = candidate_path(root, "fct_bookings", version)
    _, counts = write_audited_fact(wh.fct_bookings, wh.dimensions, path)
    passed = not any(counts.values())
    if passed:
        publish(spark, root, "fct_bookings", path, version)
    rows = [(name, int(n), passed) for name, n in sorted(counts.items())]
    return spark.createDataFrame(rows, "check_name string, violations bigint, published boolean")
