"""Guest jobs: how many come back, and whose names must be forgotten."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import month_label
from innkeep.jobs.context import Warehouse
from innkeep.plans.models import OCCUPYING_STATUSES
from innkeep.session import new_run_dir
from innkeep.sources.tables import write_table


def guest_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the guests won in a month who book again in each later month."""
    booked = Warehouse(spark, source_dir).current_bookings.filter(
        F.col("booking_status").isin(*OCCUPYING_STATUSES)
        & F.col("guest_id").isNotNull() & F.col("created_at").isNotNull())
    # Months are made distinct first, so a guest's window holds one row per month at most.
    months = booked.select("guest_id", F.trunc("created_at", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("guest_id"))
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    counts = (months.withColumn("cohort", cohort)
              .groupBy(month_label("cohort").alias("cohort_month"), since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("guests")))
    # Everyone books in the month of their first booking.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("guests"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_guests", everyone)
            .select("cohort_month", "months_since", "cohort_guests", "guests",
                    (100.0 * F.col("guests") / F.col("cohort_guests")).cast("double").alias("retention_pct")))


def guest_data_retention_run(spark: SparkSession, source_dir: str,
                             cutoff: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """The guest dimension without names and emails of guests not seen since ``cutoff``.

    A guest is kept with a booking that ends, or a record created, on or after
    ``cutoff``; an unknown date keeps the guest too. Guest records are stored with
    the same values erased from every version and repeat. Keys stay, so bookings
    still find their guest. The run writes erased values nowhere; tables that
    earlier jobs stored elsewhere are not touched.
    """
    wh = Warehouse(spark, source_dir)
    folder = new_run_dir(spark, "guest-retention")

    def seen(rows: DataFrame, date: str) -> DataFrame:
        return rows.filter(F.col(date).isNull() | (F.col(date) >= F.lit(cutoff))).select("guest_id")

    records = wh.raw("raw_guests")
    kept = write_table(seen(wh.current_bookings, "check_out_date").unionByName(seen(records, "created_at"))
                       .filter("guest_id IS NOT NULL").distinct().withColumn("_kept", F.lit(True)),
                       f"{folder}/kept")

    def erase(rows: DataFrame) -> DataFrame:
        marked = rows.join(kept, "guest_id", "left").withColumn("erased", F.col("_kept").isNull())
        return marked.select(*[F.when(~F.col("erased"), F.col(c)).alias(c) if c in ("full_name", "email")
                               else F.col(c) for c in rows.columns], "erased")

    write_table(erase(records).drop("erased"), f"{folder}/raw_guests")
    return write_table(erase(wh.dim_guest), f"{folder}/dim_guest")
