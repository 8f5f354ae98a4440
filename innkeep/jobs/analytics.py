"""Booking analytics: distributions, approximate statistics and audit samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.dates import month_label
from innkeep.jobs.context import Warehouse
from innkeep.operators.history import current_versions
from innkeep.operators.ranking import equal_bands
from innkeep.operators.sampling import keep_with_probability
from innkeep.plans import forecasting as fc
from innkeep.plans import models as m
from innkeep.plans.models import OCCUPYING_STATUSES
from innkeep.session import new_run_dir
from innkeep.sources.tables import write_table


def _lead_days() -> F.Column:
    return F.datediff("check_in_date", F.to_date("created_at"))


def length_of_stay_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per channel and stay length, confirmed and completed bookings."""
    cur = Warehouse(spark, source_dir).current_bookings
    stays = cur.filter(F.col("booking_status").isin(*OCCUPYING_STATUSES)
                       & F.col("check_in_date").isNotNull() & F.col("check_out_date").isNotNull())
    return (stays.groupBy("channel_code",
                          F.datediff("check_out_date", "check_in_date").cast("int").alias("nights"))
            .agg(F.count(F.lit(1)).alias("bookings")))


def lead_time_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from booking creation to check-in, per channel."""
    cur = Warehouse(spark, source_dir).current_bookings
    return (cur.filter(F.col("check_in_date").isNotNull())
            .groupBy("channel_code")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.avg(_lead_days()).cast("double").alias("avg_lead_days")))


def guest_repeat_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many guests have exactly n bookings, for every n."""
    cur = Warehouse(spark, source_dir).current_bookings
    per_guest = (cur.filter(F.col("guest_id").isNotNull())
                 .groupBy("guest_id").agg(F.count(F.lit(1)).alias("bookings_per_guest")))
    return per_guest.groupBy("bookings_per_guest").agg(F.count(F.lit(1)).alias("guests"))


def approx_distinct_guests_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct guests per check-in month (HyperLogLog++, 1 % standard error)."""
    stg = Warehouse(spark, source_dir).stg_bookings
    return (stg.filter(F.col("guest_id").isNotNull() & F.col("check_in_date").isNotNull())
            .groupBy(month_label("check_in_date").alias("month"))
            .agg(F.approx_count_distinct("guest_id", 0.01).alias("guests")))


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of lead time per channel."""
    cur = Warehouse(spark, source_dir).current_bookings
    q = F.percentile_approx(_lead_days(), [0.5, 0.9], 10000)
    return (cur.filter(F.col("check_in_date").isNotNull())
            .groupBy("channel_code").agg(q.alias("q"))
            .select("channel_code", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def approx_rate_quantiles_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of current nightly rates per city."""
    cur = current_versions(Warehouse(spark, source_dir).dim_property)
    q = F.percentile_approx("nightly_rate", [0.25, 0.5, 0.75], 10000)
    return (cur.filter(F.col("nightly_rate").isNotNull())
            .groupBy("city").agg(q.alias("q"))
            .select("city", *[F.col("q")[i].cast("decimal(12,2)").alias(n)
                              for i, n in enumerate(["p25", "p50", "p75"])]))


def sample_bookings_by_channel(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the bookings of every channel."""
    cur = Warehouse(spark, source_dir).current_bookings
    return (keep_with_probability(cur, "booking_id", fraction, seed)
            .select("booking_id", "channel_code", "booking_status", "gross_amount"))


def cancellation_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a cancellation classifier on 80 % of bookings; score the held-out 20 %."""
    wh = Warehouse(spark, source_dir)
    versions = (m.booking_property_versions(wh.current_bookings, wh.dim_property,
                                            ("nightly_rate", "bedrooms"))
                .select("booking_id", "nightly_rate", "bedrooms"))
    # Every step of the training reads the features, so they are stored first.
    features = write_table(fc.cancellation_features(wh.current_bookings, versions),
                           new_run_dir(spark, "risk-features"))
    return fc.train_and_score(features)


def cancellation_risk_backtest(spark: SparkSession, source_dir: str,
                               as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """How well the risk predicted on ``as_of`` sorts and matches the bookings made afterwards.

    The model learns from stays before ``as_of`` only. Later bookings fall into ten
    bands, the riskiest first.
    """
    rows = fc.closed_booking_features(Warehouse(spark, source_dir).raw("closed_bookings"))
    day = F.lit(as_of)
    scored = fc.cancellation_probability(
        rows.filter(F.col("check_in") < day),
        rows.filter((F.col("check_in") >= day) & (F.col("created_at") >= day)))
    bands = equal_bands(scored.select("closed_id", "probability", "cancelled"), "probability", "closed_id",
                        10, new_run_dir(spark, "risk-bands"), "risk_band")
    return bands.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("bookings"), (100 * F.avg("probability")).alias("predicted_pct"),
        (100 * F.avg("cancelled")).alias("actual_pct"))


def _daily_city_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return fc.daily_city_occupancy(wh.fct_occupancy_daily, wh.dim_property, wh.dim_date)


def occupancy_demand_forecast(spark: SparkSession, source_dir: str, horizon_days: int = 28,
                              as_of: dt.date = m.CURRENT_EXTRACT_TS.date()) -> DataFrame:
    """Forecast nightly occupancy per city for the weeks from ``as_of`` on."""
    return fc.seasonal_forecast(_daily_city_occupancy(spark, source_dir), as_of, horizon_days)


def occupancy_forecast_backtest(spark: SparkSession, source_dir: str,
                                as_of: dt.date = m.CURRENT_EXTRACT_TS.date()) -> DataFrame:
    """How far the occupancy forecast was off in the four weeks before ``as_of``, per city."""
    return fc.forecast_accuracy(_daily_city_occupancy(spark, source_dir), as_of)
