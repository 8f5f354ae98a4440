"""Analyst reports over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import month_label
from innkeep.functions.money import money_sum
from innkeep.operators.history import current_versions
from innkeep.operators.ranking import top_k_per_group
from innkeep.plans.models import OCCUPYING_STATUSES


def _occupying(fct: DataFrame) -> DataFrame:
    return fct.filter(F.col("booking_status").isin(*OCCUPYING_STATUSES))


def channel_revenue(fct: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Bookings and net revenue per channel, confirmed and completed only."""
    return (_occupying(fct).join(dim_channel.select("channel_key", "channel_name"), "channel_key")
            .groupBy("channel_name")
            .agg(F.count(F.lit(1)).alias("bookings"), money_sum("net_revenue").alias("net_revenue"))
            .orderBy(F.col("net_revenue").desc_nulls_first(), "channel_name"))


def channel_revenue_by_month(fct: DataFrame, dim_channel: DataFrame,
                             dim_date: DataFrame) -> DataFrame:
    """Bookings, gross and net per channel and check-in month."""
    months = dim_date.select(F.col("date_key").alias("check_in_date_key"),
                             month_label("calendar_date").alias("month"))
    return (_occupying(fct).join(dim_channel.select("channel_key", "channel_name"), "channel_key")
            .join(months, "check_in_date_key", "left")
            .groupBy("channel_name", "month")
            .agg(F.count(F.lit(1)).alias("bookings"), money_sum("gross_amount").alias("gross"),
                 money_sum("net_revenue").alias("net_revenue")))


def cancellation_rate(fct: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Share of bookings cancelled per channel."""
    counted = (fct.join(dim_channel.select("channel_key", "channel_name"), "channel_key")
               .groupBy("channel_name")
               .agg(F.count("booking_status").alias("bookings"),
                    F.count(F.when(F.col("booking_status") == "cancelled", 1)).alias("cancelled")))
    return counted.withColumn(
        "cancel_pct", F.when(F.col("bookings") > 0,
                             100.0 * F.col("cancelled") / F.col("bookings")).cast("double"))


def _occupancy_cells(occ: DataFrame, dim_property: DataFrame, dim_date: DataFrame) -> DataFrame:
    props = dim_property.select("property_key", "property_id", "city")
    days = dim_date.select("date_key", "calendar_date", "is_weekend")
    return (occ.join(props, "property_key").join(days, "date_key")
            .withColumn("month", month_label("calendar_date"))
            .withColumn("_occ", F.when(F.col("is_occupied"), 1).otherwise(0)))


def _pct_one_decimal(share) -> F.Column:
    return F.round(100 * share, 1).cast("double")


def monthly_occupancy(occ: DataFrame, dim_property: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Occupancy percentage per listing and calendar month, one decimal."""
    cells = _occupancy_cells(occ, dim_property, dim_date)
    # Averaging exact integers as a decimal keeps the half-way cases exact.
    share = F.sum("_occ").cast("decimal(20,0)") / F.count(F.lit(1)).cast("decimal(20,0)")
    return (cells.groupBy("property_id", "month")
            .agg(_pct_one_decimal(share).alias("occupancy_pct")))


def top_occupancy(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` listing-months with the highest occupancy; ties by listing, then month."""
    return monthly.orderBy(F.col("occupancy_pct").desc(), "property_id", "month").limit(k)


def occupancy_by_city_month(occ: DataFrame, dim_property: DataFrame,
                            dim_date: DataFrame) -> DataFrame:
    """Occupancy rate per city and month, with the number of listing-nights."""
    cells = _occupancy_cells(occ, dim_property, dim_date)
    share = F.sum("_occ").cast("decimal(20,0)") / F.count(F.lit(1)).cast("decimal(20,0)")
    return (cells.groupBy("city", "month")
            .agg(_pct_one_decimal(share).alias("occupancy_pct"),
                 F.count(F.lit(1)).alias("property_nights")))


def weekend_weekday_occupancy(occ: DataFrame, dim_property: DataFrame,
                              dim_date: DataFrame) -> DataFrame:
    """Occupancy on weekend days against weekdays, per listing."""
    cells = _occupancy_cells(occ, dim_property, dim_date)
    return (cells.groupBy("property_id", "is_weekend")
            .agg((100.0 * F.sum("_occ") / F.count(F.lit(1))).cast("double").alias("occupancy_pct")))


def _revenue_per_version(fct: DataFrame) -> DataFrame:
    """Bookings and unrounded net revenue per listing version.

    Aggregating before the join combines a hot listing's facts map-side, so
    the join sees one row per version instead of every booking.
    """
    return (fct.filter(F.col("property_key").isNotNull())
            .groupBy("property_key")
            .agg(F.count("booking_id").alias("bookings"), F.sum("net_revenue").alias("_net")))


def rate_history(dim_property: DataFrame, fct: DataFrame) -> DataFrame:
    """Bookings and net revenue per listing rate version; versions without bookings stay."""
    per_version = _revenue_per_version(fct)
    return (dim_property.select("property_key", "property_id", "nightly_rate",
                                "valid_from", "valid_to")
            .join(per_version, "property_key", "left")
            .select("property_id", "nightly_rate",
                    F.to_date("valid_from").alias("valid_from"),
                    F.to_date("valid_to").alias("valid_to"),
                    F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
                    F.round(F.col("_net"), 2).cast("decimal(22,2)").alias("net_revenue"))
            .orderBy("property_id", "valid_from"))


def revenue_rank_by_city(fct: DataFrame, dim_property: DataFrame, top: int = 10) -> DataFrame:
    """Top listings by net revenue in each city (city of the current version)."""
    per_version = _revenue_per_version(_occupying(fct))
    revenue = (per_version.join(dim_property.select("property_key", "property_id"), "property_key")
               .groupBy("property_id").agg(money_sum("_net").alias("net_revenue")))
    cities = current_versions(dim_property).select("property_id", "city")
    order = [F.col("net_revenue").desc_nulls_last(), F.col("property_id")]
    ranked = top_k_per_group(revenue.join(cities, "property_id"), ["city"], order, top,
                             spread_by="property_id")
    return ranked.select("city", "rank", "property_id", "net_revenue")
