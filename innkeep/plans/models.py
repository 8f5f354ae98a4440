"""The rental star schema: enriched bookings, four dimensions and two facts.

Every function maps DataFrames to a DataFrame; nothing here reads or writes
storage. Joins carry no broadcast hints: the channel, fee and calendar tables
come straight from small files, so Spark's size estimate picks a broadcast
join for them, and AQE converts any other join whose side turns out small at
runtime. Guests and listings grow with the data and are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.dates import (
    CALENDAR_END, CALENDAR_START, OCCUPANCY_WINDOW, calendar_date_key, date_key,
    day_of_week_sunday0, ntz,
)
from innkeep.functions.keys import surrogate_key
from innkeep.functions.money import channel_fee, net_of_fee
from innkeep.operators.dedupe import latest_per_key
from innkeep.operators.history import (
    backdate_first_version, current_versions, join_as_of, replay_snapshots, version_flags,
)
from innkeep.operators.temporal import (
    bounds, collapse_min, date_spine, dense_cells, dense_grid, expand_days,
)
from innkeep.plans.staging import (
    TRACKED_PROPERTY_COLUMNS, stg_channels, stg_guests, staged_extracts,
)

# Time of the run over the current listing table, after the stored extracts.
CURRENT_EXTRACT_TS = dt.datetime(2026, 7, 1)
# Booking statuses that occupy a listing.
OCCUPYING_STATUSES = ["confirmed", "completed"]
# Booking statuses the warehouse accepts.
ACCEPTED_STATUSES = ["confirmed", "completed", "cancelled", "pending"]

ENRICHED_COLUMNS = [
    "booking_id", "property_id", "guest_id", "channel_code", "booking_status",
    "check_in_date", "check_out_date", "nights", "gross_amount", "fee_rate",
    "channel_fee", "net_revenue", "updated_at",
]
FACT_COLUMNS = [
    "booking_key", "property_key", "channel_key", "guest_key", "check_in_date_key",
    "booking_id", "booking_status", "nights", "gross_amount", "channel_fee",
    "net_revenue", "updated_at",
]
HISTORY_COLUMNS = [
    "property_id", "property_name", "status", "nightly_rate", "city", "bedrooms",
    "created_at", "updated_at", "valid_from", "valid_to", "is_deleted",
]
DIM_PROPERTY_COLUMNS = [
    "property_key", "property_id", "property_name", "status", "nightly_rate", "city",
    "bedrooms", "valid_from", "valid_to", "is_current", "is_deleted",
]


def with_fee_rate(bookings: DataFrame, fees: DataFrame) -> DataFrame:
    """Attach ``fee_rate`` by exact ``channel_code``; 0.0000 when there is none."""
    rates = fees.select("channel_code", F.col("fee_rate").alias("_rate"))
    return (bookings.join(rates, "channel_code", "left")
            .withColumn("fee_rate", F.coalesce(F.col("_rate"), F.lit(0).cast("decimal(5,4)"))
                        .cast("decimal(5,4)"))
            .drop("_rate"))


def bookings_enriched(current: DataFrame, fees: DataFrame) -> DataFrame:
    """Stay length, fee rate, channel fee and net revenue per booking."""
    return (with_fee_rate(current, fees)
            .withColumn("nights", F.datediff("check_out_date", "check_in_date").cast("int"))
            .withColumn("channel_fee", channel_fee("gross_amount", "fee_rate"))
            .withColumn("net_revenue", net_of_fee("gross_amount", "fee_rate"))
            .select(*ENRICHED_COLUMNS))


def dim_channel(raw_channels: DataFrame, fees: DataFrame) -> DataFrame:
    """Channel dimension: hashed key, lower-case code, name and fee rate."""
    return (with_fee_rate(stg_channels(raw_channels), fees)
            .select(surrogate_key("channel_code").alias("channel_key"),
                    "channel_code", "channel_name", "fee_rate"))


def dim_guest(raw_guests: DataFrame) -> DataFrame:
    """Guest dimension: one row per guest, the latest ``created_at`` winning."""
    latest = latest_per_key(stg_guests(raw_guests), ["guest_id"], ["created_at"],
                            what="guest rows")
    return latest.select(surrogate_key("guest_id").alias("guest_key"), "guest_id",
                         "full_name", "email", "country")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension over ``[start, end)`` with integer key, parts and weekend flag."""
    d = F.col("calendar_date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        day_of_week_sunday0(d).alias("day_of_week"),
        day_of_week_sunday0(d).isin(0, 6).alias("is_weekend"))


def property_history(extracts: DataFrame, raw_properties: DataFrame | None,
                     current_ts: dt.datetime = CURRENT_EXTRACT_TS) -> DataFrame:
    """Listing history from replaying every stored extract, then the current table.

    ``extracts`` carries ``extract_ts``; the current table (if given) is the
    run at ``current_ts``.
    """
    runs = staged_extracts(extracts, "extract_ts")
    if raw_properties is not None:
        current = raw_properties.select(ntz(current_ts).alias("extract_ts"),
                                        *raw_properties.columns)
        runs = runs.unionByName(staged_extracts(current, "extract_ts"))
    return replay_snapshots(runs, "property_id", TRACKED_PROPERTY_COLUMNS, "extract_ts") \
        .select(*HISTORY_COLUMNS)


def dim_property(history: DataFrame) -> DataFrame:
    """Listing dimension: one row per version, first versions backdated to 1900."""
    backdated = backdate_first_version(history, "property_id")
    return (version_flags(backdated)
            .withColumn("property_key", surrogate_key("property_id", "valid_from"))
            .select(*DIM_PROPERTY_COLUMNS))


def booking_dimension_keys(bookings: DataFrame, dim_channel_df: DataFrame,
                           dim_guest_df: DataFrame) -> DataFrame:
    """Channel, guest and check-in date keys; a miss leaves the key NULL, never drops a row."""
    ch = dim_channel_df.select("channel_code", "channel_key")
    gu = dim_guest_df.select("guest_id", "guest_key")
    return (bookings.join(ch, "channel_code", "left")
            .join(gu, "guest_id", "left")
            .withColumn("check_in_date_key", calendar_date_key("check_in_date")))


def booking_property_versions(bookings: DataFrame, dim_property_df: DataFrame,
                              columns=("property_key",)) -> DataFrame:
    """The listing version in force on each booking's check-in date (left join)."""
    return join_as_of(bookings, dim_property_df, "property_id", "check_in_date", list(columns))


def fct_bookings(enriched: DataFrame, dim_property_df: DataFrame, dim_channel_df: DataFrame,
                 dim_guest_df: DataFrame) -> DataFrame:
    """Booking fact: one row per booking, any status, with four dimension keys."""
    with_property = booking_property_versions(enriched, dim_property_df)
    keyed = booking_dimension_keys(with_property, dim_channel_df, dim_guest_df)
    return keyed.withColumn("booking_key", surrogate_key("booking_id")).select(*FACT_COLUMNS)


def occupying_nights(current: DataFrame,
                     window: tuple[dt.date, dt.date] | None = OCCUPANCY_WINDOW) -> DataFrame:
    """One row per confirmed or completed booking and night inside ``window``."""
    stays = current.filter(F.col("booking_status").isin(*OCCUPYING_STATUSES))
    return (expand_days(stays, "check_in_date", "check_out_date", "night", clip=window)
            .select("booking_id", "property_id", "night"))


def occupied_nights(expanded: DataFrame) -> DataFrame:
    """One row per listing and night; the smallest booking id wins an overlap."""
    return (collapse_min(expanded, ["property_id", "night"], "booking_id")
            .withColumnRenamed("night", "occupied_date")
            .select("property_id", "occupied_date", "booking_id"))


def _listing_days(dim_property_df: DataFrame, first: Column, last: Column) -> DataFrame:
    listings = current_versions(dim_property_df).select("property_key", "property_id")
    return (dense_grid(listings, first, last, "calendar_date")
            .withColumn("date_key", date_key("calendar_date")))


def property_date_grid(dim_property_df: DataFrame, occupied: DataFrame) -> DataFrame:
    """Every current listing on every date between the first and last occupied night."""
    return _listing_days(dim_property_df, *bounds(occupied, "occupied_date"))


def fct_occupancy_between(dim_property_df: DataFrame, occupied: DataFrame, first: Column,
                          last: Column) -> DataFrame:
    """Dense daily occupancy from ``first`` to ``last``: each cell occupied (with its booking) or vacant."""
    # A listing meets its sold nights as one row and makes its days afterwards, so the
    # grid, by far the largest table here, is neither shuffled nor sent to every executor.
    listings = current_versions(dim_property_df).select("property_key", "property_id")
    sold = (occupied.groupBy("property_id")
            .agg(F.collect_list(F.struct(F.col("occupied_date").alias("day"), "booking_id")).alias("sold")))
    return (dense_cells(listings.join(sold, "property_id", "left"), first, last, "sold", "day")
            .withColumn("date_key", date_key("day"))
            .select(surrogate_key("property_key", "date_key").alias("occupancy_key"),
                    "property_key", "date_key",
                    F.col("booking_id").isNotNull().alias("is_occupied"), "booking_id"))


def fct_occupancy_daily(dim_property_df: DataFrame, occupied: DataFrame) -> DataFrame:
    """Dense daily occupancy between the first and the last occupied night."""
    return fct_occupancy_between(dim_property_df, occupied, *bounds(occupied, "occupied_date"))
