"""Jobs that build the staged tables, dimensions and facts.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds the raw
tables as Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.keys import surrogate_key
from innkeep.jobs.context import Warehouse
from innkeep.operators.history import current_versions
from innkeep.plans import models as m
from innkeep.plans import staging as st
from innkeep.session import new_run_dir
from innkeep.sources.publish import candidate_path, publish
from innkeep.sources.tables import write_table


def staged_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw bookings renamed, case-folded and typed; every row kept."""
    return Warehouse(spark, source_dir).stg_bookings


def staged_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current listing table, staged; every row kept."""
    return st.stg_properties(Warehouse(spark, source_dir).raw("raw_properties"))


def staged_guests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guest records, staged; every row kept."""
    return st.stg_guests(Warehouse(spark, source_dir).raw("raw_guests"))


def staged_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channels with lower-case codes."""
    return st.stg_channels(Warehouse(spark, source_dir).raw("raw_channels"))


def fee_rate_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel commission seed, typed; a malformed value fails the load."""
    return Warehouse(spark, source_dir).fees


def current_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest known state of each booking."""
    return Warehouse(spark, source_dir).current_bookings


def bookings_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current bookings with stay length, fee rate, channel fee and net revenue."""
    return Warehouse(spark, source_dir).enriched


def surrogate_key_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hashed keys of every channel, guest and booking, by kind."""
    wh = Warehouse(spark, source_dir)

    def keys(kind: str, values: DataFrame) -> DataFrame:
        col = values.columns[0]
        return (values.filter(F.col(col).isNotNull()).distinct()
                .select(F.lit(kind).alias("kind"), F.col(col).alias("natural_value"),
                        surrogate_key(col).alias("surrogate_key")))

    return (keys("channel", wh.dim_channel.select("channel_code"))
            .unionByName(keys("guest", wh.raw("raw_guests").select("guest_id")))
            .unionByName(keys("booking", wh.raw("raw_bookings").select("booking_id"))))


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel dimension with fee rate and hashed key."""
    return Warehouse(spark, source_dir).dim_channel


def dim_guest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guest dimension, one row per guest."""
    return Warehouse(spark, source_dir).dim_guest


def dim_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing dimension from the replayed type-2 history."""
    return Warehouse(spark, source_dir).dim_property


def current_property_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listing's current, not deleted version."""
    return current_versions(Warehouse(spark, source_dir).dim_property)


def _store_fact(wh: Warehouse, name: str, root: str | None, *needs: str) -> DataFrame:
    """Write the fact ``name`` as the new published version below ``root`` and read it back.

    The models that it ``needs`` are stored first. A join with a stored table
    shuffles both sides, which lets Spark split a listing that holds many of the
    bookings.
    """
    root = root or new_run_dir(wh.spark, "facts")
    version = uuid.uuid4().hex[:12]
    wh.store(f"{root}/inputs/v={version}", *needs)
    path = candidate_path(root, name, version)
    stored = write_table(getattr(wh, name), path)
    publish(wh.spark, root, name, path, version)
    return stored


def fct_bookings(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Booking fact, fully rebuilt from the raw tables and published below ``root``.

    ``read_published(spark, root, "fct_bookings")`` finds it in later runs.
    """
    return _store_fact(Warehouse(spark, source_dir), "fct_bookings", root, "dim_property")


def booking_property_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each booking with the listing version in force on its check-in date."""
    wh = Warehouse(spark, source_dir)
    return (m.booking_property_versions(wh.current_bookings, wh.dim_property,
                                        ("property_key", "nightly_rate", "is_deleted"))
            .select("booking_id", "property_id", "check_in_date", "property_key",
                    "nightly_rate", "is_deleted"))


def booking_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel, guest and date keys per booking; unresolved keys stay NULL."""
    wh = Warehouse(spark, source_dir)
    return (m.booking_dimension_keys(wh.current_bookings, wh.dim_channel, wh.dim_guest)
            .select("booking_id", "channel_key", "guest_key", "check_in_date_key"))


def stay_nights_expanded(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per occupying booking and night inside the reporting window."""
    return Warehouse(spark, source_dir).expanded_nights


def occupied_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per listing and occupied night with the winning booking."""
    return Warehouse(spark, source_dir).occupied_nights


def occupancy_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first and last occupied night over all listings."""
    occ = Warehouse(spark, source_dir).occupied_nights
    return occ.agg(F.min("occupied_date").alias("first_night"),
                   F.max("occupied_date").alias("last_night"))


def property_date_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current listing on every date between the occupancy bounds."""
    wh = Warehouse(spark, source_dir)
    return (m.property_date_grid(wh.dim_property, wh.occupied_nights)
            .select("property_key", "property_id", "date_key"))


def fct_occupancy_daily(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Dense daily occupancy fact, published below ``root``."""
    return _store_fact(Warehouse(spark, source_dir), "fct_occupancy_daily", root,
                       "dim_property", "occupied_nights")
