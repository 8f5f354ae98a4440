"""Lazily built models over one folder of raw tables.

A job creates one ``Warehouse`` and asks it for the models it needs; each
model is defined once and shared, so a plan that uses, say, the current
bookings twice carries one definition and Spark can reuse its exchange.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from innkeep.plans import models as m
from innkeep.plans import staging as st
from innkeep.sources.schemas import raw_schema
from innkeep.sources.tables import read_raw, read_seed, table_path, write_table


DIMENSIONS = ("dim_property", "dim_channel", "dim_guest", "dim_date")


class Warehouse:
    """Raw tables under ``source_dir`` and the models derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @cached_property
    def fees(self) -> DataFrame:
        return read_seed(self.spark, table_path(self.source_dir, "channel_fee_rates"),
                         raw_schema("channel_fee_rates"))

    @cached_property
    def stg_bookings(self) -> DataFrame:
        return st.stg_bookings(self.raw("raw_bookings"))

    @cached_property
    def current_bookings(self) -> DataFrame:
        return st.latest_bookings(self.stg_bookings)

    @cached_property
    def enriched(self) -> DataFrame:
        return m.bookings_enriched(self.current_bookings, self.fees)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return m.dim_channel(self.raw("raw_channels"), self.fees)

    @cached_property
    def dim_guest(self) -> DataFrame:
        return m.dim_guest(self.raw("raw_guests"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return m.dim_date(self.spark)

    @cached_property
    def property_history(self) -> DataFrame:
        return m.property_history(self.raw("property_extracts"), self.raw("raw_properties"))

    @cached_property
    def dim_property(self) -> DataFrame:
        return m.dim_property(self.property_history)

    def store(self, folder: str, *names: str) -> None:
        """Write the models ``names`` once and read them back from then on."""
        for name in names:
            self.__dict__[name] = write_table(getattr(self, name), f"{folder}/{name}")

    def store_bookings(self, folder: str) -> None:
        """Write the enriched bookings once; stay nights are then made from them as well.

        They are the current bookings with more columns, so the raw bookings need
        not be reduced to their latest states a second time.
        """
        self.store(folder, "enriched")
        self.__dict__["expanded_nights"] = m.occupying_nights(self.enriched)

    def store_dimensions(self, folder: str) -> None:
        """Write the four dimensions once and read them back from then on.

        Jobs that build facts repeatedly (one incremental load per batch)
        then join against stored tables instead of recomputing the listing
        history every time.
        """
        self.store(folder, *DIMENSIONS)

    def read_stored(self, folder: str, *names: str) -> None:
        """Use the models ``names`` that ``store`` left in ``folder``."""
        for name in names:
            self.__dict__[name] = self.spark.read.parquet(f"{folder}/{name}")

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSIONS}

    def fct_bookings_from(self, enriched: DataFrame) -> DataFrame:
        return m.fct_bookings(enriched, self.dim_property, self.dim_channel, self.dim_guest)

    @cached_property
    def fct_bookings(self) -> DataFrame:
        return self.fct_bookings_from(self.enriched)

    @cached_property
    def channel_bookings(self) -> DataFrame:
        """Bookings with their channel key only, for reports that need no listing and no guest."""
        keys = self.dim_channel.select("channel_code", "channel_key")
        return self.enriched.join(keys, "channel_code", "left")

    @cached_property
    def expanded_nights(self) -> DataFrame:
        return m.occupying_nights(self.current_bookings)

    @cached_property
    def occupied_nights(self) -> DataFrame:
        return m.occupied_nights(self.expanded_nights)

    @cached_property
    def fct_occupancy_daily(self) -> DataFrame:
        return m.fct_occupancy_daily(self.dim_property, self.occupied_nights)
