"""Report jobs over the marts, each taking ``(spark, source_dir)``.

With ``root``, the first three reports read the marts that ``warehouse_named_tables``
last stored there, and nothing else. Without it they compute what they need from
the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.jobs.context import Warehouse
from innkeep.plans import reports as r
from innkeep.session import new_run_dir
from innkeep.sources.publish import published_path


def _stored_marts(spark: SparkSession, source_dir: str, root: str, *names: str) -> Warehouse:
    wh = Warehouse(spark, source_dir)
    folder = published_path(spark, root, "named-tables")
    if folder is None:
        raise ValueError(f"no stored marts below {root}")
    wh.read_stored(folder, *names)
    return wh


def report_channel_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Net revenue and bookings per channel, confirmed and completed bookings."""
    if root:
        wh = _stored_marts(spark, source_dir, root, "fct_bookings", "dim_channel")
        return r.channel_revenue(wh.fct_bookings, wh.dim_channel)
    wh = Warehouse(spark, source_dir)
    return r.channel_revenue(wh.channel_bookings, wh.dim_channel)


def _occupancy_marts(spark: SparkSession, source_dir: str, root: str | None) -> Warehouse:
    if root:
        return _stored_marts(spark, source_dir, root, "fct_occupancy_daily", "dim_property", "dim_date")
    wh = Warehouse(spark, source_dir)
    # Both the calendar's bounds and its cells come from the occupied nights.
    wh.store(new_run_dir(spark, "occupancy"), "occupied_nights", "dim_property")
    return wh


def report_monthly_occupancy(spark: SparkSession, source_dir: str,
                             root: str | None = None) -> DataFrame:
    """Occupancy percentage per listing and month."""
    wh = _occupancy_marts(spark, source_dir, root)
    return r.monthly_occupancy(wh.fct_occupancy_daily, wh.dim_property, wh.dim_date)


def report_top_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five listing-months with the highest occupancy."""
    return r.top_occupancy(report_monthly_occupancy(spark, source_dir), 5)


def report_rate_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bookings and net revenue per listing rate version."""
    wh = (_stored_marts(spark, source_dir, root, "fct_bookings", "dim_property") if root
          else Warehouse(spark, source_dir))
    return r.rate_history(wh.dim_property, wh.fct_bookings)


def report_rate_history_for(spark: SparkSession, source_dir: str,
                            property_id: str = "PRP0000000000") -> DataFrame:
    """Rate-version history of one listing."""
    wh = Warehouse(spark, source_dir)
    one = wh.dim_property.filter(F.col("property_id") == property_id)
    bookings = wh.enriched.filter(F.col("property_id") == property_id)
    return r.rate_history(one, wh.fct_bookings_from(bookings))


def channel_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, gross and net revenue per channel and check-in month."""
    wh = Warehouse(spark, source_dir)
    return r.channel_revenue_by_month(wh.fct_bookings, wh.dim_channel, wh.dim_date)


def cancellation_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of bookings cancelled per channel."""
    wh = Warehouse(spark, source_dir)
    return r.cancellation_rate(wh.channel_bookings, wh.dim_channel)


def occupancy_by_city_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy rate per city and month."""
    wh = _occupancy_marts(spark, source_dir, None)
    return r.occupancy_by_city_month(wh.fct_occupancy_daily, wh.dim_property, wh.dim_date)


def weekend_weekday_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend against weekday occupancy per listing."""
    wh = _occupancy_marts(spark, source_dir, None)
    return r.weekend_weekday_occupancy(wh.fct_occupancy_daily, wh.dim_property, wh.dim_date)


def property_revenue_rank_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten listings by net revenue in each city."""
    wh = Warehouse(spark, source_dir)
    return r.revenue_rank_by_city(wh.fct_bookings, wh.dim_property, 10)
