"""The warehouse's data tests and data-quality reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import hours_between, month_label, ntz
from innkeep.operators.contracts import (
    null_counts, orphans, repeated_values, table_audit, unexpected_values, unknown_keys, violations,
)
from innkeep.plans.models import ACCEPTED_STATUSES
from innkeep.sources.schemas import BOOKING_COLUMNS

# Each checked relationship of staged bookings: (name, child column, parent table, parent column).
BOOKING_RELATIONSHIPS = [
    ("property", "property_id", "raw_properties", "property_id"),
    ("guest", "guest_id", "raw_guests", "guest_id"),
    ("channel", "channel_code", "raw_channels", "channel_code"),
]
# Reasons a staged booking is quarantined, in the order they are reported.
QUARANTINE_REASONS = ["bad_dates", "bad_status", "negative_gross", "null_channel",
                      "null_guest", "null_property"]


def booking_parents(raw: dict) -> dict:
    """Parent key tables of the booking relationships (channel codes lower-cased)."""
    return {
        "property": raw["raw_properties"].select("property_id"),
        "guest": raw["raw_guests"].select("guest_id"),
        "channel": raw["raw_channels"].select(F.lower("channel_code").alias("channel_code")),
    }


def relationship_orphans(stg: DataFrame, parents: dict) -> DataFrame:
    """``relationship, value, occurrences`` for foreign keys with no parent row."""
    out = None
    for name, col, _, field in BOOKING_RELATIONSHIPS:
        o = orphans(stg, col, parents[name], field).select(
            F.lit(name).alias("relationship"), "value", "occurrences")
        out = o if out is None else out.unionByName(o)
    return out


def orphan_references_by_month(current: DataFrame, parents: dict) -> DataFrame:
    """Bookings with an orphaned reference, by kind and check-in month."""
    out = None
    for name, col, _, field in BOOKING_RELATIONSHIPS:
        o = (orphans(current, col, parents[name], field,
                     by=[month_label("check_in_date").alias("month")])
             .groupBy("month").agg(F.sum("occurrences").cast("bigint").alias("bookings"))
             .select(F.lit(name).alias("relationship"), "month", "bookings"))
        out = o if out is None else out.unionByName(o)
    return out


def quarantine_reasons(current: DataFrame) -> DataFrame:
    """Current bookings with ``reasons``: the sorted validation failures (empty if clean)."""
    checks = {
        "null_property": F.col("property_id").isNull(),
        "null_guest": F.col("guest_id").isNull(),
        "null_channel": F.col("channel_code").isNull(),
        "bad_status": F.col("booking_status").isNotNull()
        & ~F.col("booking_status").isin(*ACCEPTED_STATUSES),
        "bad_dates": F.coalesce(F.col("check_out_date") <= F.col("check_in_date"), F.lit(False)),
        "negative_gross": F.coalesce(F.col("gross_amount") < 0, F.lit(False)),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]),
                       lambda x: x.isNotNull())
    return current.withColumn("reasons", F.array_sort(reasons))


def duplicate_booking_rows(raw: DataFrame) -> DataFrame:
    """Booking ids sent more than once: copies, distinct versions, conflicting."""
    # One shuffle on booking_id serves both groupings below.
    by_id = raw.repartition("booking_id")
    versions = by_id.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("booking_id")
            .agg(F.sum("_n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_versions"))
            .filter(F.col("copies") > 1)
            .withColumn("conflicting", F.col("distinct_versions") > 1))


def guest_duplicate_records(raw_guests: DataFrame) -> DataFrame:
    """Guest ids with more than one distinct record, and their distinct emails."""
    by_id = raw_guests.repartition("guest_id")
    distinct_rows = by_id.groupBy(*raw_guests.columns).count()
    return (distinct_rows.groupBy("guest_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("versions"),
                 F.array_sort(F.collect_set(F.lower("email"))).alias("emails"))
            .filter(F.col("versions") > 1))


def feed_duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Feed rows delivered more than once with identical booking columns."""
    return (feed.groupBy(*BOOKING_COLUMNS)
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("feed_offset").alias("first_offset"))
            .filter(F.col("deliveries") > 1)
            .select("booking_id", "updated_at", "deliveries", "first_offset"))


def fee_rounding_discrepancies(enriched: DataFrame) -> DataFrame:
    """Bookings whose separately rounded fee and net do not add up to the gross."""
    diff = (F.col("channel_fee") + F.col("net_revenue") - F.col("gross_amount")).cast("decimal(13,2)")
    return (enriched.filter(F.col("gross_amount").isNotNull())
            .withColumn("diff", diff).filter(F.col("diff") != 0)
            .select("booking_id", "gross_amount", "channel_fee", "net_revenue", "diff"))


def freshness(df: DataFrame, table_name: str, column: str, as_of: dt.datetime,
              warn_hours: float = 12, error_hours: float = 24) -> DataFrame:
    """Age of the newest ``column`` value: pass, warn after ``warn_hours``, error after ``error_hours``.

    An empty table, or one with only NULLs, is an error.
    """
    newest = df.agg(F.max(column).alias("max_loaded_at"))
    age = hours_between(ntz(as_of), F.col("max_loaded_at"))
    status = (F.when(F.col("age_hours").isNull(), "error")
              .when(F.col("age_hours") <= warn_hours, "pass")
              .when(F.col("age_hours") <= error_hours, "warn").otherwise("error"))
    return (newest.select(F.lit(table_name).alias("table_name"), "max_loaded_at",
                          age.alias("age_hours"))
            .withColumn("status", status))


def not_null_checks(raw: dict, stg: DataFrame) -> DataFrame:
    """Null counts for every column that must be filled."""
    return (null_counts(raw["raw_bookings"], "raw_bookings", ["booking_id"])
            .unionByName(null_counts(raw["raw_properties"], "raw_properties", ["property_id"]))
            .unionByName(null_counts(raw["raw_guests"], "raw_guests", ["guest_id"]))
            .unionByName(null_counts(raw["raw_channels"], "raw_channels", ["channel_code"]))
            .unionByName(null_counts(stg, "stg_bookings",
                                     ["booking_id", "property_id", "channel_code"])))


UNIQUE_SOURCE_COLUMNS = [("raw_bookings", "booking_id"), ("raw_properties", "property_id"),
                         ("raw_guests", "guest_id"), ("raw_channels", "channel_code")]


def unique_checks(raw: dict) -> DataFrame:
    """Repeated natural keys in the four source tables."""
    out = None
    for table, col in UNIQUE_SOURCE_COLUMNS:
        r = repeated_values(raw[table], col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("value").cast("string"), "occurrences")
        out = r if out is None else out.unionByName(r)
    return out


def stay_date_violations(stg: DataFrame) -> DataFrame:
    return violations(stg, F.col("check_out_date") <= F.col("check_in_date"),
                      ["booking_id", "check_in_date", "check_out_date"])


def net_revenue_violations(fct: DataFrame) -> DataFrame:
    return violations(fct, F.col("net_revenue") < 0, ["booking_id", "net_revenue"])


def accepted_status_violations(stg: DataFrame) -> DataFrame:
    return unexpected_values(stg, "booking_status", ACCEPTED_STATUSES)


def booking_fact_rules() -> dict[str, Column]:
    """Checks of the booking fact that look at one row at a time: when a row breaks them."""
    return {
        "booking_key_not_null": F.col("booking_key").isNull(),
        "booking_id_not_null": F.col("booking_id").isNull(),
        "status_accepted": ~F.col("booking_status").isin(*ACCEPTED_STATUSES),
        "net_revenue_non_negative": F.col("net_revenue") < 0,
    }


def booking_fact_audit(fct: DataFrame, dims: dict[str, DataFrame], prefix: str = "",
                       rules: dict[str, Column] | None = None) -> DataFrame:
    """``check_name, violations`` of all checks of the booking fact.

    Pass ``rules={}`` if the checks of single rows were counted already.
    """
    rules = {f"{prefix}{name}": broken
             for name, broken in (booking_fact_rules() if rules is None else rules).items()}
    return (table_audit(fct, rules, (f"{prefix}booking_id_unique", "booking_id"))
            .unionByName(table_audit(fct, {}, (f"{prefix}booking_key_unique", "booking_key")))
            .unionByName(unknown_keys(fct, {
                f"{prefix}property_key_known": ("property_key", dims["dim_property"], "property_key"),
                f"{prefix}channel_key_known": ("channel_key", dims["dim_channel"], "channel_key"),
                f"{prefix}guest_key_known": ("guest_key", dims["dim_guest"], "guest_key"),
                f"{prefix}date_key_known": ("check_in_date_key", dims["dim_date"], "date_key"),
            })))


# Per table, the columns that must be filled. The first ones must not repeat either.
FILLED = {
    "raw_bookings": ["booking_id"], "raw_properties": ["property_id"],
    "raw_guests": ["guest_id"], "raw_channels": ["channel_code"],
    "stg_bookings": ["booking_id", "property_id", "channel_code"],
    "stg_properties": ["property_id"], "stg_guests": ["guest_id"], "stg_channels": ["channel_code"],
    "int_bookings_enriched": ["booking_id"],
    "dim_property": ["property_key", "property_id"], "dim_channel": ["channel_key", "channel_code"],
    "dim_guest": ["guest_key"], "dim_date": ["date_key"], "fct_occupancy_daily": ["occupancy_key"],
}


def warehouse_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """``check_name, violations`` of every data test, from the sources to the marts.

    ``violations`` counts rows. One scan per table serves all tests that look at
    single rows and the test of its key.
    """
    out = []
    for table, columns in FILLED.items():
        rules = {f"not_null:{table}.{c}": F.col(c).isNull() for c in columns}
        if table == "stg_bookings":
            rules["accepted_values:stg_bookings.booking_status"] = \
                ~F.col("booking_status").isin(*ACCEPTED_STATUSES)
            rules["assert_checkout_after_checkin"] = F.col("check_out_date") <= F.col("check_in_date")
        out.append(table_audit(tables[table], rules, (f"unique:{table}.{columns[0]}", columns[0])))
    out.append(table_audit(tables["dim_channel"], {}, ("unique:dim_channel.channel_code", "channel_code")))
    out.append(booking_fact_audit(tables["fct_bookings"], tables, "fct_bookings:"))
    out.append(unknown_keys(tables["fct_occupancy_daily"], {
        "relationships:fct_occupancy_daily.property_key":
            ("property_key", tables["dim_property"], "property_key"),
        "relationships:fct_occupancy_daily.date_key": ("date_key", tables["dim_date"], "date_key"),
    }))
    return reduce(DataFrame.unionByName, out)
