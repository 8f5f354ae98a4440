"""Staging: rename, case-fold and type the raw tables. No trimming, filtering or dedupe.

Also the reduction of raw bookings to the latest known state of each booking,
which every booking model starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.dedupe import latest_per_key, unique_rows_per_key

STAGED_BOOKING_COLUMNS = [
    "booking_id", "property_id", "guest_id", "channel_code", "booking_status",
    "check_in_date", "check_out_date", "gross_amount", "currency", "created_at", "updated_at",
]
STAGED_PROPERTY_COLUMNS = [
    "property_id", "property_name", "status", "nightly_rate", "city", "bedrooms",
    "created_at", "updated_at",
]
# Attributes whose change opens a new listing version.
TRACKED_PROPERTY_COLUMNS = ["property_name", "status", "nightly_rate", "city", "bedrooms"]


def stg_bookings(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Booking rows with channel and status lower-cased, currency upper-cased, dates renamed.

    ``keep`` names extra columns (for example a feed offset) to carry along first.
    """
    return raw.select(
        *[F.col(c) for c in keep],
        F.col("booking_id").cast("string"),
        F.col("property_id").cast("string"),
        F.col("guest_id").cast("string"),
        F.lower("channel").alias("channel_code"),
        F.lower("status").alias("booking_status"),
        F.col("check_in").cast("date").alias("check_in_date"),
        F.col("check_out").cast("date").alias("check_out_date"),
        F.col("gross_amount").cast("decimal(12,2)"),
        F.upper("currency").alias("currency"),
        F.col("created_at").cast("timestamp_ntz"),
        F.col("updated_at").cast("timestamp_ntz"),
    )


def _listing_columns() -> list:
    return [
        F.col("property_id").cast("string"),
        F.col("name").alias("property_name"),
        F.lower("status").alias("status"),
        F.col("nightly_rate").cast("decimal(12,2)"),
        F.col("city"),
        F.col("bedrooms").cast("int"),
        F.col("created_at").cast("timestamp_ntz"),
        F.col("updated_at").cast("timestamp_ntz"),
    ]


def stg_properties(raw: DataFrame) -> DataFrame:
    """Listing rows with ``name`` renamed ``property_name`` and status lower-cased."""
    return raw.select(*_listing_columns())


def stg_guests(raw: DataFrame) -> DataFrame:
    """Guest rows with email lower-cased and country upper-cased."""
    return raw.select(
        F.col("guest_id").cast("string"),
        F.col("full_name"),
        F.lower("email").alias("email"),
        F.upper("country").alias("country"),
        F.col("created_at").cast("timestamp_ntz"),
    )


def stg_channels(raw: DataFrame) -> DataFrame:
    """Channel rows with the code lower-cased."""
    return raw.select(F.lower("channel_code").alias("channel_code"), F.col("channel_name"))


def latest_bookings(staged: DataFrame) -> DataFrame:
    """One row per ``booking_id``: the greatest ``updated_at`` (NULL lowest).

    Exact repeats count once; two different rows tying on ``updated_at``
    fail the job.
    """
    return latest_per_key(staged, ["booking_id"], ["updated_at"], what="booking rows")


def states_with_feed(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per booking from its ``known`` state and staged feed rows (with ``feed_offset``).

    The greatest ``updated_at`` wins, NULL lowest. On a tie feed rows beat the
    known state, and the greatest offset wins among them. ``feed_offset`` is NULL
    for states that come from ``known``.
    """
    known = known.withColumn("feed_offset", F.lit(None).cast("bigint"))
    others = [c for c in STAGED_BOOKING_COLUMNS if c not in ("booking_id", "updated_at")]
    # Structs compare field by field with NULL lowest.
    newest = F.max(F.struct("updated_at", "feed_offset", *others)).alias("_s")
    # Known states lie by booking already. With the feed dealt out alike, they need not travel again.
    return (arrived.repartition("booking_id").unionByName(known).groupBy("booking_id").agg(newest)
            .select("booking_id", "_s.feed_offset",
                    *[F.col(f"_s.{c}") for c in STAGED_BOOKING_COLUMNS if c != "booking_id"]))


def current_bookings(raw_bookings: DataFrame) -> DataFrame:
    """Staged raw bookings reduced to the latest state of each booking."""
    return latest_bookings(stg_bookings(raw_bookings))


def staged_listings(raw: DataFrame) -> DataFrame:
    """Staged listings of one extract with exact repeats dropped.

    Two different rows for one ``property_id`` fail the job.
    """
    return unique_rows_per_key(stg_properties(raw), ["property_id"], what="listing rows")


def staged_extracts(extracts: DataFrame, run_col: str = "extract_ts") -> DataFrame:
    """Several stacked listing extracts, staged, with ``run_col`` kept first."""
    return extracts.select(F.col(run_col), *_listing_columns())
