"""Declared schemas of the raw source tables.

Nothing is inferred: every reader checks the file against these before it
reads a row, so a renamed or retyped column fails the load.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

BOOKING_COLUMNS_DDL = (
    "booking_id string, property_id string, guest_id string, channel string, "
    "status string, check_in date, check_out date, gross_amount decimal(12,2), "
    "currency string, created_at timestamp_ntz, updated_at timestamp_ntz"
)

PROPERTY_COLUMNS_DDL = (
    "property_id string, name string, status string, nightly_rate decimal(12,2), "
    "city string, bedrooms int, created_at timestamp_ntz, updated_at timestamp_ntz"
)

RAW_TABLE_DDL = {
    "raw_bookings": BOOKING_COLUMNS_DDL,
    "booking_feed": "feed_offset bigint, batch_id int, received_at timestamp_ntz, "
                    + BOOKING_COLUMNS_DDL,
    "raw_properties": PROPERTY_COLUMNS_DDL,
    "property_extracts": "extract_ts timestamp_ntz, " + PROPERTY_COLUMNS_DDL,
    "raw_guests": "guest_id string, full_name string, email string, country string, "
                  "created_at timestamp_ntz",
    "raw_channels": "channel_code string, channel_name string",
    "channel_fee_rates": "channel_code string, fee_rate decimal(5,4)",
}

# Bookings of earlier seasons. The archive is read where it is and never landed.
CLOSED_BOOKINGS_DDL = (
    "closed_id bigint, property_id string, guest_id string, channel string, rate_plan string, "
    "party_size int, check_in date, check_out date, gross_amount decimal(12,2), status string, "
    "created_at timestamp_ntz, cancelled_at timestamp_ntz"
)

# Booking columns as they appear in every booking-shaped table (raw and feed).
BOOKING_COLUMNS = [c.split()[0] for c in BOOKING_COLUMNS_DDL.split(", ")]
PROPERTY_COLUMNS = [c.split()[0] for c in PROPERTY_COLUMNS_DDL.split(", ")]


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(CLOSED_BOOKINGS_DDL if name == "closed_bookings" else RAW_TABLE_DDL[name])
