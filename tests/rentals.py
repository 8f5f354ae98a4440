"""A small warehouse source whose numbers can be worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

from innkeep.sources.schemas import RAW_TABLE_DDL
from innkeep.sources.tables import table_path

EXTRACTS = [dt.datetime(2025, 1, 5, 6), dt.datetime(2025, 4, 1, 6)]
CREATED = dt.datetime(2024, 1, 1)


def listing(id, rate, city, beds=2):
    return (id, f"Home {id}", "Active", D(rate), city, beds, CREATED, CREATED)


def booking(id, home, channel, status, check_in, nights, gross, updated, guest="g1"):
    first = dt.date.fromisoformat(check_in)
    return (id, home, guest, channel, status, first, first + dt.timedelta(days=nights), D(gross),
            "usd", CREATED, dt.datetime.fromisoformat(updated))


def tables():
    """The seven raw tables by name, as lists of rows."""
    p1, p1_dearer = listing("p1", "100.00", "Oslo"), listing("p1", "120.00", "Oslo")
    p2, p3 = listing("p2", "80.00", "Oslo"), listing("p3", "50.00", "Rome")
    p4, p5 = listing("p4", "60.00", "Rome"), listing("p5", "70.00", "Rome")
    bookings = [
        # Friday to Monday at the old rate, two nights in May at the new one.
        booking("b1", "p1", "Nestly", "Confirmed", "2025-03-07", 3, "300.00", "2025-01-10"),
        booking("b2", "p1", "direct", "completed", "2025-05-01", 2, "240.00", "2026-06-10"),
        booking("b3", "p2", "direct", "cancelled", "2025-03-01", 3, "100.00", "2025-02-01"),
        booking("b4", "p2", "direct", "confirmed", "2025-03-10", 2, "160.00", "2026-06-30", "g2"),
    ]
    feed = [
        (1, 1, dt.datetime(2026, 7, 1, 9),
         *booking("b4", "p2", "direct", "Cancelled", "2025-03-10", 2, "160.00", "2026-07-01", "g2")),
        (2, 1, dt.datetime(2026, 7, 1, 10),
         *booking("b5", "p2", "direct", "confirmed", "2026-07-10", 2, "200.00", "2026-07-01", "g2")),
        # A late row: it changes a booking a month before it arrives.
        (3, 2, dt.datetime(2026, 7, 2, 9),
         *booking("b1", "p1", "nestly", "confirmed", "2025-03-07", 3, "330.00", "2026-06-01")),
        # A booking that must be set aside: it ends before it begins.
        (4, 2, dt.datetime(2026, 7, 2, 10),
         *booking("b6", "p2", "direct", "confirmed", "2026-08-10", -2, "90.00", "2026-07-02", "g2")),
    ]
    return {
        "raw_bookings": bookings,
        "booking_feed": feed,
        # p4 leaves after the first extract and comes back, p5 leaves after the second.
        "raw_properties": [p1_dearer, p2, p3, p4],
        "property_extracts": [(EXTRACTS[0], *p) for p in (p1, p2, p3, p4, p5)]
        + [(EXTRACTS[1], *p) for p in (p1_dearer, p2, p3, p5)],
        "raw_guests": [("g1", "Ada Example", "A@example.org", "no", CREATED),
                       ("g2", "Bo Example", None, "it", CREATED)],
        "raw_channels": [("Nestly", "Nestly"), ("direct", "Direct")],
        "channel_fee_rates": [("nestly", D("0.1000"))],
    }


def write_source(spark, folder, **changed):
    """Write the tables below ``folder``, with the ``changed`` ones instead; returns the folder."""
    for name, rows in {**tables(), **changed}.items():
        spark.createDataFrame(rows, RAW_TABLE_DDL[name]).coalesce(1).write.parquet(
            table_path(str(folder), name))
    return str(folder)
