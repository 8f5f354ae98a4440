"""Calendar expressions shared by the date dimension and the facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date dimension spans these days, the end excluded.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 1, 1)

# Occupied nights are reported inside this window, the end excluded.
OCCUPANCY_WINDOW = (dt.date(2024, 1, 1), dt.date(2027, 1, 1))

# Validity bounds of type-2 versions: the backdated start of a first version
# and the end of an open one.
BEGINNING_OF_TIME = dt.datetime(1900, 1, 1)
END_OF_TIME = dt.datetime(9999, 12, 31)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The integer ``yyyymmdd`` of a date."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_date_key(d: Column | str, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> Column:
    """The date key a lookup in the date dimension gives: NULL outside it."""
    d = _c(d)
    return F.when((d >= F.lit(start)) & (d < F.lit(end)), date_key(d))


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` of a date, NULL for NULL."""
    return F.date_format(_c(d), "yyyy-MM")


def day_of_week_sunday0(d: Column | str) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(_c(d)) - 1).cast("int")


def ntz(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal.

    Built from text: Spark reads a datetime object in the machine's time zone.
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Hours from ``earlier`` to ``later`` as a double (negative when reversed)."""
    secs = (F.unix_micros(_c(later).cast("timestamp"))
            - F.unix_micros(_c(earlier).cast("timestamp"))) / 1_000_000.0
    return secs / 3600.0
