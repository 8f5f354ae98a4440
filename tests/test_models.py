"""Hand-built cases for enrichment, keys, calendar, occupancy and conflicts."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from innkeep.functions.dates import ntz
from innkeep.functions.keys import surrogate_key
from innkeep.operators.dedupe import latest_per_key
from innkeep.operators.history import version_flags
from innkeep.plans import models as m
from innkeep.plans import reports as r
from innkeep.plans import staging as st
from innkeep.sources.schemas import raw_schema

FEES = [("airbnb", D("0.1500")), ("direct", D("0.0000")), ("vrbo", D("0.0800"))]


def _booking(bid, channel, gross, status="confirmed", prop="p1", cin=dt.date(2026, 3, 1),
             cout=dt.date(2026, 3, 4), upd=dt.datetime(2026, 2, 1)):
    return (bid, prop, "g1", channel, status, cin, cout, gross, "usd", dt.datetime(2026, 1, 1), upd)


def _raw_bookings(spark, rows):
    return spark.createDataFrame(rows, raw_schema("raw_bookings"))


def test_enrichment_unit_case_and_money_edges(spark):
    rows = [
        _booking("b1", "airbnb", D("300.00")),
        _booking("b2", "direct", D("200.00"), cin=dt.date(2026, 3, 10), cout=dt.date(2026, 3, 12)),
        _booking("b3", "airbnb", D("100.10")),
        _booking("b4", "airbnb", D("100.30")),
        _booking("b5", "other", D("80.00")),
        _booking("b6", "airbnb", D("-100.10")),
        _booking("b7", "vrbo", None),
    ]
    fees = spark.createDataFrame(FEES, raw_schema("channel_fee_rates"))
    out = {x["booking_id"]: x for x in
           m.bookings_enriched(st.current_bookings(_raw_bookings(spark, rows)), fees).collect()}
    assert (out["b1"]["nights"], out["b1"]["channel_fee"], out["b1"]["net_revenue"]) == (3, D("45.00"), D("255.00"))
    assert (out["b2"]["nights"], out["b2"]["channel_fee"], out["b2"]["net_revenue"]) == (2, D("0.00"), D("200.00"))
    assert (out["b3"]["channel_fee"], out["b3"]["net_revenue"]) == (D("15.02"), D("85.09"))
    assert (out["b4"]["channel_fee"], out["b4"]["net_revenue"]) == (D("15.05"), D("85.26"))
    assert (out["b5"]["fee_rate"], out["b5"]["net_revenue"]) == (D("0.0000"), D("80.00"))
    assert (out["b6"]["channel_fee"], out["b6"]["net_revenue"]) == (D("-15.02"), D("-85.09"))
    assert (out["b7"]["channel_fee"], out["b7"]["net_revenue"]) == (None, None)


def test_surrogate_keys(spark):
    df = spark.createDataFrame(
        [("airbnb", "PROP-00064", "PRP0000000000")], "c string, p string, q string")
    ts = ntz(dt.datetime(1900, 1, 1))
    row = df.select(surrogate_key("c").alias("a"), surrogate_key("p", ts).alias("b"),
                    surrogate_key("q", ts).alias("c")).first()
    assert row["a"] == "7592fa175d6eef5711d311a6516a6a9d"
    assert row["b"] == "f61f82b0ffa0a449614cd4566ddd3a2d"
    assert row["c"] == "cc53c5ed1d3ca236406e03a315b00f8a"


def test_calendar(spark):
    cal = m.dim_date(spark)
    assert cal.count() == 3653
    assert cal.filter("is_weekend").count() == 1044
    assert cal.filter(F.col("calendar_date") == dt.date(2023, 1, 1)).first()["day_of_week"] == 0


def test_conflicting_latest_rows_fail(spark):
    rows = [_booking("b1", "airbnb", D("1.00")), _booking("b1", "airbnb", D("2.00")),
            _booking("b2", "airbnb", D("1.00")), _booking("b2", "airbnb", D("1.00"))]
    staged = st.stg_bookings(_raw_bookings(spark, rows))
    with pytest.raises(PySparkException):
        latest_per_key(staged, ["booking_id"], ["updated_at"]).collect()
    ok = latest_per_key(staged.filter("booking_id = 'b2'"), ["booking_id"], ["updated_at"])
    assert ok.count() == 1


def _dim_property(spark, ids):
    rows = [(p, dt.datetime(1900, 1, 1), dt.datetime(9999, 12, 31), False) for p in ids]
    hist = spark.createDataFrame(rows, "property_id string, valid_from timestamp_ntz, "
                                       "valid_to timestamp_ntz, is_deleted boolean")
    return (version_flags(hist).withColumn("property_key", surrogate_key("property_id", "valid_from"))
            .withColumn("city", F.lit("x")))


def test_occupancy_case(spark):
    d = lambda day: dt.date(2026, 3, day)  # made-up stays for this test
    rows = [
        _booking("b1", "airbnb", D("1"), "confirmed", "p1", d(1), d(4)),
        _booking("b0", "airbnb", D("1"), "completed", "p1", d(3), d(5)),
        _booking("b2", "airbnb", D("1"), "cancelled", "p1", d(5), d(7)),
        _booking("b3", "airbnb", D("1"), "confirmed", "p2", d(6), d(7)),
        _booking("b4", "airbnb", D("1"), "confirmed", "p2", d(2), d(2)),
        _booking("b5", "airbnb", D("1"), "confirmed", "p2", d(9), d(8)),
        _booking("b6", "airbnb", D("1"), "confirmed", "p2", d(2), None),
    ]
    current = st.current_bookings(_raw_bookings(spark, rows))
    occupied = m.occupied_nights(m.occupying_nights(current))
    got = {(x["property_id"], x["occupied_date"].day): x["booking_id"] for x in occupied.collect()}
    assert got == {("p1", 1): "b1", ("p1", 2): "b1", ("p1", 3): "b0", ("p1", 4): "b0",
                   ("p2", 6): "b3"}
    dim = _dim_property(spark, ["p1", "p2", "p3"])
    fact = m.fct_occupancy_daily(dim, occupied)
    assert fact.count() == 18 and fact.filter("is_occupied").count() == 5
    monthly = r.monthly_occupancy(fact, dim, m.dim_date(spark))
    assert sorted(x["occupancy_pct"] for x in monthly.collect()) == [0.0, 16.7, 66.7]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_days_of_the_grid_are_made_after_the_join(spark):
    day = dt.date(2026, 3, 1)
    occupied = spark.createDataFrame([("p1", day, "b1"), ("p9", day + dt.timedelta(2), "b2")],
                                     "property_id string, occupied_date date, booking_id string")
    sold = m.fct_occupancy_daily(_dim_property(spark, ["p1", "p2"]), occupied).filter("is_occupied")
    assert _plan(sold).index("Generate explode") < _plan(sold).index("Join")
    assert [(r["date_key"], r["booking_id"]) for r in sold.collect()] == [(20260301, "b1")]


def test_latest_rows_are_sorted_once(spark):
    staged = st.stg_bookings(_raw_bookings(spark, [_booking("b1", "airbnb", D("1.00"))]))
    after_shuffle = _plan(latest_per_key(staged, ["booking_id"], ["updated_at"])).split("Exchange")[0]
    assert after_shuffle.count("Sort [") == 1


def test_stay_clipped_to_window(spark):
    rows = [_booking("b1", "airbnb", D("1"), cin=dt.date(2026, 12, 30), cout=dt.date(2027, 1, 3))]
    nights = m.occupying_nights(st.current_bookings(_raw_bookings(spark, rows))).collect()
    assert sorted(x["night"] for x in nights) == [dt.date(2026, 12, 30), dt.date(2026, 12, 31)]
