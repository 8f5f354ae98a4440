"""Booking states, channel shifts, revenue recognition, gaps and the forecast's accuracy."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from innkeep.jobs import analytics, bookings
from innkeep.jobs.context import Warehouse
from innkeep.plans import forecasting as fc
from innkeep.sources.schemas import raw_schema
from innkeep.sources.tables import read_seed


def test_state_before_the_first_offset_is_the_current_table(spark, small):
    state = bookings.booking_state_as_of(spark, small, at_offset=-1)
    current = Warehouse(spark, small).current_bookings
    assert state.filter("feed_offset is not null").isEmpty()
    assert state.drop("feed_offset").exceptAll(current.select(*state.drop("feed_offset").columns)).isEmpty()
    assert state.count() == current.count()


def test_state_takes_the_newest_row_that_had_arrived(spark, small):
    wh = Warehouse(spark, small)
    at = wh.raw("booking_feed").filter("batch_id = 4").agg(F.max("feed_offset")).first()[0]
    feed = sorted(wh.raw("booking_feed").collect(), key=lambda r: (r["received_at"], r["feed_offset"]))
    stop = max((r for r in feed if r["feed_offset"] <= at), key=lambda r: r["feed_offset"])
    low = dt.datetime(1, 1, 1)
    best = {r["booking_id"]: ((r["updated_at"] or low, -1), None) for r in wh.current_bookings.collect()}
    for r in feed:
        if (r["received_at"], r["feed_offset"]) <= (stop["received_at"], stop["feed_offset"]):
            new = ((r["updated_at"] or low, r["feed_offset"]), r["feed_offset"])
            best[r["booking_id"]] = max(best.get(r["booking_id"], new), new, key=lambda x: x[0])
    got = {r["booking_id"]: r["feed_offset"] for r in bookings.booking_state_as_of(spark, small).collect()}
    assert got == {k: v[1] for k, v in best.items()} and any(got.values())


def test_shifts_are_bookings_minus_guests(spark, small):
    stays = Warehouse(spark, small).current_bookings.filter(
        "booking_status in ('confirmed', 'completed') and guest_id is not null and created_at is not null")
    n, guests = stays.agg(F.count(F.lit(1)), F.count_distinct("guest_id")).first()
    assert bookings.guest_channel_shifts(spark, small).agg(F.sum("shifts")).first()[0] == n - guests > 0


def test_all_revenue_is_earned_in_the_end(spark, small):
    rows = bookings.deferred_revenue_by_month(spark, small).orderBy("month").collect()
    assert rows[-1]["deferred"] == 0 and any(r["deferred"] > 0 for r in rows)
    assert sum(r["booked"] for r in rows) == sum(r["earned"] for r in rows) > 0


def test_forecast_recovers_a_weekday_pattern(spark):
    # Made-up occupancy: full on Saturdays, half full otherwise, and misleading once held out.
    start = dt.date(2026, 1, 5)
    rows = [("Rome", start + dt.timedelta(days=i), 1.0 if i % 7 == 5 else 0.5, 10) for i in range(84)]
    daily = spark.createDataFrame(rows, "city string, calendar_date date, occupancy double, cells long")
    as_of = start + dt.timedelta(days=84)
    exact = fc.forecast_accuracy(daily, as_of).first()
    assert exact["mae"] == pytest.approx(0) and exact["baseline_mae"] > 10
    assert exact["property_nights"] == 280
    late = F.when(F.col("calendar_date") < F.lit(as_of - dt.timedelta(days=28)), F.col("occupancy"))
    changed = fc.forecast_accuracy(daily.withColumn("occupancy", F.coalesce(late, F.lit(0.0))), as_of)
    assert changed.first()["forecast_pct"] == pytest.approx(exact["forecast_pct"])


def test_backtest_beats_the_bound(spark, data_dir):
    rows = analytics.occupancy_forecast_backtest(spark, f"{data_dir}/sf0.01").collect()
    n = sum(r["property_nights"] for r in rows)
    mean = lambda c: sum(r[c] * r["property_nights"] for r in rows) / n
    assert mean("mae") <= 1.5 * mean("baseline_mae")


def test_seed_with_too_many_decimals_fails(spark, tmp_path):
    spark.sql("select 'nestly' channel_code, cast(0.12345 as decimal(6,5)) fee_rate") \
        .write.parquet(f"{tmp_path}/fees")
    with pytest.raises(Exception, match="malformed fee_rate"):
        read_seed(spark, f"{tmp_path}/fees", raw_schema("channel_fee_rates")).collect()


def test_time_literals_ignore_the_machine_time_zone():
    code = ("from innkeep.session import build_session\n"
            "from innkeep.functions.dates import BEGINNING_OF_TIME, ntz\n"
            "s = build_session('local[1]')\n"
            "print('got', s.range(1).select(ntz(BEGINNING_OF_TIME).cast('string')).first()[0])\n")
    root = os.path.dirname(os.path.dirname(__file__))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True,
                         env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": root})
    assert "got 1900-01-01 00:00:00" in out.stdout
