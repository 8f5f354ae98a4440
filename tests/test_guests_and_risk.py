"""Erasing guests, equal bands and the cancellation backtest. All people are made up."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

import rentals
from innkeep.jobs import analytics, guests
from innkeep.operators.contracts import observed
from innkeep.operators.ranking import equal_bands
from innkeep.plans import forecasting as fc
from innkeep.session import work_root


def test_erased_guests_keep_their_keys_only(spark, tmp_path):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2026, 2, 1)
    people = [("g1", "Ada Example", "ada@example.org", "no", old), ("g2", "Bo Example", None, "it", old),
              ("g2", "Bo Earlier", "bo@example.org", "it", old - dt.timedelta(days=9)),
              ("g3", "Cy Example", "cy@example.org", None, new), ("g4", "Di Example", "di@example.org", "fr", old)]
    stays = [rentals.booking("b1", "p1", "direct", "completed", "2025-12-30", 2, "10.00", "2025-01-10"),
             rentals.booking("b2", "p1", "direct", "completed", "2025-12-30", 1, "10.00", "2025-01-10", "g2"),
             (*rentals.booking("b4", "p1", "direct", "pending", "2025-01-30", 1, "10.00", "2025-01-10", "g4")[:6],
              None, None, "usd", old, old)]
    source = rentals.write_source(spark, tmp_path, raw_guests=people, raw_bookings=stays)
    before = set(glob.glob(f"{work_root(spark).removeprefix('file:')}/innkeep/guest-retention-*"))
    got = {r["guest_id"]: (r["full_name"], r["email"], r["country"], r["erased"])
           for r in guests.guest_data_retention_run(spark, source).collect()}
    assert got == {"g1": ("Ada Example", "ada@example.org", "NO", False), "g2": (None, None, "IT", True),
                   "g3": ("Cy Example", "cy@example.org", None, False),
                   "g4": ("Di Example", "di@example.org", "FR", False)}
    folder, = set(glob.glob(f"{work_root(spark).removeprefix('file:')}/innkeep/guest-retention-*")) - before
    records = spark.read.parquet(f"{folder}/raw_guests").filter("guest_id = 'g2'").collect()
    assert [(r["full_name"], r["email"]) for r in records] == [(None, None)] * 2
    assert sorted(os.listdir(folder)) == ["dim_guest", "kept", "raw_guests"]


@pytest.mark.parametrize("count", [0, 1, 7, 10, 1003])
def test_bands_are_equal_and_sorted(spark, tmp_path, count):
    # A third of all values are equal.
    rows = [(i, 0.5 if i % 3 == 0 else (i * 37 % 101) / 101) for i in range(count)]
    df = spark.createDataFrame(rows, "id long, x double").repartition(4)
    bands = {}
    for r in equal_bands(df, "x", "id", 10, str(tmp_path / "ranges")).collect():
        bands.setdefault(r["band"], []).append(r["x"])
    assert [len(bands.get(b, [])) for b in range(1, 11)] == [count // 10 + (b < count % 10) for b in range(10)]
    assert all(min(bands[b]) >= max(bands[b + 1]) for b in bands if b + 1 in bands)


def test_risk_sorts_later_bookings_and_matches_their_share(spark, data_dir):
    rows = analytics.cancellation_risk_backtest(spark, f"{data_dir}/sf0.01").orderBy("risk_band").collect()
    total = sum(r["bookings"] for r in rows)
    cancelled = [r["bookings"] * r["actual_pct"] / 100 for r in rows]
    predicted = [r["predicted_pct"] for r in rows]
    assert predicted == sorted(predicted, reverse=True)
    assert sum(cancelled[:3]) >= sum(cancelled) / 2
    assert abs(sum(r["bookings"] * r["predicted_pct"] for r in rows) / total - 100 * sum(cancelled) / total) <= 5


def test_outcomes_of_scored_bookings_do_not_change_their_risk(spark, small):
    # Observed tables in the same session must not keep models from being sent to tasks.
    observed(spark.range(3), {"odd": F.col("id") % 2 == 1})[0].collect()
    rows = fc.closed_booking_features(spark.read.parquet(f"{small}/closed_bookings.parquet"))
    known, asked = rows.filter("check_in < '2024-04-01'"), rows.filter("created_at >= '2024-04-01'")
    score = lambda df: {r[0]: r[1] for r in fc.cancellation_probability(known, df)
                        .select("closed_id", "probability").collect()}
    assert score(asked) == pytest.approx(score(asked.selectExpr("* except (cancelled)", "1 - cancelled AS cancelled")))
