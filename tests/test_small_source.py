"""Jobs on a source small enough to work out every number by hand (see ``rentals.py``)."""

import pytest

import rentals
from innkeep.jobs import  loads, marts, quality, reports


def texts(df):
    return [" ".join(map(str, r)) for r in df.collect()]


def test_top_occupancy_is_sorted_with_ties_by_listing(spark, rentals_dir):
    assert texts(reports.report_top_occupancy(spark, rentals_dir)) == [
        "p1 2025-05 100.0", "p1 2025-03 12.0", "p2 2025-03 8.0", "p1 2025-04 0.0", "p2 2025-04 0.0"]


def test_rate_history_of_one_listing(spark, rentals_dir):
    assert texts(reports.report_rate_history_for(spark, rentals_dir, "p1")) == [
        "p1 100.00 1900-01-01 2025-04-01 1 270.00", "p1 120.00 2025-04-01 9999-12-31 1 240.00"]


def test_weekends_are_saturday_and_sunday(spark, rentals_dir):
    rates = {(r[0], r[1]): r[2] for r in reports.weekend_weekday_occupancy(spark, rentals_dir).collect()}
    assert rates["p1", True] == pytest.approx(100 * 2 / 16)
    assert rates["p1", False] == pytest.approx(100 * 3 / 41)


def test_grid_has_every_current_listing_on_every_day(spark, rentals_dir):
    grid = marts.property_date_grid(spark, rentals_dir)
    assert {r[0] for r in grid.select("property_id").distinct().collect()} == {"p1", "p2", "p3", "p4"}
    assert grid.count() == grid.distinct().count() == 4 * 57


def test_incremental_load_equals_a_full_one_without_late_rows(spark, rentals_dir):
    full = sorted(texts(marts.fct_bookings(spark, rentals_dir)))
    assert sorted(texts(loads.fct_bookings_incremental(spark, rentals_dir))) == full


def test_suite_reports_planted_faults_only(spark, tmp_path):
    rows = rentals.tables()["raw_bookings"]
    rows += rows[:1] + [rentals.booking("b9", "p9", None, "lost", "2025-03-01", -1, "-5.00", "2025-02-01")]
    source = rentals.write_source(spark, tmp_path, raw_bookings=rows)
    failed = {r["check_name"]: r["violations"] for r in
              quality.contract_test_suite(spark, source).collect() if r["status"] == "fail"}
    assert failed == {
        "unique:raw_bookings.booking_id": 2, "unique:stg_bookings.booking_id": 2,
        "not_null:stg_bookings.channel_code": 1, "accepted_values:stg_bookings.booking_status": 1,
        "assert_checkout_after_checkin": 1, "fct_bookings:status_accepted": 1,
        "fct_bookings:net_revenue_non_negative": 1}
