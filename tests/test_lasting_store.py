"""Jobs that continue from what earlier runs stored."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

import rentals
from innkeep.jobs import catalog, history, reports, schedule
from innkeep.jobs.context import Warehouse
from innkeep.session import new_run_dir
from innkeep.sources.publish import published_path


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_scheduled_runs_continue_after_a_stop(spark, rentals_dir):
    whole, stopped = (new_run_dir(spark, "test-schedule") for _ in range(2))
    log = schedule.warehouse_scheduled_runs(spark, rentals_dir, whole)
    assert [tuple(r)[2:] for r in log.collect()] == [
        (0, 4, 0, 4, True), (0, 1, 1, 5, True), (1, 0, 2, 5, True)]
    assert [r["cutoff"] for r in log.collect()] == [None, dt.datetime(2026, 6, 27), dt.datetime(2026, 6, 28)]
    for _ in range(3):
        last = schedule.warehouse_scheduled_runs(spark, rentals_dir, stopped, most_runs=1)
    assert rows_of(last) == rows_of(log)
    fact = rows_of(schedule.booking_fact(spark, whole).latest())
    assert rows_of(schedule.booking_fact(spark, stopped).latest()) == fact

    # A run that stopped after publishing, before it was logged, gives the same line and fact.
    wh = Warehouse(spark, rentals_dir)
    wh.store_dimensions(new_run_dir(spark, "test-dimensions"))
    schedule.scheduled_run(wh, whole, 2)
    again = schedule.run_log(spark, whole).filter("run_id = 2")
    assert again.count() == 2 and again.distinct().count() == 1
    assert rows_of(schedule.booking_fact(spark, whole).latest()) == fact


def test_a_run_that_fails_its_audit_publishes_nothing(spark, tmp_path):
    # A fee above 100 % makes the net revenue of a valid booking negative.
    feed = [(9, 1, dt.datetime(2026, 7, 1, 9),
             *rentals.booking("b7", "p1", "greedy", "confirmed", "2026-08-01", 1, "50.00", "2026-07-01"))]
    fees = [("nestly", rentals.D("0.1000")), ("greedy", rentals.D("1.5000"))]
    source = rentals.write_source(spark, tmp_path, booking_feed=feed, channel_fee_rates=fees)
    root = new_run_dir(spark, "test-schedule")
    log = schedule.warehouse_scheduled_runs(spark, source, root).collect()
    assert [tuple(r)[3:] for r in log] == [(4, 0, 4, True), (0, 0, 4, False)]
    assert schedule.booking_fact(spark, root).latest().filter("booking_id = 'b7'").isEmpty()


REPORT = """
    SELECT c.channel_name, count(*) AS bookings, sum(f.net_revenue) AS net_revenue
    FROM fct_bookings f JOIN dim_channel c ON f.channel_key = c.channel_key
    WHERE f.booking_status IN ('confirmed', 'completed')
    GROUP BY c.channel_name ORDER BY net_revenue DESC
"""


def test_named_tables_answer_sql_and_are_replaced(spark, rentals_dir, tmp_path):
    root = new_run_dir(spark, "test-names")
    counts = catalog.warehouse_named_tables(spark, rentals_dir, root).collect()
    assert sorted(r["kind"] for r in counts) == ["table"] * 8 + ["view"] * 6
    for r in counts:
        assert spark.sql(f"SELECT count(*) FROM {r['relation_name']}").first()[0] == r["row_count"]
    assert [tuple(map(str, r)) for r in spark.sql(REPORT).collect()] == [
        ("Direct", "2", "400.00"), ("Nestly", "1", "270.00")]
    assert rows_of(reports.report_channel_revenue(spark, rentals_dir, root)) == rows_of(
        reports.report_channel_revenue(spark, rentals_dir))
    assert rows_of(reports.report_monthly_occupancy(spark, rentals_dir, root)) == rows_of(
        reports.report_monthly_occupancy(spark, rentals_dir))

    # Facts and counts share the latest booking states, which are stored once.
    states = spark.read.parquet(f"{published_path(spark, root, 'named-tables')}/enriched")
    assert rows_of(states) == rows_of(spark.table("int_bookings_enriched"))

    fewer = rentals.write_source(spark, tmp_path, raw_bookings=rentals.tables()["raw_bookings"][1:])
    catalog.warehouse_named_tables(spark, fewer, root)
    assert spark.table("fct_bookings").count() == spark.table("stg_rentals__bookings").count() == 3


def test_snapshot_runs_extend_one_history(spark, rentals_dir, tmp_path):
    root = new_run_dir(spark, "test-history")
    first = history.property_snapshot_run(spark, rentals_dir, root=root)
    listings = [rentals.listing("p1", "150.00", "Oslo"), *rentals.tables()["raw_properties"][1:]]
    changed = rentals.write_source(spark, tmp_path, raw_properties=listings)
    later = dt.datetime(2026, 8, 1)
    second = history.property_snapshot_run(spark, changed, later, root)
    assert second.count() == first.count() + 1
    rates = second.filter("property_id = 'p1'").orderBy("valid_from").collect()
    assert [str(r["nightly_rate"]) for r in rates] == ["100.00", "120.00", "150.00"]
    assert rates[1]["valid_to"] == rates[2]["valid_from"] == later
    with pytest.raises(PySparkException, match="not later"):
        history.property_snapshot_run(spark, changed, later, root)


def test_a_scheduled_run_stores_only_the_bookings_it_changes(spark, tmp_path):
    old = [rentals.booking(f"c{i}", "p1", "direct", "completed", "2025-06-01", 2, "80.00", "2025-06-04")
           for i in range(200)]
    source = rentals.write_source(spark, tmp_path, raw_bookings=rentals.tables()["raw_bookings"] + old)
    root = new_run_dir(spark, "test-schedule")
    log = schedule.warehouse_scheduled_runs(spark, source, root).collect()
    fact = schedule.booking_fact(spark, root)
    stored = fact.stored_before(2 ** 62).count()
    assert stored == sum(r["inserted"] + r["replaced"] for r in log) == 208
    assert fact.latest().count() == log[-1]["fact_rows"] == 205
    assert fact.version_before(1).count() == log[0]["fact_rows"] == 204
