"""Type-2 history: the six snapshot transitions, replay equivalence and point-in-time joins."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from compare import rows_of

from innkeep.jobs.context import Warehouse
from innkeep.operators.history import join_as_of, replay_snapshots, snapshot
from innkeep.plans import models as m
from innkeep.plans import staging as st

RUNS = [dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 4, 1),
        dt.datetime(2026, 5, 1)]


def _extract(spark, rates, upd):
    rows = [(p, f"name {p}", "Active", D(r), "Lisbon", 2, dt.datetime(2025, 1, 1), upd)
            for p, r in rates.items()]
    return spark.createDataFrame(rows, "property_id string, name string, status string, "
                                       "nightly_rate decimal(12,2), city string, bedrooms int, "
                                       "created_at timestamp_ntz, updated_at timestamp_ntz")


def _sources(spark):
    first = {"p1": "100", "p2": "200", "p3": "300"}
    later = {"p1": "120", "p2": "200"}
    return [_extract(spark, first, dt.datetime(2025, 12, 1)),
            _extract(spark, later, dt.datetime(2026, 3, 1)),
            _extract(spark, later, dt.datetime(2026, 3, 1)),
            _extract(spark, {**later, "p3": "300"}, dt.datetime(2026, 3, 1))]


def _iterated(spark):
    history = None
    for ts, src in zip(RUNS, _sources(spark)):
        history = snapshot(history, st.staged_listings(src), "property_id",
                           st.TRACKED_PROPERTY_COLUMNS, ts)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def test_four_runs_give_documented_dimension(spark):
    dim = m.dim_property(_iterated(spark))
    got = sorted((x["property_id"], str(x["nightly_rate"]), x["valid_from"], x["valid_to"],
                  x["is_current"], x["is_deleted"]) for x in dim.collect())
    t0, t1, t4 = dt.datetime(1900, 1, 1), RUNS[1], RUNS[3]
    end = dt.datetime(9999, 12, 31)
    assert got == [
        ("p1", "100.00", t0, t1, False, False),
        ("p1", "120.00", t1, end, True, False),
        ("p2", "200.00", t0, end, True, False),
        ("p3", "300.00", t0, t1, False, False),
        ("p3", "300.00", t1, t4, False, True),
        ("p3", "300.00", t4, end, True, False),
    ]


def test_replay_equals_iterated_runs(spark):
    stacked = None
    for ts, src in zip(RUNS, _sources(spark)):
        part = src.select(F.lit(ts).cast("timestamp_ntz").alias("extract_ts"), *src.columns)
        stacked = part if stacked is None else stacked.unionByName(part)
    replayed = m.property_history(stacked, None)
    iterated = _iterated(spark).select(*m.HISTORY_COLUMNS)
    assert rows_of(replayed.collect()) == rows_of(iterated.collect())


def test_point_in_time_resolution(spark):
    dim = m.dim_property(_iterated(spark))
    facts = spark.createDataFrame(
        [("a", "p1", dt.date(2025, 6, 1)), ("b", "p1", dt.date(2026, 3, 2)),
         ("c", "p1", dt.date(2026, 3, 3)), ("d", "p3", dt.date(2026, 3, 15)),
         ("e", "p3", dt.date(2026, 5, 1)), ("f", "zz", dt.date(2026, 5, 1))],
        "booking_id string, property_id string, check_in_date date")
    got = {x["booking_id"]: (x["nightly_rate"], x["is_deleted"]) for x in
           join_as_of(facts, dim, "property_id", "check_in_date",
                      ["nightly_rate", "is_deleted"]).collect()}
    assert got["a"] == (D("100.00"), False) and got["b"] == (D("100.00"), False)
    assert got["c"] == (D("120.00"), False)
    assert got["d"] == (D("300.00"), True) and got["e"] == (D("300.00"), False)
    assert got["f"] == (None, None) and len(got) == 6


def test_replay_of_stored_extracts_matches_iterated_snapshots(spark, small):
    wh = Warehouse(spark, small)
    extracts = st.staged_extracts(wh.raw("property_extracts"))
    times = sorted(r[0] for r in extracts.select("extract_ts").distinct().collect())
    history = None
    for ts in times:
        src = wh.raw("property_extracts").filter(F.col("extract_ts") == ts).drop("extract_ts")
        history = snapshot(history, st.staged_listings(src), "property_id",
                           st.TRACKED_PROPERTY_COLUMNS, ts)
        history = spark.createDataFrame(history.collect(), history.schema)
    history = snapshot(history, st.staged_listings(wh.raw("raw_properties")), "property_id",
                       st.TRACKED_PROPERTY_COLUMNS, m.CURRENT_EXTRACT_TS)
    versions = history.select(*m.HISTORY_COLUMNS).collect()
    assert rows_of(versions) == rows_of(wh.property_history.collect())
    open_per_key = (wh.property_history.filter(F.col("valid_to") == dt.datetime(9999, 12, 31))
                    .groupBy("property_id").count().filter("count != 1").count())
    assert open_per_key == 0
