"""Incremental loads: lookback cutoff, merge, delete+insert and the feed replay."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import rentals
from innkeep.jobs import loads
from innkeep.jobs.context import Warehouse
from innkeep.operators.incremental import (
    changed_since, delete_insert, high_water_mark, lookback_cutoff, merge_by_key,
)

SCHEMA = "booking_id string, v string, updated_at timestamp_ntz"


def test_lookback_merge_cases(spark):
    t = dt.datetime
    target = spark.createDataFrame([
        ("a", "old", t(2026, 1, 1)), ("b", "old", t(2026, 1, 1)), ("e", "old", t(2026, 2, 10)),
        ("d", "old", t(2026, 1, 1))], SCHEMA)
    source = spark.createDataFrame([
        ("a", "new", t(2026, 2, 7)), ("b", "new", t(2026, 2, 6, 23, 59, 59)),
        ("c", "new", t(2026, 2, 11)), ("f", "new", t(2026, 1, 15)), ("g", "new", None),
        ("e", "old", t(2026, 2, 10))], SCHEMA)
    cutoff = lookback_cutoff(high_water_mark(target))
    assert cutoff == t(2026, 2, 7)
    merged = {r["booking_id"]: r["v"] for r in
              merge_by_key(target, changed_since(source, cutoff), "booking_id").collect()}
    assert merged == {"a": "new", "b": "old", "c": "new", "d": "old", "e": "old"}
    again = merge_by_key(spark.createDataFrame([(k, v, None) for k, v in merged.items()], SCHEMA),
                         changed_since(source, cutoff), "booking_id")
    assert {r["booking_id"]: r["v"] for r in again.collect()} == merged


def test_delete_insert_equals_merge_with_unique_delta(spark):
    t = dt.datetime(2026, 1, 1)
    target = spark.createDataFrame([("a", "1", t), ("b", "1", t)], SCHEMA)
    delta = spark.createDataFrame([("b", "2", t), ("c", "2", t)], SCHEMA)
    assert sorted(merge_by_key(target, delta, "booking_id").collect()) == \
        sorted(delete_insert(target, delta, "booking_id").collect())


def test_merge_rejects_null_and_repeated_keys(spark):
    t = dt.datetime(2026, 1, 1)
    target = spark.createDataFrame([("a", "1", t)], SCHEMA)
    with pytest.raises(PySparkException):
        merge_by_key(target, spark.createDataFrame([(None, "2", t)], SCHEMA), "booking_id").collect()
    with pytest.raises(PySparkException):
        merge_by_key(target, spark.createDataFrame([("a", "2", t), ("a", "3", t)], SCHEMA),
                     "booking_id").collect()


def test_closed_form_cutoffs_match_replay(spark, small):
    from innkeep.session import new_run_dir

    wh = Warehouse(spark, small)
    run = new_run_dir(spark, "test-replay")
    fact = loads.replay_feed(wh, run)
    recorded = sorted(tuple(r) for r in spark.read.parquet(f"{run}/cutoffs").collect())
    closed = sorted(tuple(r) for r in
                    loads.feed_batch_cutoffs(wh.raw("raw_bookings"), wh.raw("booking_feed")).collect())
    assert recorded == closed
    assert fact.groupBy("booking_id").count().filter("count > 1").count() == 0
    batches = spark.read.parquet(f"{run}/fct_bookings").select("batch").distinct().count()
    assert batches == 1 + wh.raw("booking_feed").select("batch_id").distinct().count()
    assert fact.filter(F.col("booking_id").isNull()).count() == 0


def test_replay_stores_only_what_a_batch_changed(spark, rentals_dir):
    from innkeep.session import new_run_dir

    wh = Warehouse(spark, rentals_dir)
    run = new_run_dir(spark, "test-replay")
    last = loads.replay_feed(wh, run)
    stored = spark.read.parquet(f"{run}/fct_bookings")
    assert {r["booking_id"] for r in stored.filter("batch = 1").collect()} == {"b4", "b5"}
    fact = loads.fact_rows(wh, loads.booking_rows(wh, None))
    for batch in (0, 1, 2):
        if batch:
            fact, _ = loads.incremental_load(wh, fact, loads.booking_rows(wh, batch))
        assert sorted(map(str, fact.collect())) == sorted(map(str, loads.fact_after(spark, run, batch).collect()))
    assert sorted(map(str, last.collect())) == sorted(map(str, fact.collect()))


def test_feed_beats_the_extract_where_neither_has_a_time(spark, tmp_path):
    # Made-up bookings without an update time.
    raw = (*rentals.booking("b1", "p1", "direct", "confirmed", "2025-03-07", 3, "300.00", "2025-01-10")[:-1], None)
    fed = (*rentals.booking("b1", "p1", "direct", "cancelled", "2025-03-07", 3, "300.00", "2025-01-10")[:-1], None)
    again = (*rentals.booking("b1", "p1", "direct", "completed", "2025-03-07", 3, "300.00", "2025-01-10")[:-1], None)
    at = dt.datetime(2026, 7, 1, 9)
    source = rentals.write_source(spark, tmp_path, raw_bookings=[raw],
                                  booking_feed=[(1, 1, at, *fed), (2, 2, at, *again)])
    wh = Warehouse(spark, source)
    for batch, status in ((1, "cancelled"), (2, "completed")):
        fact = loads.fact_rows(wh, loads.booking_rows(wh, batch)).collect()
        assert [r["booking_status"] for r in fact] == [status]
