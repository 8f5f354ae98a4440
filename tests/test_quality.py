"""Contracts, the publishing gate and the quarantine split."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from innkeep.jobs import quality
from innkeep.operators.contracts import orphans, packed, repeated_values, table_audit, unknown_keys
from innkeep.session import new_run_dir
from innkeep.sources.publish import publish, published_path, read_published
from innkeep.sources.schemas import raw_schema
from innkeep.sources.tables import SchemaMismatch, read_seed, read_source


def test_checks_find_planted_faults(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("zz",)], "k string")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    assert {tuple(r) for r in repeated_values(child, "k").collect()} == {("a", 2)}
    assert {tuple(r) for r in orphans(child, "k", parent, "k").collect()} == {("zz", 1)}
    counts = {r["check_name"]: r["violations"] for r in table_audit(
        child, {"filled": F.col("k").isNull(), "none": F.col("k") == "q"}, ("dup", "k"))
        .unionByName(table_audit(parent, {}, ("single", "k")))
        .unionByName(unknown_keys(child, {"lost": ("k", parent, "k"), "found": ("k", child, "k")}))
        .collect()}
    assert counts == {"filled": 1, "none": 0, "dup": 2, "single": 0, "lost": 1, "found": 0}
    empty = table_audit(child.limit(0), {"filled": F.col("k").isNull()}, ("dup", "k"))
    assert [tuple(r) for r in empty.collect()] == [("filled", 0), ("dup", 0)]


def test_hashed_keys_are_counted_as_bytes_and_all_others_as_they_are(spark):
    hashed = spark.range(50).select(F.md5(F.col("id").cast("string")).alias("k"))
    assert {len(r["_bytes"]) for r in hashed.select(*packed(hashed, "k")).collect()} == {16}
    # Values that are equal as bytes, or nearly so, but differ as text.
    alike = ["0a", "0A", "a", "00a", "000a", "", " ", "0a ", "zz", None]
    once = spark.createDataFrame([(v,) for v in alike], "k string")
    assert once.select(*packed(once, "k")).distinct().count() == len(alike)
    twice = once.unionByName(once.filter("k IN ('0a', '0A', '')"))
    for df, repeated in ((once, 0), (twice, 6), (hashed.unionByName(hashed.limit(1)), 2)):
        assert table_audit(df, {}, ("dup", "k")).first()["violations"] == repeated


def test_gate_publishes_a_clean_fact(spark, rentals_dir):
    root = new_run_dir(spark, "test-gate")
    result = quality.publish_with_contract_gate(spark, rentals_dir, root).collect()
    assert len(result) == 10
    assert all(r["published"] and r["violations"] == 0 for r in result)
    assert read_published(spark, root, "fct_bookings").count() == 4


def test_gate_keeps_previous_version_on_failure(spark, small):
    root = new_run_dir(spark, "test-gate")
    prior = spark.createDataFrame([("x",)], "booking_id string")
    prior.write.parquet(f"{root}/fct_bookings/v=old")
    publish(spark, root, "fct_bookings", f"{root}/fct_bookings/v=old", "old", seq=1)
    result = {r["check_name"]: (r["violations"], r["published"]) for r in
              quality.publish_with_contract_gate(spark, small, root).collect()}
    assert len(result) == 10
    failed = any(v for v, _ in result.values())
    published = {p for _, p in result.values()}
    assert published == {not failed}
    if failed:
        assert published_path(spark, root, "fct_bookings").endswith("v=old")


def test_seed_rejects_malformed_value(spark, tmp_path):
    path = str(tmp_path / "fees.parquet")
    # A made-up malformed fee rate: 12.5 does not fit decimal(5,4).
    spark.createDataFrame([("a", D("12.5000"))], "channel_code string, fee_rate decimal(9,4)") \
        .write.parquet(path)
    with pytest.raises(PySparkException):
        read_seed(spark, path, raw_schema("channel_fee_rates")).collect()


def test_strict_reader_rejects_renamed_column(spark, tmp_path):
    path = str(tmp_path / "channels.parquet")
    spark.createDataFrame([("a", "A")], "code string, channel_name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, path, raw_schema("raw_channels"))


def test_quarantine_partitions_all_bookings(spark, small):
    from innkeep.jobs.context import Warehouse

    q = quality.quarantine_invalid_bookings(spark, small)
    ids = Warehouse(spark, small).current_bookings.select("booking_id")
    assert q.count() > 0
    assert q.select("booking_id").subtract(ids).count() == 0


def test_freshness_status(spark):
    from innkeep.plans.quality import freshness

    df = spark.createDataFrame([(dt.datetime(2026, 7, 1, 0),)], "updated_at timestamp_ntz")
    row = freshness(df, "t", "updated_at", dt.datetime(2026, 7, 1, 18)).first()
    assert (row["age_hours"], row["status"]) == (18.0, "warn")
    empty = spark.createDataFrame([(None,)], "updated_at timestamp_ntz")
    assert freshness(empty, "t", "updated_at", dt.datetime(2026, 7, 1)).first()["status"] == "error"
