"""Approximate statistics against exact ones, sampling, the classifier and the forecast."""

from pyspark.sql import functions as F

from innkeep.jobs import analytics
from innkeep.jobs.context import Warehouse


def test_approx_distinct_within_five_percent(spark, small):
    approx = {r["month"]: r["guests"] for r in
              analytics.approx_distinct_guests_by_month(spark, small).collect()}
    stg = Warehouse(spark, small).stg_bookings.filter("guest_id is not null and check_in_date is not null")
    exact = {r["month"]: r["n"] for r in stg.groupBy(F.date_format("check_in_date", "yyyy-MM")
                                                     .alias("month"))
             .agg(F.countDistinct("guest_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact)


def test_lead_time_quantiles_within_one_percent_rank(spark, small):
    got = {r["channel_code"]: (r["p50"], r["p90"]) for r in
           analytics.approx_lead_time_quantiles(spark, small).collect()}
    cur = Warehouse(spark, small).current_bookings.filter("check_in_date is not null")
    lead = cur.select("channel_code", F.datediff("check_in_date", F.to_date("created_at")).alias("d"))
    for channel, (p50, p90) in got.items():
        values = sorted(r["d"] for r in lead.filter(F.col("channel_code").eqNullSafe(channel))
                        .collect() if r["d"] is not None)
        if not values:
            continue
        n = len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_near_one_percent(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    a = analytics.sample_bookings_by_channel(spark, sf)
    b = analytics.sample_bookings_by_channel(spark, sf)
    assert sorted(r["booking_id"] for r in a.collect()) == sorted(r["booking_id"] for r in b.collect())
    cur = Warehouse(spark, sf).current_bookings
    sizes = {r["channel_code"]: r["count"] for r in cur.groupBy("channel_code").count().collect()}
    kept = {r["channel_code"]: r["count"] for r in a.groupBy("channel_code").count().collect()}
    for ch, n in sizes.items():
        k = kept.get(ch, 0)
        sd = (n * 0.01 * 0.99) ** 0.5
        assert abs(k - 0.01 * n) <= 3 * sd + 1


def _auc(rows):
    import bisect
    pos = [p for y, p in rows if y]
    neg = sorted(p for y, p in rows if not y)
    return sum(bisect.bisect_left(neg, p) for p in pos) / (len(pos) * len(neg))


def test_cancellation_model_learns_planted_signal(spark):
    from innkeep.plans import forecasting as fc

    # Made-up bookings: long lead times are cancelled far more often.
    rows = []
    for i in range(4000):
        lead = i % 200
        cancelled = (i * 7919) % 100 < (70 if lead > 120 else 5)
        rows.append((f"b{i}", "nestly", 1.0 if cancelled else 0.0, float(lead), 3.0, 500.0,
                     float(i % 12 + 1), float(i % 7), 100.0, 2.0, 1.0))
    df = spark.createDataFrame(rows, "booking_id string, channel string, label double, "
                                     "lead_days double, nights double, gross double, month double, "
                                     "weekday double, rate double, bedrooms double, "
                                     "guest_bookings double")
    scored = fc.train_and_score(df.withColumn("held_out", fc.holdout_flag("booking_id")))
    assert _auc(scored.select("cancelled", "cancel_probability").collect()) > 0.8


def test_cancellation_model_scores_held_out_bookings(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    scored = analytics.cancellation_risk_model(spark, sf)
    cur = Warehouse(spark, sf).current_bookings.filter("booking_status is not null")
    held = cur.filter(fc_holdout()).count()
    assert scored.count() == held > 0
    assert scored.filter((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0


def test_cancellation_model_learns_from_stored_features(spark, rentals_dir, monkeypatch):
    monkeypatch.setattr(analytics.fc, "train_and_score", lambda features: features)
    features = analytics.cancellation_risk_model(spark, rentals_dir)
    assert features.count() == 4
    assert "Exchange" not in features._jdf.queryExecution().executedPlan().toString()


def fc_holdout():
    from innkeep.plans import forecasting as fc

    return fc.holdout_flag("booking_id")


def test_forecast_covers_horizon(spark, small):
    f = analytics.occupancy_demand_forecast(spark, small, horizon_days=14)
    per_city = f.groupBy("city").count().collect()
    assert per_city and all(r["count"] == 14 for r in per_city)
    assert str(f.agg(F.min("forecast_date")).first()[0]) == "2026-07-01"
    assert f.filter((F.col("forecast_occupancy_pct") < 0) | (F.col("forecast_occupancy_pct") > 100)).count() == 0
