"""Cancellation risk features and a seasonal occupancy forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.dates import day_of_week_sunday0
from innkeep.session import new_run_dir

_SPLIT_BUCKETS = 1000


def holdout_flag(key: str, test_share: float = 0.2, seed: int = 7) -> F.Column:
    """A reproducible train/test split by a hash of the key (True = held out)."""
    b = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_SPLIT_BUCKETS))
    return b < F.lit(int(test_share * _SPLIT_BUCKETS))


def cancellation_features(current: DataFrame, listing_versions: DataFrame) -> DataFrame:
    """One row per booking with a ``cancelled`` label and model features.

    ``listing_versions`` holds ``booking_id, nightly_rate, bedrooms`` of the
    listing version in force at check-in. Status-derived columns and update
    times are left out, since they reveal the outcome.
    """
    guest_counts = (current.filter(F.col("guest_id").isNotNull())
                    .groupBy("guest_id").agg(F.count(F.lit(1)).alias("guest_bookings")))
    return (current.filter(F.col("booking_status").isNotNull())
            .join(listing_versions, "booking_id", "left")
            .join(guest_counts, "guest_id", "left")
            .select(
                "booking_id",
                F.coalesce(F.col("channel_code"), F.lit("unknown")).alias("channel"),
                (F.col("booking_status") == "cancelled").cast("double").alias("label"),
                F.coalesce(F.datediff("check_in_date", F.to_date("created_at")), F.lit(0))
                .cast("double").alias("lead_days"),
                F.coalesce(F.datediff("check_out_date", "check_in_date"), F.lit(0))
                .cast("double").alias("nights"),
                F.coalesce(F.col("gross_amount"), F.lit(0)).cast("double").alias("gross"),
                F.coalesce(F.month("check_in_date"), F.lit(0)).cast("double").alias("month"),
                F.coalesce(day_of_week_sunday0("check_in_date"), F.lit(0)).cast("double")
                .alias("weekday"),
                F.coalesce(F.col("nightly_rate"), F.lit(0)).cast("double").alias("rate"),
                F.coalesce(F.col("bedrooms"), F.lit(0)).cast("double").alias("bedrooms"),
                F.coalesce(F.col("guest_bookings"), F.lit(0)).cast("double")
                .alias("guest_bookings"),
                holdout_flag("booking_id").alias("held_out")))


FEATURES = ["lead_days", "nights", "gross", "month", "weekday", "rate", "bedrooms",
            "guest_bookings"]


def _fitted(pipeline, rows: DataFrame):
    """The pipeline fitted to ``rows``, stored and loaded again.

    A model fresh from training refers to its session, which cannot be sent to
    tasks once any table was observed in it.
    """
    from pyspark.ml import PipelineModel

    folder = new_run_dir(rows.sparkSession, "model")
    pipeline.fit(rows).save(folder)
    return PipelineModel.load(folder)


def train_and_score(features: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training rows and score the held-out ones."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="channel_ix", outputCol="channel_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="scaled"),
        VectorAssembler(inputCols=["scaled", "channel_vec"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    model = _fitted(pipeline, features.filter(~F.col("held_out")))
    scored = model.transform(features.filter(F.col("held_out")))
    return scored.select(
        "booking_id", "channel", (F.col("label") == 1).alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
        (F.col("prediction") == 1).alias("predicted_cancelled"))


def closed_booking_features(closed: DataFrame) -> DataFrame:
    """What was known of each archived booking when it was made, with its outcome ``cancelled``."""
    text = lambda c: F.coalesce(F.lower(F.trim(c)), F.lit("unknown"))
    lead = F.greatest(F.datediff("check_in", F.to_date("created_at")), F.lit(0))
    return closed.filter("status IS NOT NULL AND check_in IS NOT NULL AND created_at IS NOT NULL").select(
        "closed_id", "check_in", "created_at", (F.lower("status") == "cancelled").cast("double").alias("cancelled"),
        text("channel").alias("channel"), text("rate_plan").alias("rate_plan"),
        F.log1p(lead).alias("lead"), F.pow(F.log1p(lead), 2).alias("lead_squared"),
        F.log1p(F.greatest(F.coalesce(F.col("gross_amount"), F.lit(0)), F.lit(0)).cast("double")).alias("gross"))


def cancellation_probability(known: DataFrame, asked: DataFrame) -> DataFrame:
    """Add to ``asked`` the ``probability`` of being cancelled, learned from ``known``.

    Both come from ``closed_booking_features``. The logistic regression is barely
    regularised and unweighted, so its probabilities match the shares it has seen.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    model = _fitted(Pipeline(stages=[
        StringIndexer(inputCols=["channel", "rate_plan"], outputCols=["channel_ix", "plan_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix", "plan_ix"], outputCols=["channel_vec", "plan_vec"]),
        VectorAssembler(inputCols=["lead", "lead_squared", "gross", "channel_vec", "plan_vec"],
                        outputCol="features"),
        LogisticRegression(labelCol="cancelled", maxIter=50, regParam=0.0005),
    ]), known)
    return model.transform(asked).select(*asked.columns, vector_to_array("probability")[1].alias("probability"))


def daily_city_occupancy(occupancy: DataFrame, dim_property: DataFrame,
                         dim_date: DataFrame) -> DataFrame:
    """Share of listings occupied per city and night."""
    props = dim_property.select("property_key", "city")
    days = dim_date.select("date_key", "calendar_date")
    return (occupancy.join(props, "property_key").join(days, "date_key")
            .groupBy("city", "calendar_date")
            .agg(F.avg(F.col("is_occupied").cast("double")).alias("occupancy"),
                 F.count(F.lit(1)).alias("cells")))


def weekday_forecast(daily: DataFrame, start: dt.date, days: int, history_weeks: int) -> DataFrame:
    """``city, forecast_date, forecast, history_nights`` for ``days`` nights from ``start`` on.

    Every night is forecast as the city's mean occupancy on the same weekday over
    the ``history_weeks`` weeks before ``start``. Later nights are never used:
    they are still being booked.
    """
    night = F.col("calendar_date")
    since = start - dt.timedelta(weeks=history_weeks)
    by_weekday = (daily.filter((night >= F.lit(since)) & (night < F.lit(start)))
                  .groupBy("city", day_of_week_sunday0("calendar_date").alias("weekday"))
                  .agg(F.avg("occupancy").alias("forecast"),
                       F.count(F.lit(1)).alias("history_nights")))
    last = start + dt.timedelta(days=days - 1)
    return (by_weekday.withColumn("forecast_date", F.explode(F.sequence(F.lit(start), F.lit(last))))
            .filter(day_of_week_sunday0("forecast_date") == F.col("weekday"))
            .select("city", "forecast_date", "forecast", "history_nights"))


def seasonal_forecast(daily: DataFrame, start: dt.date, horizon_days: int = 28,
                      history_weeks: int = 8) -> DataFrame:
    """Forecast nightly occupancy per city in percent, from ``start`` on."""
    return weekday_forecast(daily, start, horizon_days, history_weeks).select(
        "city", "forecast_date", F.round(100 * F.col("forecast"), 1).alias("forecast_occupancy_pct"),
        "history_nights")


def forecast_accuracy(daily: DataFrame, as_of: dt.date, days: int = 28,
                      history_weeks: int = 8) -> DataFrame:
    """Forecast errors per city over the ``days`` nights before ``as_of``, which are held out.

    The baseline forecasts every night as the city's mean over the ``days`` nights before those.
    """
    start = as_of - dt.timedelta(days=days)
    night = F.col("calendar_date")
    before = (daily.filter((night >= F.lit(start - dt.timedelta(days=days))) & (night < F.lit(start)))
              .groupBy(F.col("city").alias("_b")).agg(F.avg("occupancy").alias("baseline")))
    forecast = weekday_forecast(daily, start, days, history_weeks).withColumnRenamed("city", "_f")
    actual = daily.filter((night >= F.lit(start)) & (night < F.lit(as_of)))
    nights = (actual.join(forecast, F.col("city").eqNullSafe(F.col("_f"))
                          & (night == F.col("forecast_date")), "left")
              .join(before, F.col("city").eqNullSafe(F.col("_b")), "left")
              .withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("forecast", "baseline")}))
    error = lambda c: 100 * F.avg(F.abs(F.col(c) - F.col("occupancy")))
    return nights.groupBy("city").agg(
        F.sum("cells").alias("property_nights"), (100 * F.avg("occupancy")).alias("actual_pct"),
        (100 * F.avg("forecast")).alias("forecast_pct"), error("forecast").alias("mae"),
        error("baseline").alias("baseline_mae"))
