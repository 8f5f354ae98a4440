"""Booking states, guest behaviour and revenue recognition, each job taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import month_label
from innkeep.functions.money import net_of_fee
from innkeep.jobs.context import Warehouse
from innkeep.plans import staging as st
from innkeep.plans.models import OCCUPYING_STATUSES, with_fee_rate


def booking_state_as_of(spark: SparkSession, source_dir: str,
                        at_offset: int | None = None) -> DataFrame:
    """The booking table as it stood when the feed row ``at_offset`` had arrived.

    Feed rows count in order of arrival. The newest ``updated_at`` wins, feed rows
    win ties, so a late row that is older than the known state changes nothing.
    ``at_offset`` defaults to the last offset of batch 4.
    """
    wh = Warehouse(spark, source_dir)
    feed = wh.raw("booking_feed")
    if at_offset is None:
        at_offset = feed.filter("batch_id = 4").agg(F.max("feed_offset")).first()[0]
    reached = feed.filter(F.col("feed_offset") <= F.lit(at_offset)).agg(F.max_by(
        F.struct("received_at", "feed_offset"), "feed_offset")).scalar()
    arrived = st.stg_bookings(feed.filter(F.struct("received_at", "feed_offset") <= reached),
                              keep=("feed_offset",))
    return st.states_with_feed(wh.current_bookings, arrived)


def guest_channel_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often guests went from one channel to another between two bookings in a row."""
    stays = Warehouse(spark, source_dir).current_bookings.filter(
        F.col("booking_status").isin(*OCCUPYING_STATUSES)
        & F.col("guest_id").isNotNull() & F.col("created_at").isNotNull())
    order = Window.partitionBy("guest_id").orderBy("created_at", "booking_id")
    before = F.lag(F.struct("channel_code")).over(order)
    return (stays.withColumn("_before", before).filter(F.col("_before").isNotNull())
            .groupBy(F.col("_before.channel_code").alias("from_channel"),
                     F.col("channel_code").alias("to_channel"), "guest_id")
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("from_channel", "to_channel")
            .agg(F.sum("_n").alias("shifts"), F.count(F.lit(1)).alias("guests")))


def deferred_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue booked, earned by nights stayed, and still owed, per calendar month.

    After ``k`` of its ``n`` nights a booking has earned ``net x k / n``, rounded to
    cents, so its months add up to its net revenue exactly.
    """
    money = "decimal(22,2)"
    wh = Warehouse(spark, source_dir)
    stays = (with_fee_rate(wh.current_bookings, wh.fees)
             .withColumn("nights", F.datediff("check_out_date", "check_in_date"))
             .withColumn("net_revenue", net_of_fee("gross_amount", "fee_rate"))).filter(
        F.col("booking_status").isin(*OCCUPYING_STATUSES) & F.col("created_at").isNotNull()
        & F.col("net_revenue").isNotNull() & (F.col("nights") > 0))
    booked = stays.groupBy(month_label("created_at").alias("month")).agg(
        F.sum("net_revenue").cast(money).alias("booked"))

    def earned_before(day: F.Column) -> F.Column:
        k = F.least(F.greatest(F.datediff(day, "check_in_date"), F.lit(0)), F.col("nights"))
        return F.round(F.col("net_revenue") * k / F.col("nights"), 2)

    months = F.sequence(F.trunc("check_in_date", "month"),
                        F.trunc(F.date_sub("check_out_date", 1), "month"), F.expr("interval 1 month"))
    start = F.col("start")
    earned = (stays.withColumn("start", F.explode(months))
              .groupBy(month_label("start").alias("month"))
              .agg(F.sum(earned_before(F.add_months(start, 1)) - earned_before(start))
                   .cast(money).alias("earned")))
    both = booked.join(earned, "month", "full_outer").select(
        "month", *[F.coalesce(c, F.lit(0)).cast(money).alias(c) for c in ("booked", "earned")])
    # One row per month: few enough to be ordered in one task.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("deferred", F.sum(F.col("booked") - F.col("earned")).over(so_far).cast(money))


def booking_pickup_by_stay_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking pace: nights on the books per stay month after each feed batch, and the change.

    Every booking's states are put in order once. What a batch adds or takes away
    then follows from the states before and after it, without rebuilding the
    booking table per batch.
    """
    wh = Warehouse(spark, source_dir)
    others = ["feed_offset", "booking_status", "check_in_date", "check_out_date"]
    feed = st.stg_bookings(wh.raw("booking_feed"), keep=("batch_id", "feed_offset"))
    known = wh.current_bookings.withColumns({"batch_id": F.lit(None).cast("int"),
                                             "feed_offset": F.lit(None).cast("bigint")})
    rows = feed.unionByName(known).groupBy("booking_id", "batch_id").agg(
        F.max(F.struct("updated_at", *others)).alias("row"))
    # The extract has no batch and comes first.
    so_far = Window.partitionBy("booking_id").orderBy(F.asc_nulls_first("batch_id"))
    states = rows.withColumn("after", F.max("row").over(so_far)).withColumn(
        "before", F.lag("after").over(so_far))
    signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("after").alias("s")),
                               F.struct(F.lit(-1).alias("sign"), F.col("before").alias("s"))))
    stays = states.select("batch_id", signed.alias("x")).select("batch_id", "x.sign", "x.s.*").filter(
        F.col("booking_status").isin(*OCCUPYING_STATUSES)
        & (F.col("check_in_date") < F.col("check_out_date")))
    months = F.sequence(F.trunc("check_in_date", "month"),
                        F.trunc(F.date_sub("check_out_date", 1), "month"), F.expr("interval 1 month"))
    nights = F.datediff(F.least("check_out_date", F.add_months("start", 1)),
                        F.greatest("check_in_date", "start"))
    moves = (stays.withColumn("start", F.explode(months))
             .groupBy("batch_id", month_label("start").alias("month"))
             .agg(F.sum(F.col("sign") * nights).alias("pickup")))
    # One row per month and batch, batches without a change included.
    batches = [r[0] for r in wh.raw("booking_feed").select("batch_id").distinct().collect()]
    every = F.array(*[F.lit(b) for b in [None, *batches]]).cast("array<int>")
    cells = (moves.select("month").distinct().withColumn("batch_id", F.explode(every))
             .withColumn("pickup", F.lit(0)))
    by_month = Window.partitionBy("month").orderBy(F.asc_nulls_first("batch_id"))
    return (moves.unionByName(cells).groupBy("month", "batch_id").agg(F.sum("pickup").alias("pickup"))
            .withColumn("nights", F.sum("pickup").over(by_month))
            .filter(F.col("batch_id").isNotNull()
                    & ((F.col("nights") > 0) | (F.col("nights") > F.col("pickup"))))
            .select("batch_id", "month", "nights", "pickup"))


def revenue_bridge_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each stay month's net revenue moved between the extract and the end of the feed.

    ``opening`` plus the five causes equals ``closing``.
    """
    wh = Warehouse(spark, source_dir)

    def valued(states: DataFrame, name: str) -> DataFrame:
        live = F.col("booking_status").isin(*OCCUPYING_STATUSES) & F.col("check_in_date").isNotNull()
        value = F.coalesce(net_of_fee("gross_amount", "fee_rate"), F.lit(0)).cast("decimal(12,2)")
        return with_fee_rate(states, wh.fees).select("booking_id", F.struct(
            F.coalesce(live, F.lit(False)).alias("live"), month_label("check_in_date").alias("month"),
            value.alias("value")).alias(name))

    feed = st.stg_bookings(wh.raw("booking_feed"), keep=("feed_offset",))
    both = valued(wh.current_bookings, "old").join(
        valued(st.states_with_feed(wh.current_bookings, feed), "new"), "booking_id", "right")
    was, now = F.coalesce(F.col("old.live"), F.lit(False)), F.col("new.live")
    stayed = F.col("old.month") == F.col("new.month")
    leaving = F.when(~now, "lost").when(stayed, "repriced").otherwise("moved")
    coming = (F.when(F.col("old").isNull(), "added").when(~was, "revived")
              .when(stayed, "repriced").otherwise("moved"))

    def entry(month: str, cause: F.Column, value: F.Column) -> F.Column:
        return F.struct(F.col(month).alias("month"), cause.alias("cause"), value.alias("value"))

    entries = F.array(F.when(was, entry("old.month", F.lit("opening"), F.col("old.value"))),
                      F.when(was, entry("old.month", leaving, -F.col("old.value"))),
                      F.when(now, entry("new.month", coming, F.col("new.value"))),
                      F.when(now, entry("new.month", F.lit("closing"), F.col("new.value"))))
    causes = ["opening", "added", "lost", "revived", "moved", "repriced", "closing"]
    return (both.select(F.explode(F.array_compact(entries)).alias("e")).groupBy("e.month").agg(
        *[F.coalesce(F.sum(F.when(F.col("e.cause") == c, F.col("e.value"))), F.lit(0))
          .cast("decimal(22,2)").alias(c) for c in causes]))


def booking_cancellation_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of bookings of earlier seasons cancelled by so many days before check-in, per channel."""
    cancelled = F.lower("status") == "cancelled"
    rows = Warehouse(spark, source_dir).raw("closed_bookings").filter(
        F.col("status").isNotNull() & F.col("check_in").isNotNull()
        & (~cancelled | F.col("cancelled_at").isNotNull()))
    days = F.when(cancelled, F.datediff("check_in", F.to_date("cancelled_at")))
    counts = (rows.groupBy(F.lower("channel").alias("channel_code"), days.alias("days_before"))
              .agg(F.count(F.lit(1)).alias("cancelled")))
    channel = Window.partitionBy("channel_code")
    earlier = channel.orderBy(F.desc_nulls_last("days_before"))
    return (counts.withColumn("bookings", F.sum("cancelled").over(channel))
            .withColumn("cancelled_pct", 100.0 * F.sum("cancelled").over(earlier) / F.col("bookings"))
            .filter(F.col("days_before").isNotNull())
            .select("channel_code", "days_before", "bookings", "cancelled", "cancelled_pct"))
