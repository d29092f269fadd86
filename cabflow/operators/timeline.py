"""Trips along the calendar: how many are under way at once, and revenue day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STUDY_DAYS = dt.date(2023, 1, 1), dt.date(2023, 5, 31)
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """``trip_date``: every day from ``first`` to ``last``."""
    return spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("trip_date"))


def peak_trips_in_progress(trips: DataFrame, first: dt.date = STUDY_DAYS[0], last: dt.date = STUDY_DAYS[1]) -> DataFrame:
    """Per day, the most trips under way at one instant, and the first such instant.

    A trip is under way from its pickup up to, but not at, its dropoff.  It is cut at
    full hours, and each hour is swept on its own: trips that have begun earlier start
    with it.  Starts and ends at one instant are added up before the sweep, so an hour
    holds at most one row per distinct time however many trips there are.
    """
    begin, end = F.lit(first).cast("timestamp"), F.lit(last + dt.timedelta(days=1)).cast("timestamp")
    hour, next_hour = F.col("hour"), F.col("hour") + F.expr("INTERVAL 1 HOUR")
    parts = trips.where((F.col(PICKUP) < end) & (F.col(DROPOFF) > begin) & (F.col(PICKUP) < F.col(DROPOFF))).select(
        F.greatest(PICKUP, begin).alias("since"), F.least(DROPOFF, end).alias("until")).withColumn("hour", F.explode(F.sequence(
            F.date_trunc("hour", "since"), F.date_trunc("hour", F.col("until") - F.expr("INTERVAL 1 MICROSECOND")),
            F.expr("INTERVAL 1 HOUR"))))
    starts = F.struct(F.greatest("since", hour).alias("at"), F.lit(1).alias("change"))
    ends = F.when(F.col("until") < next_hour, F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    changes = parts.select("hour", F.explode(F.array_compact(F.array(starts, ends))).alias("e")).groupBy("hour", "e.at").agg(
        F.sum("e.change").alias("change"))
    swept = changes.select("hour", "at", F.sum("change").over(
        Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)).alias("trips"))
    peaks = swept.groupBy(F.to_date("hour").alias("trip_date")).agg(
        F.max(F.struct("trips", (-F.unix_micros("at")).alias("order"))).alias("peak"))
    return calendar(trips.sparkSession, first, last).join(peaks, "trip_date", "left").select(
        "trip_date", F.coalesce("peak.trips", F.lit(0)).cast("bigint").alias("peak_trips"),
        F.coalesce(F.timestamp_micros(-F.col("peak.order")), F.col("trip_date").cast("timestamp")).alias("peak_at"))


def daily_revenue_trend(trips: DataFrame, first: dt.date = STUDY_DAYS[0], last: dt.date = STUDY_DAYS[1]) -> DataFrame:
    """Per pickup day, trips and revenue, the week's mean and the ratio to the same weekday a week before.

    Days without trips count as zero.  The mean needs seven days and the ratio a day a week
    before with revenue; both are NULL otherwise.
    """
    day = F.to_date(PICKUP)
    sums = trips.where(day.between(F.lit(first), F.lit(last))).groupBy(day.alias("trip_date")).agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("total"))
    days = calendar(trips.sparkSession, first, last).join(sums, "trip_date", "left").select(
        "trip_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce("total", F.lit(0.0)).alias("sum_total_amount"))
    order = Window.orderBy("trip_date")  # one row per calendar day
    week = order.rowsBetween(-6, 0)
    return days.select(
        "*", F.when(F.count("*").over(week) == 7, F.avg("sum_total_amount").over(week)).alias("week_mean"),
        F.try_divide("sum_total_amount", F.lag("sum_total_amount", 7).over(order)).alias("week_ratio"))
