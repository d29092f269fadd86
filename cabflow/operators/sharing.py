"""How many trips could have shared a cab."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.cleaning import dedupe_rows
from cabflow.operators.sizing import broadcast_if_small

UNKNOWN_ZONES = (264, 265)


def _runs(trips: DataFrame, keys: list[str], apart: int) -> DataFrame:
    """Join neighbours in time that are at most ``apart`` microseconds apart, within each group of ``keys``.

    Takes and returns rows of (first, last, trips).
    """
    order = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce((F.col("first") - F.lag("last").over(order) > apart).cast("int"), F.lit(1))
    return trips.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order)).groupBy(*keys, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")).drop("run")


def shared_ride_potential(
    kept: DataFrame, zones: DataFrame, minutes: int = 5, unknown: Collection[int] = UNKNOWN_ZONES
) -> DataFrame:
    """Per pickup zone and dropoff borough, the trips and the most pairs of them that could have shared a cab.

    Two trips can share if their pickups are at most ``minutes`` apart, and each trip
    is in one pair at most.  Repeated rows are one trip.  In a run of pickups without a
    longer gap, pairing neighbours in order leaves at most one trip over, and no pair
    crosses a gap; so a run of n trips gives n // 2 pairs.

    Runs are first built within each hour and then joined across hours.  The second step
    sees at most one row per ``minutes`` of the calendar, however busy a zone is.
    """
    places = broadcast_if_small(zones.where(~F.col("location_id").isin(*unknown)).select("location_id", "borough"))
    group = ["pulocationid", "dropoff_borough"]
    trips = (
        dedupe_rows(kept)
        .join(places.select(F.col("location_id").alias("pulocationid")), "pulocationid", "left_semi")
        .join(places.select(F.col("location_id").alias("dolocationid"), F.col("borough").alias("dropoff_borough")), "dolocationid")
    )
    at = F.unix_micros("tpep_pickup_datetime")
    instants = trips.groupBy(*group, F.date_trunc("hour", "tpep_pickup_datetime").alias("hour"), at.alias("first")).agg(
        F.count(F.lit(1)).alias("trips")).withColumn("last", F.col("first"))
    apart = minutes * 60_000_000
    return _runs(_runs(instants, [*group, "hour"], apart), group, apart).groupBy(*group).agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).cast("bigint").alias("shared_pairs"))
