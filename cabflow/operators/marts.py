"""Gold marts and the questions answered from them.

Every mart is one hash aggregate: partial aggregation on the map side,
one shuffle of at most (groups x tasks) rows, then the final aggregate.
Lookups against the zone table join after the aggregate, so the join sees
one row per group, never per trip, and a hot pickup zone causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.contracts import PARTITION_KEYS
from cabflow.functions import round_half_up
from cabflow.operators.sizing import broadcast_if_small


def monthly_revenue(fact: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Per file month: trips, unrounded total charged, mean charge to 2 places."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("sum_total_amount"),
        round_half_up(F.avg("total_amount")).alias("avg_total_amount"),
    )


def monthly_tips(fact: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Per file month: card slips, those with a tip, unrounded total tipped, mean tip to 2 places."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_slips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_slips"),
        F.sum("tip_amount").alias("sum_tip_amount"),
        round_half_up(F.avg("tip_amount")).alias("avg_tip_amount"),
    )


def with_hour(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """``hora``: the 0-23 hour of the pickup's wall-clock time."""
    return df.withColumn("hora", F.hour(ts))


def hourly_passengers(fact: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Per file month and pickup hour: trips, passengers, mean passengers to 2 places."""
    return with_hour(fact).groupBy(*keys, "hora").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").alias("sum_passengers"),
        round_half_up(F.avg("passenger_count")).alias("avg_passenger_count"),
    )


def average_amount_by_month(gold: DataFrame) -> DataFrame:
    """Average charge per trip for each month, read off the monthly mart."""
    return gold.select(
        "ano", "mes", F.col("avg_total_amount").alias("media_valor_total_recebido")
    ).orderBy("ano", "mes")


def average_passengers_by_hour(gold: DataFrame, ano: str = "2023", mes: str = "05") -> DataFrame:
    """Average passengers per trip at each hour of one month, off the hourly mart.

    The month test is on the partition columns, so only that partition is read.
    """
    return (
        gold.where((F.col("ano") == F.lit(ano)) & (F.col("mes") == F.lit(mes)))
        .select(
            F.col("hora").cast("int").alias("hora_do_dia"),
            F.col("avg_passenger_count").alias("media_passageiros"),
        )
        .orderBy("hora_do_dia")
    )


def revenue_by_trip_month(clean: DataFrame) -> DataFrame:
    """Revenue by the calendar month a trip started, whatever file it came in."""
    p = F.col("tpep_pickup_datetime")
    return clean.groupBy(
        F.year(p).alias("trip_year"), F.month(p).alias("trip_month")
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("sum_total_amount"),
        round_half_up(F.avg("total_amount")).alias("avg_total_amount"),
    )


def hourly_trips_by_zone(kept: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Kept trips and passengers per file month, pickup zone and hour."""
    return with_hour(kept).groupBy(*keys, "pulocationid", "hora").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").alias("sum_passengers"),
    )


def revenue_by_pickup_zone(
    kept: DataFrame, zones: DataFrame, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Revenue and trips per file month and pickup zone, with the zone's names."""
    per_zone = kept.groupBy(*keys, "pulocationid").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("sum_total_amount"),
        F.avg("total_amount").alias("_avg"),
    )
    lookup = broadcast_if_small(
        zones.select(F.col("location_id").alias("pulocationid"), "borough", "zone")
    )
    return per_zone.join(lookup, "pulocationid", "left").select(
        *keys, "pulocationid", "borough", "zone", "total_trips", "sum_total_amount",
        round_half_up("_avg").alias("avg_total_amount"),
    )


def borough_flows(
    kept: DataFrame, zones: DataFrame, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs per file month.

    Aggregates to zone pairs first (bounded by zones squared per month),
    labels both ends from the broadcast lookup, then re-aggregates.
    """
    pairs = kept.groupBy(*keys, "pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    lookup = broadcast_if_small(zones.select("location_id", "borough"))
    pu = lookup.select(F.col("location_id").alias("pulocationid"),
                       F.col("borough").alias("pickup_borough"))
    do = lookup.select(F.col("location_id").alias("dolocationid"),
                       F.col("borough").alias("dropoff_borough"))
    labelled = pairs.join(pu, "pulocationid", "left").join(do, "dolocationid", "left")
    return labelled.groupBy(*keys, "pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("total_trips"), F.sum("amount").alias("sum_total_amount")
    )


def top_pickup_zones(
    kept: DataFrame, k: int = 10, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Per file month, the ``k`` pickup zones with most kept trips and their share.

    Ranks the per-zone counts (one row per zone and month), not the trips.
    NULL ids count towards the month's total but are not ranked.
    """
    per_zone = kept.groupBy(*keys, "pulocationid").agg(F.count(F.lit(1)).alias("total_trips"))
    month = Window.partitionBy(*keys)
    ranked = (
        per_zone.withColumn("_month_trips", F.sum("total_trips").over(month))
        .where(F.col("pulocationid").isNotNull())
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*keys).orderBy(F.desc("total_trips"), F.asc("pulocationid"))
            ),
        )
        .where(F.col("rank") <= k)
    )
    return ranked.select(
        *keys, F.col("rank").cast("int"), "pulocationid", "total_trips",
        (F.col("total_trips") / F.col("_month_trips")).alias("share"),
    )


def payment_mix_by_month(df: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Trips, charges and tips per file month and payment type (NULL its own group)."""
    return df.groupBy(*keys, "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("sum_total_amount"),
        F.sum("tip_amount").alias("sum_tip_amount"),
    )


def approx_distinct_routes_by_month(
    kept: DataFrame, rsd: float = 0.01, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Estimated distinct (pickup, dropoff) zone pairs per month (HyperLogLog++).

    Pairs with a NULL id are left out.  The sketch is merged map-side, so
    the shuffle carries one sketch per month and task.
    """
    pair = F.when(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull(),
        F.struct("pulocationid", "dolocationid"),
    )
    return kept.groupBy(*keys).agg(F.approx_count_distinct(pair, rsd).alias("distinct_routes"))


def approx_amount_quantiles_by_month(
    clean: DataFrame, accuracy: int = 10000, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the charge per month.

    Rank error is at most count/accuracy; sketches merge map-side.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy(*keys).agg(q.alias("_q")).select(
        *keys, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
