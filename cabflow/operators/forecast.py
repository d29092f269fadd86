"""Demand forecast and unsupervised anomaly scores for trips."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.contracts import PARTITION_KEYS
from cabflow.functions import duration_minutes
from cabflow.operators.quality import parts_sum
from cabflow.operators.sizing import broadcast_if_small


def _month_hours(month: Column) -> Column:
    """Every hour of the month that begins on the day ``month``, as an array."""
    hour = F.expr("INTERVAL 1 HOUR")
    return F.sequence(month.cast("timestamp"), F.add_months(month, 1).cast("timestamp") - hour, hour)


def demand_forecast(kept: DataFrame, history: Sequence[dt.date]) -> DataFrame:
    """Expected pickups for every zone and every hour of the month after the last of ``history``.

    ``history`` names the first day of each month whose trips are known.  The expectation
    for an hour is the zone's mean trips over the history's hours with the same weekday
    and hour of day; hours without a trip count as zero, and months that are not in
    ``history`` not at all.  The zones are those with a trip in the history.  Trips are
    reduced to (zone, weekday, hour) counts before anything else.
    """
    slot = ["weekday", "hora"]
    p, months = F.col("tpep_pickup_datetime"), sorted(set(history))
    counts = (
        kept.where(F.trunc(p, "month").isin(months) & F.col("pulocationid").isNotNull())
        .groupBy("pulocationid", F.dayofweek(p).alias("weekday"), F.hour(p).alias("hora"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    known = kept.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    slots = known.select(F.explode(_month_hours(F.col("month"))).alias("hour")).groupBy(
        F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("hora")).agg(F.count(F.lit(1)).alias("slots"))
    rate = counts.join(F.broadcast(slots), slot).select("pulocationid", *slot, (F.col("trips") / F.col("slots")).alias("rate"))
    following = (months[-1] + dt.timedelta(days=31)).replace(day=1)
    wanted = (
        counts.select("pulocationid").distinct()
        .select("pulocationid", F.explode(_month_hours(F.lit(following))).alias("forecast_hour"))
        .withColumns({"weekday": F.dayofweek("forecast_hour"), "hora": F.hour("forecast_hour")})
    )
    return wanted.join(rate, ["pulocationid", *slot], "left").select(
        "pulocationid", "forecast_hour", F.coalesce("rate", F.lit(0.0)).alias("expected_trips"))


MEASURES = ("log_distance", "log_minutes", "log_charge", "log_charge_per_mile", "parts_gap")
ZONES = ("pulocationid", "dolocationid")


def _signed_log(value: Column) -> Column:
    """Logarithm of the size with the value's sign, so impossible negatives lie far from the rest."""
    return F.signum(value) * F.log1p(F.abs(value))


def _robust_z(value: Column, quartiles: Column) -> Column:
    """Distance from the median in standard deviations, estimated as IQR / 1.349."""
    return (value - quartiles[1]) / F.greatest((quartiles[2] - quartiles[0]) / F.lit(1.349), F.lit(1e-6))


def _zone_rarity(trips: DataFrame, keys: Sequence[str], zone: str) -> DataFrame:
    """``z_<zone>`` per file month and zone: how much rarer the zone is than that of the month's usual trip."""
    zones = trips.groupBy(*keys, zone).agg(F.count(F.lit(1)).alias("n")).withColumn("rarity", -F.log("n"))
    usual = zones.groupBy(*keys).agg(F.percentile("rarity", [0.25, 0.5, 0.75], F.col("n")).alias("q"))
    rare = F.greatest(_robust_z(F.col("rarity"), F.col("q")), F.lit(0.0))
    return zones.join(F.broadcast(usual), list(keys)).select(*keys, zone, rare.alias(f"z_{zone}"))


def trip_anomaly_scores(df: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """A label-free unusualness score per trip: its largest robust z over seven measures.

    Distance, duration, charge, charge per mile and the gap between the total and
    its parts are compared with the file month's median and interquartile
    range.  Reversed times, negative distances and refunds keep their sign and so
    lie far out.  The other two measures are how rare the pickup and the dropoff
    zone are; an unknown zone counts as a zone of its own.
    """
    minutes = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    d, t = F.col("trip_distance"), F.col("total_amount")
    trips = df.withColumns({c: F.coalesce(c, F.lit(-1)) for c in ZONES}).withColumns({
        "log_distance": _signed_log(d),
        "log_minutes": _signed_log(minutes),
        "log_charge": _signed_log(t),
        "log_charge_per_mile": _signed_log(F.when(d > 0, t / d)),
        "parts_gap": t - parts_sum(),
    })
    trips = trips.withColumns({m: F.when(~F.isnan(m), F.col(m)) for m in MEASURES})
    quartiles = trips.groupBy(*keys).agg(
        *[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_q") for m in MEASURES])
    scored = trips.join(F.broadcast(quartiles), list(keys))
    for zone in ZONES:
        scored = scored.join(broadcast_if_small(_zone_rarity(trips, keys, zone)), [*keys, zone])
    zs = {f"z_{m}": F.abs(_robust_z(F.col(m), F.col(f"{m}_q"))) for m in MEASURES}
    zs |= {f"z_{zone}": F.col(f"z_{zone}") for zone in ZONES}
    return scored.select(
        "landing_id", *keys, "tpep_pickup_datetime", "trip_distance", "total_amount",
        *[z.alias(name) for name, z in zs.items()],
        F.greatest(*[F.coalesce(z, F.lit(0.0)) for z in zs.values()]).alias("anomaly_score"),
    )
