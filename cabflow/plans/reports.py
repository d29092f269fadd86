"""Batch reports over a data folder, each a function of (spark, data_dir).

``data_dir`` holds the raw trip tables, the landing manifest, the stage-run
log and the zone lookup as ``<name>.parquet``.  Every report starts from
the unified current trips, so its work grows with the deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import (
    cleaning,
    forecast,
    graph,
    marts,
    models,
    outliers,
    profile,
    quality,
    revisions,
    schema,
    sharing,
    timeline,
    zones,
)
from cabflow.session import new_run_dir, pin_utc, shared_dir
from cabflow.sources.files import scan_parquet, table_path
from cabflow.sources.landings import DELIVERED, current_landings, keep_landings
from cabflow.sources.trips import (
    CARD_SLIPS_TABLE,
    MANIFEST_TABLE,
    RAW_TRIP_TABLES,
    ZONES_TABLE,
    raw_trip_paths,
    unified_trips,
)


def _unified(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return unified_trips(spark, data_dir)


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_clean(_unified(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_unified(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, ZONES_TABLE))


def unify_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of every month in one table with the lenient contract."""
    return _unified(spark, data_dir)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver-rule rows of every month's current delivery."""
    return _clean(spark, data_dir)


def clean_trips_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stricter documented checklist over every month's current delivery."""
    return cleaning.clean_trips_strict(_unified(spark, data_dir))


def dedupe_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean rows."""
    return cleaning.dedupe_rows(_clean(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue mart over all clean trips."""
    return marts.monthly_revenue(_clean(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every study day, with the week's mean and the ratio to a week before."""
    return timeline.daily_revenue_trend(_clean(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study day, the most clean trips under way at once and when that was."""
    return timeline.peak_trips_in_progress(_clean(spark, data_dir))


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and dropoff borough, how many pairs of trips could have shared a cab."""
    return sharing.shared_ride_potential(_kept(spark, data_dir), _zones(spark, data_dir))


def revenue_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each month's revenue, superseded deliveries included."""
    pin_utc(spark)
    delivered = scan_parquet(spark, table_path(data_dir, MANIFEST_TABLE)).where(F.col("status") == DELIVERED)
    raw = [keep_landings(scan_parquet(spark, p), delivered.select("landing_id")) for p in raw_trip_paths(data_dir)]
    return revisions.revenue_revision_history(cleaning.clean_trips(schema.union_drifted(raw), ("landing_id",)), delivered)


def monthly_revenue_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue mart, months in order: the average charge per month."""
    return marts.monthly_revenue(_clean(spark, data_dir)).orderBy("ano", "mes")


def hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly passengers mart over all clean trips."""
    return marts.hourly_passengers(_clean(spark, data_dir))


def revenue_by_trip_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.revenue_by_trip_month(_clean(spark, data_dir))


def hourly_trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hourly_trips_by_zone(_kept(spark, data_dir))


def revenue_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.revenue_by_pickup_zone(_kept(spark, data_dir), _zones(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.borough_flows(_kept(spark, data_dir), _zones(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_pickup_zones(_kept(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.payment_mix_by_month(_unified(spark, data_dir))


def approx_distinct_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_distinct_routes_by_month(_kept(spark, data_dir))


def approx_amount_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_amount_quantiles_by_month(_clean(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(_unified(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(_unified(spark, data_dir))


def null_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile_by_month(_unified(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_stats(_unified(spark, data_dir))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.time_bounds(_unified(spark, data_dir))


def trip_duration_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.trip_duration_speed(_unified(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.late_arrival_report(_unified(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_rows_report(_unified(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_unified(spark, data_dir))


def quality_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report_by_month(_unified(spark, data_dir))


def violation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows breaking the long-distance check."""
    return quality.violation_sample(_unified(spark, data_dir), "long_distance", 5)


def drop_suspect_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_suspect_trips(_unified(spark, data_dir))


def _check(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.flagged_rows(_unified(spark, data_dir), name)

    run.__name__ = f"check_{name}"
    run.__doc__ = f"Rows of the unified trips flagged by the {name.replace('_', ' ')} check."
    return run


check_outside_year = _check("outside_year")
check_reversed_times = _check("reversed_times")
check_non_positive_amount = _check("non_positive_amount")
check_passenger_range = _check("passenger_range")
check_charged_no_distance = _check("charged_no_distance")
check_long_duration = _check("long_duration")
check_long_distance = _check("long_distance")
check_outside_scope = _check("outside_scope")
check_location_ids = _check("location_ids")
check_rate_code = _check("rate_code")
check_fare_total = _check("fare_total")
check_speed = _check("speed")
check_payment_type = _check("payment_type")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip table's columns against the 19-column trip contract."""
    schemas = {t: scan_parquet(spark, table_path(data_dir, t)).schema for t in RAW_TRIP_TABLES}
    return schema.schema_drift_report(spark, schemas)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of the zones in the graph of kept trips."""
    shared_dir(spark)
    return graph.zone_flow_rank(_kept(spark, data_dir), _zones(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, three-sigma trimming of the charge per mile until stable."""
    shared_dir(spark)
    return outliers.iterative_outlier_trim(_kept(spark, data_dir))


def zone_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names that collide after normalisation."""
    return zones.zone_name_conflicts(_zones(spark, data_dir))


def fare_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fare estimates for May from a model of January to April.

    The model is saved to ``model_path`` (default: a new folder below the shared one)
    for ``models.estimate_fares`` to use again.
    """
    kept, path = _kept(spark, data_dir), model_path or new_run_dir(spark, "fare-model")
    models.train_fare_model(kept.where(F.col("mes").isin(*models.TRAIN_MONTHS)), path)
    return models.estimate_fares(kept.where(F.col("mes") == models.SCORE_MONTH), path)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected pickups per zone and hour for the month after the last delivery, from all delivered months."""
    delivered = current_landings(scan_parquet(spark, table_path(data_dir, MANIFEST_TABLE))).where("delivered_count > 0")
    months = [dt.date(int(r.ano), int(r.mes), 1) for r in delivered.select("ano", "mes").collect()]
    return forecast.demand_forecast(_kept(spark, data_dir), months)


def tip_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """May's card slips with the probability of a tip, from a model of January to April.

    The model is saved to ``model_path`` as in ``fare_model``, for ``models.tip_probabilities``.
    """
    pin_utc(spark)
    slips = scan_parquet(spark, table_path(data_dir, CARD_SLIPS_TABLE))
    path = model_path or new_run_dir(spark, "tip-model")
    models.train_tip_model(slips.where(F.col("mes").isin(*models.TRAIN_MONTHS)), path)
    return models.tip_probabilities(slips.where(F.col("mes") == models.SCORE_MONTH), path)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A robust, label-free unusualness score for every unified trip."""
    return forecast.trip_anomaly_scores(_unified(spark, data_dir))
