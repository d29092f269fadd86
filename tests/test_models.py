"""Held-out quality of the fare model and sanity of the other learned outputs."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cabflow.operators import forecast, models
from cabflow.plans import reports
from cabflow.sources.trips import unified_trips
from cabflow.operators.cleaning import keep_clean
from cabflow.operators.models import fare_features

from tests.helpers import data_dir


def test_fare_model_beats_mean_baseline_on_may(spark):
    folder = data_dir("sf0.01")
    scored = reports.fare_model(spark, folder)
    train = fare_features(keep_clean(unified_trips(spark, folder))).where(F.col("mes") != "05")
    mean = train.agg(F.avg("total_amount")).first()[0]
    row = scored.agg(
        F.sqrt(F.avg((F.col("predicted_total") - F.col("total_amount")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("total_amount")) ** 2)).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.n > 0 and set(r.mes for r in scored.select("mes").distinct().collect()) == {"05"}
    assert row.model <= 0.85 * row.baseline


def test_tips_of_a_later_month_are_told_apart(spark):
    scored = reports.tip_model(spark, data_dir("sf0.1"))
    known = scored.where("tip_amount IS NOT NULL").selectExpr("tip_probability AS p", "tip_amount > 0 AS tipped").toPandas()
    assert known.p.between(0, 1).all() and abs(known.p.mean() - known.tipped.mean()) < 0.05
    ranks, n = known.p.rank(), known.tipped.sum()
    auc = (ranks[known.tipped].sum() - n * (n + 1) / 2) / (n * (len(known) - n))
    assert auc > 0.7, auc


def test_every_slip_has_a_tip_probability(spark, tmp_path):
    path = str(tmp_path / "model")
    scored = reports.tip_model(spark, data_dir("odd"), path)
    slips = spark.read.parquet(f"{data_dir('odd')}/card_slips.parquet").where("mes = '05'")
    assert scored.where("tip_probability BETWEEN 0 AND 1").count() == slips.count()
    blank = slips.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in slips.schema.fields])
    assert 0 < models.tip_probabilities(blank, path).first().tip_probability < 1


def test_demand_forecast_has_every_zone_and_hour_of_june(spark):
    fc = reports.demand_forecast(spark, data_dir("sf0.001")).cache()
    zones = fc.select("pulocationid").distinct().count()
    assert zones > 100 and fc.count() == fc.select("pulocationid", "forecast_hour").distinct().count() == zones * 30 * 24
    bounds = fc.agg(F.min("forecast_hour"), F.max("forecast_hour"), F.min("expected_trips")).first()
    assert str(bounds[0]) == "2023-06-01 00:00:00" and str(bounds[1]) == "2023-06-30 23:00:00" and bounds[2] == 0


def test_anomaly_scores_rank_flagged_trips_high(spark):
    folder = data_dir("sf0.01")
    scores = reports.trip_anomaly_scores(spark, folder)
    assert scores.count() == unified_trips(spark, folder).count()
    far = scores.where(F.col("trip_distance") > 1000).agg(F.min("anomaly_score")).first()[0]
    typical = scores.agg(F.percentile_approx("anomaly_score", 0.5)).first()[0]
    assert far is None or far > 3 * typical
    assert not math.isnan(typical)


def test_reversed_trips_refunds_and_rare_zones_score_high(spark):
    scores = reports.trip_anomaly_scores(spark, data_dir("sf0.01")).cache()
    typical = scores.agg(F.percentile_approx("anomaly_score", 0.5)).first()[0]
    refunds = scores.where("total_amount < 0").agg(F.min("anomaly_score"), F.count("*")).first()
    assert refunds[1] > 0 and refunds[0] > 2 * typical
    trips = unified_trips(spark, data_dir("sf0.01"))
    for odd, z in [("tpep_dropoff_datetime < tpep_pickup_datetime", "z_log_minutes"),
                   ("dolocationid NOT BETWEEN 1 AND 265", "z_dolocationid")]:
        few = forecast.trip_anomaly_scores(trips.withColumn("landing_id", F.expr(f"int({odd})")))
        median = {r[0]: r[1] for r in few.groupBy("landing_id").agg(F.percentile_approx(z, 0.5)).collect()}
        assert median[1] > median[0] and median[1] > 1, (odd, median)


def test_months_without_a_delivery_count_for_nothing(spark):
    trips = spark.sql("""SELECT 7L AS pulocationid, h AS tpep_pickup_datetime FROM (
        SELECT explode(sequence(timestamp'2023-01-01', timestamp'2023-03-31 23:00', interval 1 hour)) AS h) WHERE month(h) <> 2""")
    got = forecast.demand_forecast(trips, [dt.date(2023, 3, 1), dt.date(2023, 1, 1)])
    assert {r.expected_trips for r in got.collect()} == {1.0} and got.count() == 30 * 24


def test_demand_forecast_holds_out_may(spark):
    folder = data_dir("sf0.01")
    kept = keep_clean(unified_trips(spark, folder))
    fc = forecast.demand_forecast(kept, [dt.date(2023, m, 1) for m in range(1, 5)])
    p = F.col("tpep_pickup_datetime")
    actual = (
        kept.where((p >= F.lit("2023-05-01").cast("timestamp")) & (p < F.lit("2023-06-01").cast("timestamp"))
                   & F.col("pulocationid").isNotNull())
        .groupBy("pulocationid", F.date_trunc("hour", p).alias("forecast_hour")).count()
    )
    joined = fc.join(actual, ["pulocationid", "forecast_hour"], "full").fillna(0.0, ["expected_trips"]).fillna(0, ["count"])
    row = joined.agg(
        F.sqrt(F.avg((F.col("expected_trips") - F.col("count")) ** 2)).alias("rmse"),
        F.sqrt(F.avg(F.col("count") ** 2)).alias("zero_rmse"),
    ).first()
    assert row.rmse < row.zero_rmse  # better than forecasting no trips at all
    per_zone = joined.groupBy("pulocationid").agg(
        F.sum("expected_trips").alias("e"), F.sum("count").alias("a"))
    assert per_zone.agg(F.corr("e", "a")).first()[0] > 0.9  # busy zones are forecast as busy
