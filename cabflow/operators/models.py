"""Fare and tip estimation with Spark MLlib, trained on earlier months and applied to a later one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.contracts import SILVER_COLUMNS
from cabflow.functions import duration_minutes

TRAIN_MONTHS, SCORE_MONTH = ("01", "02", "03", "04"), "05"
#: One weight per value of these, so that 23:00 needn't lie between 22:00 and noon, nor zone 7 between 6 and 8.
CATEGORIES = {
    "at_hour": F.hour, "on_weekday": F.dayofweek,
    "from_zone": "pulocationid", "to_zone": "dolocationid", "vendor": "vendorid",
}
CATEGORY_SLOTS = 4096


def _number(value: Column, most: float) -> Column:
    """A value within [0, ``most``], 0 where it is missing."""
    return F.least(F.greatest(F.nanvl(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(0.0)), F.lit(most))


def with_trip_features(trips: DataFrame) -> DataFrame:
    """``trips`` with what both models learn from: time, zones, vendor, distance, duration, passengers.

    A missing value is a category of its own, or 0 in a number.
    """
    pickup = F.col("tpep_pickup_datetime")
    categories = {name: (F.col(of) if isinstance(of, str) else of(pickup)) for name, of in CATEGORIES.items()}
    minutes = _number(duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"), 300.0)
    miles = _number(F.col("trip_distance"), 100.0)
    return trips.withColumns({name: F.coalesce(c.cast("string"), F.lit("missing")) for name, c in categories.items()} | {
        "minutes": minutes, "miles": miles, "log_minutes": F.log1p(minutes), "log_miles": F.log1p(miles),
        "passengers": _number(F.col("passenger_count"), 9.0)})


def fit_model(train: DataFrame, learner: Estimator, numbers: Sequence[str], path: str) -> None:
    """Fit ``learner`` on the trip features and ``numbers``, and save it to ``path``."""
    Pipeline(stages=[
        FeatureHasher(inputCols=list(CATEGORIES), outputCol="categories", numFeatures=CATEGORY_SLOTS),
        VectorAssembler(inputCols=["categories", *numbers], outputCol="features"),
        learner,
    ]).fit(train).write().overwrite().save(path)


def fare_features(kept: DataFrame) -> DataFrame:
    """Kept trips with plausible distance (0, 100] and duration [1, 180] minutes, plus features."""
    minutes = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    d = F.col("trip_distance")
    return with_trip_features(kept.where((d > 0) & (d <= 100) & ~F.isnan(d) & minutes.between(1, 180))).withColumn(
        "airport", F.coalesce(F.col("airport_fee") > 0, F.lit(False)).cast("double"))


def train_fare_model(kept: DataFrame, model_path: str) -> None:
    """Linear regression of the total charge, saved to ``model_path``."""
    learner = LinearRegression(labelCol="total_amount", maxIter=50, regParam=0.01, solver="l-bfgs")
    fit_model(fare_features(kept), learner, ["minutes", "miles", "airport"], model_path)


def estimate_fares(kept: DataFrame, model_path: str) -> DataFrame:
    """The silver columns and ``predicted_total`` of every plausible trip, from a saved model."""
    return PipelineModel.load(model_path).transform(fare_features(kept)).select(
        *SILVER_COLUMNS, F.col("prediction").alias("predicted_total"))


def train_tip_model(slips: DataFrame, model_path: str) -> None:
    """Logistic regression of whether a card-paid trip leaves a tip, from slips whose tip is known."""
    known = F.col("tip_amount").isNotNull() & ~F.isnan("tip_amount")
    learner = LogisticRegression(labelCol="tipped", maxIter=50, regParam=0.001)
    fit_model(_tip_features(slips.where(known)).withColumn("tipped", (F.col("tip_amount") > 0).cast("double")),
              learner, ["log_minutes", "log_miles", "passengers", "fare"], model_path)


def _tip_features(slips: DataFrame) -> DataFrame:
    return with_trip_features(slips).withColumn("fare", F.log1p(_number(F.col("fare_amount"), 500.0)))


def tip_probabilities(slips: DataFrame, model_path: str) -> DataFrame:
    """``slips`` with ``tip_probability`` from a saved model, whether or not the tip is known yet."""
    return PipelineModel.load(model_path).transform(_tip_features(slips)).select(
        *slips.columns, vector_to_array("probability")[1].alias("tip_probability"))
