"""The batch stage history: summaries and what still has to run after a stop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.sources.landings import current_landings

DEFAULT_STAGES = ("bronze", "silver", "gold_monthly_revenue", "gold_hourly_passengers")


def stage_run_report(runs: DataFrame) -> DataFrame:
    """Per (dataset, stage): runs by status and the duration of finished runs."""
    status = F.col("status")
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1e6)
    return runs.groupBy("dataset", "stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "success").alias("success"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "skipped").alias("skipped"),
        F.count_if(status == "running").alias("running"),
        F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def pending_stages(
    landings: DataFrame, runs: DataFrame, stages: Sequence[str] = DEFAULT_STAGES
) -> DataFrame:
    """Stages each month still needs for its current delivered landing.

    A stage is done only by a 'success' run for the current landing; failed,
    skipped and unfinished runs, and runs for superseded landings, do not
    count.  Months with no delivered landing need nothing.
    """
    current = (
        current_landings(landings)
        .where(F.col("current_landing_id").isNotNull())
        .select("dataset", "ano", "mes", F.col("current_landing_id").alias("landing_id"))
    )
    wanted = current.withColumn("stage", F.explode(F.array(*[F.lit(s) for s in stages])))
    done = runs.where(F.col("status") == "success").select("dataset", "stage", "landing_id").distinct()
    return wanted.join(done, ["dataset", "stage", "landing_id"], "left_anti").select(
        "dataset", "ano", "mes", "stage", "landing_id"
    )
