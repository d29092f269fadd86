"""How corrected deliveries changed the published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.sources.landings import GROUP


def revenue_revision_history(clean: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per delivery: its month's revenue and from when to when it was the current figure.

    ``clean`` holds the clean trips of all deliveries with their ``landing_id``; they are
    added up before they meet the manifest's rows in ``delivered``.
    """
    sums = clean.groupBy("landing_id").agg(F.count("*").alias("n"), F.sum("total_amount").alias("total"))
    versions = delivered.join(sums, "landing_id", "left").select(
        "landing_id", *GROUP, F.col("landed_at").cast("timestamp").alias("valid_from"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_trips"), F.coalesce("total", F.lit(0.0)).alias("sum_total_amount"))
    order = Window.partitionBy(*GROUP).orderBy("valid_from", "landing_id")
    return versions.select(
        "landing_id", *GROUP, F.row_number().over(order).alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "total_trips", "sum_total_amount",
        (F.col("sum_total_amount") - F.lag("sum_total_amount").over(order)).alias("revenue_change"))
