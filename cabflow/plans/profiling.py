"""The exploratory profiling job as one scheduled run.

Shape, missing counts, the thirteen check counts and the pickup time bounds
come from a single aggregate (one scan) and the samples of all checks from
another; statistics are merged from stored ones of each delivery.  Every section is
written to a table of the lake, and a long (section, item, value) summary is returned.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.contracts import PARTITION_KEYS
from cabflow.functions import is_missing
from cabflow.operators import profile, quality
from cabflow.plans.lake import Lake
from cabflow.session import pin_utc
from cabflow.sources.files import scan_parquet, table_path
from cabflow.sources.landings import current_landing_ids
from cabflow.sources.tables import (
    LayerTable,
    overwrite_table,
    replace_present_partitions,
    scan_table,
    scan_table_optional,
)
from cabflow.sources.trips import MANIFEST_TABLE, unified_trips

SAMPLE_CHECKS = ("outside_year", "reversed_times", "non_positive_amount", "passenger_range",
                 "charged_no_distance", "long_duration", "long_distance", "speed")


def _table(lake: Lake, name: str) -> LayerTable:
    return LayerTable(f"{lake.database}.profile_{name}", f"{lake.root}/profile/{name}", ())


def statistics_table(lake: Lake) -> LayerTable:
    """Mergeable column statistics, one partition per month."""
    return LayerTable(f"{lake.database}.profile_by_delivery", f"{lake.root}/profile/by_delivery", PARTITION_KEYS)


def refresh_statistics(spark: SparkSession, unified: DataFrame, landing_ids: Collection[int], table: LayerTable) -> DataFrame:
    """Column statistics of the deliveries ``landing_ids``; reads only those that ``table`` doesn't hold yet.

    A delivery that replaces a month's earlier one replaces its statistics too.
    """
    stored = scan_table_optional(spark, table)
    known = set() if stored is None else {r.landing_id for r in stored.select("landing_id").distinct().collect()}
    if new := set(landing_ids) - known:
        rows = unified.where(F.col("landing_id").isin(sorted(new)))
        replace_present_partitions(spark, profile.column_stats(rows, ("landing_id", *PARTITION_KEYS)), table)
    return profile.merge_column_stats(scan_table(spark, table).where(F.col("landing_id").isin(sorted(landing_ids))))


def violation_samples(unified: DataFrame, sample_size: int) -> DataFrame:
    """For each check of ``SAMPLE_CHECKS``, up to ``sample_size`` rows that break it, the earliest first.

    All checks share one scan, and no task sends on more rows than the sample holds.
    """
    flags = {c.name: c.flag() for c in quality.CHECKS if c.name in SAMPLE_CHECKS}
    broken = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]))
    columns = [c for c in unified.columns if c not in quality.LINEAGE]
    rows = unified.select(F.explode(broken).alias("check"), *quality.LINEAGE, *columns)
    place = F.row_number().over(Window.partitionBy("check").orderBy("tpep_pickup_datetime", *quality.LINEAGE))
    return rows.withColumn("_place", place).where(F.col("_place") <= sample_size).select(
        "check", *quality.LINEAGE, F.to_json(F.struct(*columns)).alias("row"))


def profile_trips(
    spark: SparkSession, unified: DataFrame, landing_ids: Collection[int], lake: Lake, sample_size: int = 5
) -> DataFrame:
    """Profile ``unified`` into the lake and return the summary rows."""
    fields = unified.schema.fields
    one_pass = unified.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"missing__{f.name}") for f in fields],
        *[F.count_if(c.flag()).alias(f"check__{c.name}") for c in quality.CHECKS],
        F.min("tpep_pickup_datetime").cast("string").alias("time__earliest_pickup"),
        F.max("tpep_pickup_datetime").cast("string").alias("time__latest_pickup"),
    ).withColumn("shape__columns", F.lit(len(fields)))
    one_pass = one_pass.withColumnRenamed("rows", "shape__rows")
    names = one_pass.columns
    summary = one_pass.select(
        F.inline(F.array(*[
            F.struct(F.lit(n.split("__")[0]).alias("section"), F.lit(n.split("__")[1]).alias("item"),
                     F.col(n).cast("string").alias("value"))
            for n in names
        ]))
    )
    overwrite_table(spark, summary, _table(lake, "summary"))
    overwrite_table(spark, refresh_statistics(spark, unified, landing_ids, statistics_table(lake)), _table(lake, "statistics"))
    overwrite_table(spark, violation_samples(unified, sample_size), _table(lake, "samples"))
    return scan_table(spark, _table(lake, "summary"))


def profile_notebook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the unified current trips of a data folder into a fresh lake."""
    pin_utc(spark)
    lake = Lake.fresh(spark, "profile")
    current = current_landing_ids(scan_parquet(spark, table_path(data_dir, MANIFEST_TABLE)))
    return profile_trips(spark, unified_trips(spark, data_dir), [r.landing_id for r in current.collect()], lake)
