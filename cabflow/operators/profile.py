"""Profiles of the unified trip table: shape, missing values, statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType

from cabflow.contracts import PARTITION_KEYS
from cabflow.functions import duration_minutes, is_missing, month_end, month_start, speed_mph

SKETCH_SIZE = 2000  # quartiles with a rank error of about count/700
CENTRE_ROWS = 1000


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (duplicates counted) and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row: per column, the rows where it is NULL (or NaN for floats)."""
    return df.agg(
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields]
    )


def null_profile_by_month(df: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Missing values per file month and column, zero counts included."""
    fields = [f for f in df.schema.fields if f.name not in keys]
    wide = df.groupBy(*keys).agg(
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in fields]
    )
    return wide.unpivot(list(keys), [f.name for f in fields], "column_name", "missing")


def _centres(df: DataFrame, names: list[str]) -> dict[str, float]:
    """A usual value of each column, from its first rows, to measure the moments from.

    Variance does not depend on location, but doubles near 4e15 (ids) hold
    a mean only to 0.5; measuring from near the column's values keeps the
    deviations exact.
    """
    first = df.select(*[F.col(c).cast("double") for c in names]).take(CENTRE_ROWS)
    finite = {c: sorted(r[i] for r in first if r[i] is not None and math.isfinite(r[i])) for i, c in enumerate(names)}
    return {c: values[len(values) // 2] if values else 0.0 for c, values in finite.items()}


def column_stats(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mergeable statistics of every numeric column per group of ``keys``, from one scan.

    Each row is unpivoted into (column_name, value) pairs, and partial aggregation
    leaves one row per group, column and task before the shuffle.  ``m2`` is the sum of
    squared deviations from the mean, which is ``centre + mean_offset``.  ``sketch`` is
    a quantile sketch that holds NaN as +inf; ``nans`` and ``infs`` tell them apart.
    """
    numeric = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (LongType, IntegerType, DoubleType, FloatType))
    ]
    centres = _centres(df, numeric)
    pairs = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"), F.lit(centres[c]).alias("centre"))
        for c in numeric
    ])))
    v, inf = F.col("value"), F.lit(float("inf"))
    return pairs.groupBy(*keys, "column_name", "centre").agg(
        F.count(v).alias("n"),
        F.avg(v - F.col("centre")).alias("mean_offset"),
        (F.var_pop(v - F.col("centre")) * F.count(v)).alias("m2"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count_if(F.isnan(v)).alias("nans"),
        F.count_if(v == inf).alias("infs"),
        F.kll_sketch_agg_double(F.when(F.isnan(v), inf).otherwise(v), SKETCH_SIZE).alias("sketch"),
    )


def merge_column_stats(stats: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles and max per column over all groups.

    NaN sorts above every number: it makes the mean, deviation and max NaN.
    """
    column = Window.partitionBy("column_name")
    offset = (F.col("centre") - F.min("centre").over(column)) + F.col("mean_offset")
    from_mean = offset - F.sum(F.col("n") * offset).over(column) / F.nullif(F.sum("n").over(column), F.lit(0))
    merged = stats.withColumns({"offset": offset, "from_mean": from_mean}).groupBy("column_name").agg(
        F.sum("n").alias("count"),
        (F.min("centre") + F.try_divide(F.sum(F.col("n") * F.col("offset")), F.sum("n"))).alias("mean"),
        F.sqrt(F.try_divide(F.sum(F.col("m2") + F.col("n") * F.col("from_mean") ** 2), F.sum("n") - 1)).alias("stddev"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        ((F.sum("nans") > 0) & (F.sum("infs") == 0)).alias("nan_top"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )

    def quartile(rank: float) -> Column:
        q = F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank)))
        return F.when(F.col("nan_top") & (q == float("inf")), F.lit(float("nan"))).otherwise(q)

    return merged.select(
        "column_name", "count", "mean", "stddev", "min",
        quartile(0.25).alias("q25"), quartile(0.5).alias("q50"), quartile(0.75).alias("q75"), "max",
    )


def summary_stats(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles and max per numeric column."""
    return merge_column_stats(column_stats(df))


def time_bounds(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Earliest and latest pickup, NULLs skipped."""
    return df.agg(F.min(ts).alias("earliest_pickup"), F.max(ts).alias("latest_pickup"))


def trip_duration_speed(df: DataFrame) -> DataFrame:
    """Per trip: ``duracao_minutos`` and ``velocidade_mph``."""
    minutes = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return df.select(
        "landing_id", "ano", "mes", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "trip_distance",
        minutes.alias("duracao_minutos"),
        speed_mph("trip_distance", minutes).alias("velocidade_mph"),
    )


def late_arrival_report(df: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Per file month: pickups inside the month, before it (late), after it, or NULL."""
    p = F.col("tpep_pickup_datetime")
    start, end = month_start(), month_end()
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((p >= start) & (p < end)).alias("pickup_in_month"),
        F.count_if(p < start).alias("pickup_before"),
        F.count_if(p >= end).alias("pickup_after"),
        F.count_if(p.isNull()).alias("pickup_null"),
    )


def duplicate_rows_report(df: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Per file month: rows, distinct rows and repeated rows (NULL equals NULL, NaN equals NaN).

    Rows are counted by a digest of all their columns.  A digest that occurs once is a
    distinct row; only rows that share one are compared in full.
    """
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    own = [F.col(c) + F.lit(0.0) if c in floats else F.col(c) for c in df.columns]  # one zero
    marked = df.withColumn("_digest", F.xxhash64(*own))
    digests = marked.groupBy(*keys, "_digest").agg(F.count(F.lit(1)).alias("_n"))
    shared = digests.where("_n > 1").select(F.col("_digest").alias("_shared"), *[F.col(k).alias(f"_{k}") for k in keys])
    same = [marked["_digest"] == shared["_shared"], *[marked[k].eqNullSafe(shared[f"_{k}"]) for k in keys]]
    groups = marked.join(shared, same, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return digests.where("_n = 1").select(*keys, "_n").union(groups.select(*keys, "_n")).groupBy(*keys).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
