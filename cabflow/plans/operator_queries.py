"""Single operators applied to the trip feed, each a function of (spark, data_dir).

These expose the building blocks one at a time over the real tables, so
each can be inspected (and its plan read) on its own: schema alignment of
the drifting sources, the individual cleaning filters, the derived columns
and the named rule and mart registries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabflow.contracts import PARTITION_KEYS, SILVER_BUSINESS, TRIP_COLUMNS, UNIFIED_COLUMNS
from cabflow.functions import duration_minutes, speed_mph
from cabflow.operators import cleaning, marts, schema
from cabflow.plans.registry import apply_rule as run_rule
from cabflow.plans.registry import build_mart as run_mart
from cabflow.session import pin_utc
from cabflow.sources.files import scan_parquet, table_path
from cabflow.sources.tables import filter_partition as partition_filter
from cabflow.sources.trips import RAW_TRIP_TABLES, unified_trips

APRIL = {"ano": "2023", "mes": "04"}
LOAD_TIME = dt.datetime(2023, 7, 10, 0, 0, 0)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return scan_parquet(spark, table_path(data_dir, name))


def _silver_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return schema.conform(unified_trips(spark, data_dir), SILVER_BUSINESS, PARTITION_KEYS)


def scan_parquet_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original deliveries as stored, with their own schema."""
    return _raw(spark, data_dir, RAW_TRIP_TABLES[0])


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original deliveries with lower-cased column names."""
    return schema.lowercase_columns(_raw(spark, data_dir, RAW_TRIP_TABLES[0]))


def align_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resends cast to the original deliveries' types (first type wins); new columns kept."""
    first = schema.lowercase_columns(_raw(spark, data_dir, RAW_TRIP_TABLES[0])).schema
    return schema.align_to_schema(schema.lowercase_columns(_raw(spark, data_dir, RAW_TRIP_TABLES[1])), first)


def cast_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resends with the contract columns they have cast to the 19-column contract."""
    return schema.cast_known(schema.lowercase_columns(_raw(spark, data_dir, RAW_TRIP_TABLES[1])), TRIP_COLUMNS)


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resends conformed to the silver contract plus the month labels."""
    return schema.conform(
        schema.lowercase_columns(_raw(spark, data_dir, RAW_TRIP_TABLES[1])), SILVER_BUSINESS, PARTITION_KEYS
    )


def union_drifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row of both sources, superseded ones included, in one schema."""
    frames = [_raw(spark, data_dir, t) for t in RAW_TRIP_TABLES]
    return schema.union_drifted(frames, UNIFIED_COLUMNS)


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified trips with one fixed load time."""
    pin_utc(spark)
    return schema.stamp_load_time(unified_trips(spark, data_dir), LOAD_TIME)


def stamp_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resends of April labelled with their month (labels replaced by constants)."""
    resends = schema.lowercase_columns(_raw(spark, data_dir, RAW_TRIP_TABLES[1]))
    return schema.stamp_partition(partition_filter(resends, APRIL), APRIL)


def with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with their pickup hour."""
    return marts.with_hour(cleaning.clean_trips(_silver_shape(spark, data_dir)))


def with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified trips with ``duracao_minutos``."""
    pin_utc(spark)
    return unified_trips(spark, data_dir).withColumn(
        "duracao_minutos", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )


def with_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified trips with ``duracao_minutos`` and ``velocidade_mph``."""
    return with_duration(spark, data_dir).withColumn(
        "velocidade_mph", speed_mph("trip_distance", "duracao_minutos")
    )


def filter_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified trips of the April file."""
    pin_utc(spark)
    return partition_filter(unified_trips(spark, data_dir), APRIL)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver-shaped trips without NULL or NaN business columns (no other filter)."""
    return cleaning.drop_incomplete(_silver_shape(spark, data_dir))


def keep_occupied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver-shaped trips with at least one passenger (no other filter)."""
    return cleaning.keep_occupied(_silver_shape(spark, data_dir))


def keep_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver-shaped trips with a non-negative total (no other filter)."""
    return cleaning.keep_non_negative(_silver_shape(spark, data_dir))


def keep_time_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver-shaped trips whose dropoff follows the pickup (no other filter)."""
    return cleaning.keep_time_ordered(_silver_shape(spark, data_dir))


def apply_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered ``nyc_yellow_taxi`` rule over the unified trips."""
    pin_utc(spark)
    return run_rule(unified_trips(spark, data_dir), "nyc_yellow_taxi")


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered ``monthly_revenue`` mart over the clean trips."""
    return run_mart(apply_rule(spark, data_dir), "monthly_revenue")
