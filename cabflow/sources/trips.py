"""Current trip rows of every month, unified to one schema.

Each raw trip table is scanned with its own schema, only for the current
landings (an ``IN`` filter that reaches Parquet), lower-cased, cast to the
lenient contract and unioned by name.  No shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabflow.contracts import UNIFIED_COLUMNS
from cabflow.operators.schema import union_drifted
from cabflow.sources.files import scan_parquet, table_path
from cabflow.sources.landings import current_landing_ids, keep_landings

# The raw trip tables of a data folder: original deliveries and resends.
RAW_TRIP_TABLES: tuple[str, ...] = ("yellow_trips", "trip_resends")
MANIFEST_TABLE = "landings"
STAGE_RUNS_TABLE = "stage_runs"
ZONES_TABLE = "taxi_zones"
CARD_SLIPS_TABLE = "card_slips"
METER_FEED_TABLE = "meter_feed"


def raw_trip_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, t) for t in RAW_TRIP_TABLES]


def unify_current(
    spark: SparkSession, raw_paths: Sequence[str], manifest_path: str
) -> DataFrame:
    """Rows of every month's current delivery, in the unified contract."""
    current = current_landing_ids(scan_parquet(spark, manifest_path))
    frames = [keep_landings(scan_parquet(spark, p), current) for p in raw_paths]
    return union_drifted(frames, UNIFIED_COLUMNS)


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified trips of a data folder holding the raw tables and manifest."""
    return unify_current(spark, raw_trip_paths(data_dir), table_path(data_dir, MANIFEST_TABLE))
