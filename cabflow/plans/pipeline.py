"""Layer jobs over a data folder, each a function of (spark, data_dir).

The raw trip tables stand for the landing zone: each landing's rows are
one delivered file, read with the schema of the table that holds it.  Each
job builds a fresh lake below the session's shared folder (its
``spark.checkpoint.dir``), runs the stages and returns what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabflow.contracts import (
    HOURLY_PASSENGERS_SCHEMA,
    MONTHLY_REVENUE_SCHEMA,
    UNIFIED_COLUMNS,
    silver_schema,
)
from cabflow.operators import cleaning, marts, runs
from cabflow.operators.schema import INGESTION_COLUMN, lowercase_columns
from cabflow.plans.audit import refresh_audited
from cabflow.plans.jobs import (
    layer_counts,
    load_bronze,
    rebuild_layers,
    refresh_period,
    replay_landings,
    run_stage,
    withdraw_delivery,
)
from cabflow.plans.lake import BRONZE, SILVER, Lake, gold_stage
from cabflow.plans.registry import CARD_SLIPS, YELLOW, Dataset
from cabflow.plans.upkeep import maintain, row_counts
from cabflow.session import pin_utc
from cabflow.sources.files import scan_parquet, table_path
from cabflow.sources.landings import (
    DELIVERED,
    Landing,
    current_landing_ids,
    current_landings as current_landings_of,
    keep_landings,
    landing_sources,
    landings_in_order,
)
from cabflow.sources.tables import LayerTable, filter_partition, overwrite_table, scan_table, scan_table_optional
from cabflow.sources.trips import (
    CARD_SLIPS_TABLE,
    MANIFEST_TABLE,
    STAGE_RUNS_TABLE,
    raw_trip_paths,
    unified_trips,
)

BRONZE_ORDER = (*UNIFIED_COLUMNS, INGESTION_COLUMN)
MART_SCHEMAS = {"monthly_revenue": MONTHLY_REVENUE_SCHEMA, "hourly_passengers": HOURLY_PASSENGERS_SCHEMA}


@dataclass(frozen=True)
class Feed:
    """The landing manifest in landed order and where each landing's rows are."""

    landings: list[Landing]
    sources: dict[int, str]

    def delivered(self) -> list[Landing]:
        return [l for l in self.landings if l.status == DELIVERED]

    def current(self, ano: str, mes: str, dataset: str = "yellow") -> Landing | None:
        matching = [l for l in self.delivered() if (l.dataset, l.ano, l.mes) == (dataset, ano, mes)]
        return matching[-1] if matching else None


def open_feed(spark: SparkSession, data_dir: str) -> Feed:
    pin_utc(spark)
    manifest = scan_parquet(spark, table_path(data_dir, MANIFEST_TABLE))
    return Feed(landings_in_order(manifest), landing_sources(spark, raw_trip_paths(data_dir)))


def _bronze_view(df: DataFrame) -> DataFrame:
    front = [c for c in BRONZE_ORDER if c in df.columns]
    return df.select(*front, *[c for c in df.columns if c not in front])


def _load_bronze_in_order(spark, lake: Lake, feed: Feed, landings: Sequence[Landing],
                          dataset: Dataset = YELLOW) -> None:
    for landing in landings:
        run_stage(spark, lake, dataset, BRONZE, landing, feed.sources)


def load_bronze_month(spark: SparkSession, data_dir: str, landing_id: int | None = None) -> DataFrame:
    """Load the landings before ``landing_id`` (default: the latest delivery) in
    order, then that landing; return its bronze month afterwards.

    A landing without a file is skipped, and its month stays as it was."""
    feed = open_feed(spark, data_dir)
    matches = [l for l in feed.landings if l.landing_id == landing_id] if landing_id else feed.delivered()[-1:]
    if not matches:
        raise ValueError("no such landing in the manifest")
    target = matches[0]
    lake = Lake.fresh(spark, "bronze-month")
    _load_bronze_in_order(spark, lake, feed, feed.landings[: feed.landings.index(target) + 1])
    return _bronze_view(filter_partition(scan_table(spark, lake.bronze("yellow")), target.partition))


def absorb_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze's columns and types after every delivery is loaded in order."""
    feed = open_feed(spark, data_dir)
    lake = Lake.fresh(spark, "schema-drift")
    _load_bronze_in_order(spark, lake, feed, feed.delivered())
    schema = scan_table(spark, lake.bronze("yellow")).schema
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema.fields],
        "column_name string, data_type string",
    )


def _month_through(spark, data_dir: str, ano: str, mes: str, stages: Sequence[str]):
    feed = open_feed(spark, data_dir)
    lake = Lake.fresh(spark, f"month-{ano}{mes}")
    landing = feed.current(ano, mes)
    refresh_period(spark, lake, YELLOW, landing, {"ano": ano, "mes": mes}, feed.sources,
                   stages=stages)
    return lake


def _month_of(spark: SparkSession, table: LayerTable, ano: str, mes: str, schema: StructType) -> DataFrame:
    """One month of a table in the columns of ``schema``; no rows while the table was never written."""
    found = scan_table_optional(spark, table)
    found = spark.createDataFrame([], schema) if found is None else found
    return filter_partition(found, {"ano": ano, "mes": mes}).select(*schema.names)


def refine_silver_month(spark: SparkSession, data_dir: str, ano: str = "2023", mes: str = "04") -> DataFrame:
    """Clean one month's current bronze rows into silver; return that silver month."""
    lake = _month_through(spark, data_dir, ano, mes, (BRONZE, SILVER))
    return _month_of(spark, lake.silver("yellow"), ano, mes, silver_schema())


def publish_monthly_revenue_month(spark: SparkSession, data_dir: str, ano: str = "2023", mes: str = "05") -> DataFrame:
    """Publish one month of the monthly revenue mart; return that gold month."""
    mart = "monthly_revenue"
    lake = _month_through(spark, data_dir, ano, mes, (BRONZE, SILVER, gold_stage(mart)))
    return _month_of(spark, lake.gold("yellow", mart), ano, mes, MART_SCHEMAS[mart])


def publish_hourly_passengers_month(spark: SparkSession, data_dir: str, ano: str = "2023", mes: str = "05") -> DataFrame:
    """Publish one month of the hourly passengers mart; return that gold month."""
    mart = "hourly_passengers"
    lake = _month_through(spark, data_dir, ano, mes, (BRONZE, SILVER, gold_stage(mart)))
    return _month_of(spark, lake.gold("yellow", mart), ano, mes, MART_SCHEMAS[mart])


def refresh_month(spark: SparkSession, data_dir: str, ano: str = "2023", mes: str = "04") -> DataFrame:
    """Run one month through every layer; return its monthly revenue gold row."""
    lake = _month_through(spark, data_dir, ano, mes, None)
    return _month_of(spark, lake.gold("yellow", "monthly_revenue"), ano, mes, MONTHLY_REVENUE_SCHEMA)


def replay_lake(spark: SparkSession, data_dir: str, label: str = "replay") -> Lake:
    """A fresh lake with every landing replayed in landed order."""
    feed = open_feed(spark, data_dir)
    lake = Lake.fresh(spark, label)
    replay_landings(spark, lake, YELLOW, feed.landings, feed.sources)
    return lake


def replay_all_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from an empty lake; return the final monthly revenue mart."""
    lake = replay_lake(spark, data_dir)
    return scan_table(spark, lake.gold("yellow", "monthly_revenue")).select(
        *MONTHLY_REVENUE_SCHEMA.names
    )


def layer_tables(lake: Lake, dataset: Dataset = YELLOW) -> dict[str, LayerTable]:
    """A dataset's tables by stage name, in layer order."""
    return {BRONZE: lake.bronze(dataset.name), SILVER: lake.silver(dataset.name)} | {
        gold_stage(m): lake.gold(dataset.name, m) for m in dataset.marts}


def rebuild_with_strict_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and both marts from all of bronze with the stricter rule; return the monthly mart."""
    lake = replay_lake(spark, data_dir, "rebuild")
    rebuild_layers(spark, lake, replace(YELLOW, rule="nyc_yellow_taxi_strict"))
    return scan_table(spark, lake.gold("yellow", "monthly_revenue")).select(*MONTHLY_REVENUE_SCHEMA.names)


def roll_back_delivery(spark: SparkSession, data_dir: str, landing_id: int | None = None) -> DataFrame:
    """Withdraw a corrected delivery from a replayed lake; return the monthly revenue mart afterwards."""
    feed, lake = open_feed(spark, data_dir), replay_lake(spark, data_dir, "roll-back")
    withdraw_delivery(spark, lake, YELLOW, feed.landings, feed.sources, landing_id)
    return scan_table(spark, lake.gold("yellow", "monthly_revenue")).select(*MONTHLY_REVENUE_SCHEMA.names)


def audited_refresh(
    spark: SparkSession, data_dir: str, most_flagged: float = 0.1, least_size: float = 0.8
) -> DataFrame:
    """Audit every landing before it is published; return what was found and decided."""
    feed = open_feed(spark, data_dir)
    audits = refresh_audited(spark, Lake.fresh(spark, "audited"), YELLOW, feed.landings, feed.sources, most_flagged, least_size)
    return spark.createDataFrame(
        audits, "landing_id bigint, ano string, mes string, rows bigint, published_rows bigint, worst_share double, decision string")


def onboard_card_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring all months of card slips through the layers beside the taxi trips; return their monthly tips."""
    lake = replay_lake(spark, data_dir, "slips")
    slips = scan_parquet(spark, table_path(data_dir, CARD_SLIPS_TABLE))
    for month in slips.select("ano", "mes").distinct().orderBy("ano", "mes").collect():
        landing = Landing(None, CARD_SLIPS.name, month.ano, month.mes, None, DELIVERED)
        refresh_period(spark, lake, CARD_SLIPS, landing, landing.partition, lambda l: filter_partition(slips, l.partition))
    return scan_table(spark, lake.gold(CARD_SLIPS.name, "monthly_tips")).select(
        "ano", "mes", "total_slips", "tipped_slips", "sum_tip_amount", "avg_tip_amount")


def maintain_lake(spark: SparkSession, data_dir: str, least_age: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Merge the small files of a replayed lake and remove what replaced months left behind.

    Returns each table's rows and data files before and after.
    """
    tables = layer_tables(replay_lake(spark, data_dir, "upkeep"))
    before = {r.table_name: r.rows for r in row_counts(spark, tables).collect()}
    done = maintain(spark, tables.values(), least_age)
    after = {r.table_name: r.rows for r in row_counts(spark, tables).collect()}
    return spark.createDataFrame(
        [(name, before[name], after[name], d.files_before, d.files_after) for name, d in zip(tables, done)],
        "table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint")


def average_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """'What is the average amount charged per trip in each month', from gold by name."""
    lake = replay_lake(spark, data_dir)
    return marts.average_amount_by_month(spark.table(lake.gold("yellow", "monthly_revenue").name))


def average_passengers_by_hour(spark: SparkSession, data_dir: str, ano: str = "2023", mes: str = "05") -> DataFrame:
    """'What is the average number of passengers per trip at each hour' for one month."""
    lake = replay_lake(spark, data_dir)
    return marts.average_passengers_by_hour(
        spark.table(lake.gold("yellow", "hourly_passengers").name), ano, mes
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, bronze, silver, rejected and gold counts after a full replay."""
    lake = replay_lake(spark, data_dir, "reconcile")
    return layer_counts(spark, lake, YELLOW)


def _current_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deliveries as landed (lower-cased names, no casts), as one input."""
    manifest = scan_parquet(spark, table_path(data_dir, MANIFEST_TABLE))
    ids = current_landing_ids(manifest)
    frames = [lowercase_columns(keep_landings(scan_parquet(spark, p), ids)) for p in raw_trip_paths(data_dir)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def load_bronze_full_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every bronze row in one write with all current deliveries."""
    feed = open_feed(spark, data_dir)
    lake = Lake.fresh(spark, "bronze-full")
    _load_bronze_in_order(spark, lake, feed, feed.delivered()[:1])
    table = lake.bronze("yellow")
    load_bronze(spark, _current_raw(spark, data_dir), table, {}, "yellow")
    return _bronze_view(scan_table(spark, table))


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean rows to silver and rejected rows, with reasons, to quarantine."""
    pin_utc(spark)
    lake = Lake.fresh(spark, "quarantine")
    kept, rejected = cleaning.split_rejected(unified_trips(spark, data_dir))
    overwrite_table(spark, kept, lake.silver("yellow"))
    overwrite_table(spark, rejected, lake.quarantine("yellow"))
    return scan_table(spark, lake.quarantine("yellow")).select(
        "vendorid", "passenger_count", "total_amount", "tpep_pickup_datetime",
        "tpep_dropoff_datetime", "ano", "mes", "reason",
    )


def current_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the current delivered landing and its attempt counts."""
    pin_utc(spark)
    return current_landings_of(scan_parquet(spark, table_path(data_dir, MANIFEST_TABLE)))


def stage_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per stage by status, and how long finished runs took."""
    pin_utc(spark)
    return runs.stage_run_report(scan_parquet(spark, table_path(data_dir, STAGE_RUNS_TABLE)))


def pending_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages each month still needs for its current delivery after a stop."""
    pin_utc(spark)
    return runs.pending_stages(
        scan_parquet(spark, table_path(data_dir, MANIFEST_TABLE)),
        scan_parquet(spark, table_path(data_dir, STAGE_RUNS_TABLE)),
    )
