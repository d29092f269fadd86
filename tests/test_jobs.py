"""Layer jobs: idempotent reruns, skipped months, pruned reads and the stage log."""

import threading

import pytest
from pyspark.sql import functions as F

from cabflow.plans import jobs, pipeline
from cabflow.plans.lake import Lake
from cabflow.plans.registry import YELLOW
from cabflow.sources.landings import read_landing
from cabflow.sources.tables import filter_partition, scan_table

from tests.helpers import data_dir

APRIL = {"ano": "2023", "mes": "04"}


@pytest.fixture(scope="module")
def feed(spark):
    return pipeline.open_feed(spark, data_dir("sf0.001"))


def _rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_refresh_rerun_is_idempotent(spark, feed):
    lake = Lake.fresh(spark, "test-rerun")
    landing = feed.current("2023", "04")
    jobs.refresh_period(spark, lake, YELLOW, landing, APRIL, feed.sources)
    first = {t: _rows(scan_table(spark, t), ["_ingestion_timestamp"])
             for t in (lake.bronze("yellow"), lake.silver("yellow"), lake.gold("yellow", "monthly_revenue"),
                       lake.gold("yellow", "hourly_passengers"))}
    results = jobs.refresh_period(spark, lake, YELLOW, landing, APRIL, feed.sources)
    assert [r.status for r in results] == ["success"] * 4
    for t, rows in first.items():
        assert _rows(scan_table(spark, t), ["_ingestion_timestamp"]) == rows
    stamps = scan_table(spark, lake.bronze("yellow")).select("_ingestion_timestamp").distinct().count()
    assert stamps == 1


def test_month_without_delivery_is_skipped_and_changes_nothing(spark, feed):
    lake = Lake.fresh(spark, "test-skip")
    june = next(l for l in feed.landings if l.mes == "06")
    results = jobs.refresh_period(spark, lake, YELLOW, june, {"ano": "2023", "mes": "06"}, feed.sources)
    assert {r.status for r in results} == {"skipped"}
    assert not spark.catalog.tableExists(lake.bronze("yellow").name)
    log = scan_table(spark, lake.stage_log())
    assert log.where(F.col("status") == "skipped").count() == 4


def test_replay_ends_at_a_delivery_that_cannot_be_loaded(spark, feed):
    lake, (first, second, third, *_) = Lake.fresh(spark, "test-unreadable"), feed.delivered()

    def source(landing):
        if landing is second:
            raise OSError("unreadable")
        return read_landing(spark, feed.sources, landing.landing_id)

    with pytest.raises(OSError):
        jobs.replay_landings(spark, lake, YELLOW, [first, second, third], source)
    log = {(r.landing_id, r.stage, r.status) for r in scan_table(spark, lake.stage_log()).collect()}
    assert log == {(first.landing_id, s, "success") for s in jobs.stages_of(YELLOW)} | {(second.landing_id, "bronze", "failed")}


def test_unknown_mart_raises_before_reading(spark):
    lake = Lake.fresh(spark, "test-mart")
    with pytest.raises(ValueError):
        jobs.publish_gold(spark, lake.silver("yellow"), lake.gold("yellow", "nope"), "nope", APRIL)


def test_missing_bronze_is_skipped(spark):
    lake = Lake.fresh(spark, "test-nobronze")
    result = jobs.refine_silver(spark, lake.bronze("yellow"), lake.silver("yellow"), "nyc_yellow_taxi", APRIL)
    assert result.status == "skipped"


def test_month_read_is_pruned_to_its_partition(spark, feed):
    lake = Lake.fresh(spark, "test-prune")
    for landing in feed.delivered():
        jobs.run_stage(spark, lake, YELLOW, "bronze", landing, feed.sources)
    month = filter_partition(scan_table(spark, lake.bronze("yellow")), APRIL)
    files = month.inputFiles()
    assert files and all("ano=2023/mes=04" in f for f in files)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "mes" in plan


def test_bronze_month_holds_exactly_the_landing_rows(spark, feed):
    folder = data_dir("sf0.001")
    out = pipeline.load_bronze_month(spark, folder)
    latest = feed.delivered()[-1]
    assert out.select("landing_id").distinct().collect()[0][0] == latest.landing_id
    source = spark.read.parquet(feed.sources[latest.landing_id]).where(F.col("landing_id") == latest.landing_id)
    assert out.count() == source.count()
    assert dict(out.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    assert out.where(F.col("store_and_fwd_flag").isNotNull()).count() == 0


def test_answers_read_marts_by_name_and_in_order(spark):
    rows = pipeline.average_amount_by_month(spark, data_dir("sf0.001")).collect()
    assert [(r.ano, r.mes) for r in rows] == sorted((r.ano, r.mes) for r in rows)
    hours = [r.hora_do_dia for r in pipeline.average_passengers_by_hour(spark, data_dir("sf0.001")).collect()]
    assert hours == sorted(hours)


def test_hourly_gold_sums_to_monthly_gold(spark):
    lake = pipeline.replay_lake(spark, data_dir("sf0.001"), "test-laws")
    monthly = {(r.ano, r.mes): r.total_trips for r in scan_table(spark, lake.gold("yellow", "monthly_revenue")).collect()}
    hourly = scan_table(spark, lake.gold("yellow", "hourly_passengers")).groupBy("ano", "mes").agg(
        F.sum("total_trips").alias("n")).collect()
    assert {(r.ano, r.mes): r.n for r in hourly} == monthly
    feed = pipeline.open_feed(spark, data_dir("sf0.001"))
    current = {feed.current(l.ano, l.mes).landing_id for l in feed.delivered()}
    superseded = {l.landing_id for l in feed.delivered()} - current
    bronze_ids = {r.landing_id for r in scan_table(spark, lake.bronze("yellow")).select("landing_id").distinct().collect()}
    assert bronze_ids == current and not bronze_ids & superseded


def test_two_datasets_sharing_a_mart_do_not_collide(spark):
    lake = Lake.fresh(spark, "test-names")
    assert lake.gold("yellow", "monthly_revenue").name != lake.gold("green", "monthly_revenue").name


def test_replay_logs_every_stage_of_every_landing(spark, feed):
    lake = pipeline.replay_lake(spark, data_dir("sf0.001"), "test-log")
    log = scan_table(spark, lake.stage_log())
    counts = {r.status: r["count"] for r in log.groupBy("status").count().collect()}
    missing = sum(1 for l in feed.landings if l.status == "missing")
    delivered = len(feed.delivered())
    stages = len(jobs.stages_of(YELLOW))
    assert counts.get("skipped", 0) == stages * missing
    assert counts.get("success", 0) == stages * delivered
    written = log.where(F.col("status") == "success").where(F.col("stage") == "bronze")
    assert written.where(F.col("rows") > 0).count() == delivered


def test_full_replace_holds_only_the_new_rows_with_one_load_time(spark):
    from cabflow.sources.trips import unified_trips

    folder = data_dir("sf0.001")
    out = pipeline.load_bronze_full_replace(spark, folder)
    assert out.count() == unified_trips(spark, folder).count()
    assert out.select("_ingestion_timestamp").distinct().count() == 1
    current = {r.landing_id for r in unified_trips(spark, folder).select("landing_id").distinct().collect()}
    assert {r.landing_id for r in out.select("landing_id").distinct().collect()} == current


def test_hourly_question_reads_only_its_month(spark):
    from cabflow.operators import marts

    lake = pipeline.replay_lake(spark, data_dir("sf0.001"), "test-o2")
    answer = marts.average_passengers_by_hour(spark.table(lake.gold("yellow", "hourly_passengers").name), "2023", "05")
    files = answer.inputFiles()
    assert files and all("mes=05" in f for f in files)
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PythonUDF" not in plan
