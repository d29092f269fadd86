"""Merging files and removing replaced folders changes no row; rebuilds switch all tables or none."""

import datetime as dt
from dataclasses import replace

import pytest

from cabflow.plans import pipeline, registry, upkeep
from cabflow.plans.jobs import rebuild_layers, refresh_from_files, refresh_period
from cabflow.plans.lake import Lake
from cabflow.plans.registry import YELLOW
from cabflow.sources import tables
from cabflow.sources.files import period_path
from cabflow.sources.tables import scan_table
from tests.helpers import data_dir

NOW = dt.timedelta(0)


@pytest.fixture(scope="module")
def lake(spark):
    return pipeline.replay_lake(spark, data_dir("sf0.001"), "test-upkeep")


def contents(spark, lake, but=()):
    return {name: sorted(map(str, scan_table(spark, t).drop(*but).collect())) for name, t in pipeline.layer_tables(lake).items()}


def test_upkeep_keeps_every_row_and_leaves_no_unused_file(spark, lake, monkeypatch):
    named, before = pipeline.layer_tables(lake), contents(spark, lake)
    bronze = named["bronze"]
    parts = scan_table(spark, bronze).where("mes = '01'").repartition(5)
    tables.replace_partition(spark, parts, bronze, {"ano": "2023", "mes": "01"})
    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.maintain(spark, [bronze], NOW)
    assert contents(spark, lake) == before
    done = upkeep.maintain(spark, named.values(), NOW)
    assert done[0].merged == 1 and done[0].removed > 2 and all(d.files_after <= d.files_before and not d.left_behind for d in done)
    assert contents(spark, lake) == before
    for name, table in named.items():
        state = tables.latest_state(spark, table)
        assert {r.folder for r in upkeep.stored_folders(spark, table)} == {*state.folders.values()}, name
    again = upkeep.maintain(spark, named.values(), NOW)
    assert not any(d.merged or d.removed for d in again)
    feed = pipeline.open_feed(spark, data_dir("sf0.001"))
    refresh_period(spark, lake, YELLOW, feed.current("2023", "03"), {"ano": "2023", "mes": "03"}, feed.sources)
    assert contents(spark, lake, ["_ingestion_timestamp"])["silver"] == before["silver"]


def test_folders_of_other_processes_and_young_ones_stay(spark, lake, monkeypatch):
    bronze = lake.bronze("yellow")
    january = scan_table(spark, bronze).where("mes = '01'")
    tables.replace_partition(spark, january, bronze, {"ano": "2023", "mes": "01"})
    assert upkeep.remove_replaced(spark, bronze, dt.timedelta(hours=1)) == (0, ())
    monkeypatch.setattr(upkeep, "written_folders", set())
    removed, left = upkeep.remove_replaced(spark, bronze, NOW)
    assert removed == 0 and any("ano=2023/mes=01" in folder for folder in left)
    assert {r.folder for r in upkeep.stored_folders(spark, bronze)} >= {f.split("/bronze/yellow/")[1] for f in left}


def test_rebuild_replaces_all_tables_or_none(spark, lake, monkeypatch):
    before = contents(spark, lake)
    strict = replace(YELLOW, rule="nyc_yellow_taxi_strict")
    with monkeypatch.context() as patch:
        patch.setitem(registry._MARTS, "hourly_passengers", lambda fact: fact.selectExpr("ano", "mes", "raise_error('made up') AS x"))
        with pytest.raises(Exception, match="made up"):
            rebuild_layers(spark, lake, strict)
    assert contents(spark, lake) == before
    assert [r.status for r in rebuild_layers(spark, lake, strict)] == ["success"] * 3
    rebuilt = contents(spark, lake)
    assert rebuilt["bronze"] == before["bronze"] and len(rebuilt["silver"]) < len(before["silver"])
    feed = pipeline.open_feed(spark, data_dir("sf0.001"))
    refresh_period(spark, lake, YELLOW, feed.current("2023", "03"), {"ano": "2023", "mes": "03"}, feed.sources)
    after, march = contents(spark, lake), "mes='03'"
    for name in ("silver", "gold_monthly_revenue", "gold_hourly_passengers"):
        assert [r for r in after[name] if march not in r] == [r for r in rebuilt[name] if march not in r]
        assert [r for r in after[name] if march in r] == [r for r in before[name] if march in r]


def test_refresh_from_a_landed_file(spark, tmp_path):
    feed = pipeline.open_feed(spark, data_dir("sf0.001"))
    landing, april = feed.current("2023", "04"), {"ano": "2023", "mes": "04"}
    rows = spark.read.parquet(feed.sources[landing.landing_id]).where(f"landing_id = {landing.landing_id}")
    rows.write.parquet(period_path(str(tmp_path / "raw"), "yellow", april))
    for partition, status in ((april, "success"), ({"ano": "2023", "mes": "06"}, "skipped")):
        results = refresh_from_files(spark, Lake.found(spark, str(tmp_path / "lake")), YELLOW, str(tmp_path / "raw"), partition)
        assert {r.status for r in results} == {status} and len(results) == 4
    lake = Lake.found(spark, str(tmp_path / "lake"))
    assert spark.table(lake.bronze("yellow").name).count() == rows.count()
    assert {(r.mes, r.status) for r in spark.table(lake.stage_log().name).collect()} == {("04", "success"), ("06", "skipped")}
    gold = spark.table(lake.gold("yellow", "monthly_revenue").name).collect()
    assert [(r.mes, r.total_trips) for r in gold] == [("04", spark.table(lake.silver("yellow").name).count())]
