"""Deliveries that are audited, held back or withdrawn, and a second dataset beside the first."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.quality import CHECKS, flagged_rows
from cabflow.operators.schema import union_drifted
from cabflow.plans import audit, jobs, pipeline
from cabflow.plans.lake import Lake
from cabflow.plans.registry import YELLOW
from cabflow.sources.landings import read_landing
from cabflow.sources.tables import scan_table
from tests.helpers import data_dir

FOLDER = data_dir("sf0.001")


@pytest.fixture(scope="module")
def feed(spark):
    return pipeline.open_feed(spark, FOLDER)


def contents(spark, lake):
    return {name: sorted(map(str, scan_table(spark, t).drop("_ingestion_timestamp").collect()))
            for name, t in pipeline.layer_tables(lake).items()}


def test_withdrawn_delivery_gives_way_to_the_one_before(spark, feed):
    lake = pipeline.replay_lake(spark, FOLDER, "test-withdraw")
    before = contents(spark, lake)
    deliveries = [l for l in feed.delivered() if l.mes == "04"]
    for refused in (deliveries[0].landing_id, feed.current("2023", "01").landing_id, -1):
        with pytest.raises(ValueError):
            jobs.withdraw_delivery(spark, lake, YELLOW, feed.landings, feed.sources, refused)
    assert contents(spark, lake) == before
    jobs.withdraw_delivery(spark, lake, YELLOW, feed.landings, feed.sources)
    after, earlier = contents(spark, lake), pipeline.Lake.fresh(spark, "test-earlier")
    jobs.replay_landings(spark, earlier, YELLOW, deliveries[:1], feed.sources)
    april = "mes='04'"
    for name, rows in contents(spark, earlier).items():
        if name != "bronze":
            assert [r for r in after[name] if april in r] == rows
        assert [r for r in after[name] if april not in r] == [r for r in before[name] if april not in r]
    bronze = scan_table(spark, lake.bronze("yellow")).where("mes = '04'")
    assert {r.landing_id for r in bronze.select("landing_id").distinct().collect()} == {deliveries[0].landing_id}
    assert bronze.count() == read_landing(spark, feed.sources, deliveries[0].landing_id).count()
    again = jobs.refresh_period(spark, lake, YELLOW, deliveries[-1], deliveries[-1].partition, feed.sources)
    assert {r.status for r in again} == {"skipped"} and contents(spark, lake) == after


@pytest.mark.parametrize("most_flagged,least_size", [(0.1, 0.8), (0.5, 5.0)])
def test_only_deliveries_that_pass_change_the_layers(spark, feed, most_flagged, least_size):
    lake = Lake.fresh(spark, "test-audit")
    found = audit.refresh_audited(spark, lake, YELLOW, feed.landings, feed.sources, most_flagged, least_size)
    assert [a.landing_id for a in found] == [l.landing_id for l in feed.landings]
    published = {}
    for a in found:
        assert a.published_rows == published.get(a.mes, (None, None))[1]
        raw = read_landing(spark, feed.sources, a.landing_id)
        if raw is None:
            assert (a.rows, a.worst_share, a.decision) == (0, None, "missing")
            continue
        trips = union_drifted([raw])
        flagged = reduce(DataFrame.union, [flagged_rows(trips, c.name).select(F.lit(c.name).alias("check")) for c in CHECKS])
        assert a.rows == raw.count()
        assert a.worst_share == max(r["count"] for r in flagged.groupBy("check").count().collect()) / a.rows
        small = a.published_rows is not None and a.rows < least_size * a.published_rows
        assert a.decision == ("held" if a.worst_share > most_flagged or small else "published")
        if a.decision == "published":
            published[a.mes] = (a.landing_id, a.rows)
    held = {str(a.landing_id): a.rows for a in found if a.decision == "held"}
    if held:
        counts = scan_table(spark, lake.held("yellow")).groupBy("landing_id").count().collect()
        assert {r.landing_id: r["count"] for r in counts} == held
    if published:
        bronze = scan_table(spark, lake.bronze("yellow")).groupBy("mes", "landing_id").agg(F.count("*").alias("n")).collect()
        assert {r.mes: (r.landing_id, r.n) for r in bronze} == published


def test_card_slips_leave_the_trips_alone(spark, monkeypatch):
    lakes, replay = [], pipeline.replay_lake
    monkeypatch.setattr(pipeline, "replay_lake", lambda *args: lakes.append(replay(*args)) or lakes[0])
    assert pipeline.onboard_card_slips(spark, FOLDER).count() == 5
    lake, slips = lakes[0], spark.read.parquet(f"{FOLDER}/card_slips.parquet")
    bronze = scan_table(spark, lake.bronze("card_slips")).select(*slips.columns)
    assert bronze.exceptAll(slips).count() == slips.exceptAll(bronze).count() == 0
    assert contents(spark, lake) == contents(spark, replay(spark, FOLDER))
    own = scan_table(spark, lake.gold("card_slips", "hourly_passengers")).agg(F.sum("total_trips")).first()[0]
    assert own == scan_table(spark, lake.silver("card_slips")).count()
