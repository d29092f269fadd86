"""The jobs that a scheduler starts with arguments alone."""

import pytest

from cabflow.__main__ import arguments, run
from cabflow.plans.lake import Lake
from cabflow.plans.pipeline import layer_tables
from cabflow.plans.watch import month_trips, watch_month
from cabflow.session import new_run_dir
from cabflow.sources.files import period_path
from tests.helpers import data_dir


def test_refresh_and_maintain_by_arguments(spark):
    root = new_run_dir(spark, "test-arguments")
    trips = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet").where("mes = '04'")
    april = {"ano": "2023", "mes": "04"}
    trips.write.parquet(period_path(f"{root}/raw", "yellow", april))
    refresh = lambda month: run(spark, arguments(
        ["refresh", "--landed", f"{root}/raw", "--lake", f"{root}/lake", "--month", month]))
    assert {r.status for r in refresh("2023-05")} == {"skipped"}  # no file has landed
    assert [r.stage for r in refresh("2023-4")][:2] == ["bronze", "silver"]
    tables = layer_tables(Lake.found(spark, f"{root}/lake"))
    assert month_trips(spark, tables["bronze"], april) == trips.count()
    assert month_trips(spark, tables["silver"], april) == month_trips(spark, tables["gold_monthly_revenue"], april) > 0

    def replaced():  # by another delivery of half the rows, between two readings
        trips.limit(trips.count() // 2).write.mode("overwrite").parquet(period_path(f"{root}/raw", "yellow", april))
        refresh("2023-04")
        return lambda: True

    seen = watch_month(spark, {"bronze": tables["bronze"]}, april, replaced).collect()
    assert [tuple(r) for r in seen] == [("bronze", 1, trips.count()), ("bronze", 2, trips.count() // 2)]
    assert len(run(spark, arguments(["maintain", "--lake", f"{root}/lake"]))) == len(tables)


@pytest.mark.parametrize("month", ["2023", "2023-13", "23-04", "april"])
def test_malformed_months_are_refused(month):
    with pytest.raises(SystemExit):
        arguments(["refresh", "--landed", "/a", "--lake", "/b", "--month", month])
