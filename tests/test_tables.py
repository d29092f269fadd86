"""Storage scenarios: partition replacement, drift, clearing, failures, full replace."""

import uuid

import pytest

from cabflow.plans.lake import Lake
from cabflow.sources.tables import LayerTable, overwrite_table, replace_partition, scan_table


@pytest.fixture()
def table(spark):
    lake = Lake.fresh(spark, "test-tables")
    return LayerTable(f"{lake.database}.t_{uuid.uuid4().hex[:6]}", f"{lake.root}/t")


def _rows(spark, t):
    return sorted(tuple(r) for r in scan_table(spark, t).collect())


JAN = {"ano": "2023", "mes": "01"}
FEB = {"ano": "2023", "mes": "02"}


def test_rerun_is_idempotent_and_other_months_untouched(spark, table):
    jan = spark.createDataFrame([(1, 1.5, "2023", "01")], "vendorid bigint, x double, ano string, mes string")
    feb = spark.createDataFrame([(2, 2.5, "2023", "02")], "vendorid bigint, x double, ano string, mes string")
    replace_partition(spark, jan, table, JAN)
    replace_partition(spark, feb, table, FEB)
    replace_partition(spark, jan, table, JAN)
    assert _rows(spark, table) == [(1, 1.5, "2023", "01"), (2, 2.5, "2023", "02")]


def test_drift_is_absorbed_first_type_wins(spark, table):
    jan = spark.createDataFrame([(1, 1.5, "2023", "01")], "vendorid bigint, x double, ano string, mes string")
    feb = spark.createDataFrame([(2, 3, 7.0, "2023", "02")], "vendorid int, x bigint, y double, ano string, mes string")
    replace_partition(spark, jan, table, JAN)
    replace_partition(spark, feb, table, FEB)
    df = scan_table(spark, table)
    assert dict(df.dtypes) == {"vendorid": "bigint", "x": "double", "y": "double", "ano": "string", "mes": "string"}
    assert _rows(spark, table) == [(1, 1.5, None, "2023", "01"), (2, 3.0, 7.0, "2023", "02")]


def test_empty_input_clears_only_that_month(spark, table):
    df = spark.createDataFrame([(1, "2023", "01"), (2, "2023", "02")], "v bigint, ano string, mes string")
    replace_partition(spark, df.where("mes = '01'"), table, JAN)
    replace_partition(spark, df.where("mes = '02'"), table, FEB)
    assert replace_partition(spark, df.where("false"), table, JAN) == 0
    assert _rows(spark, table) == [(2, "2023", "02")]


def test_row_outside_partition_fails_and_keeps_old_rows(spark, table):
    df = spark.createDataFrame([(1, "2023", "01"), (2, "2023", "02")], "v bigint, ano string, mes string")
    replace_partition(spark, df.where("mes = '01'"), table, JAN)
    with pytest.raises(Exception):
        replace_partition(spark, df, table, JAN)
    assert _rows(spark, table) == [(1, "2023", "01")]


def test_partition_labels_read_back_as_strings(spark, table):
    df = spark.createDataFrame([(1, "2023", "01")], "v bigint, ano string, mes string")
    replace_partition(spark, df, table, JAN)
    assert scan_table(spark, table).first().mes == "01"


def test_full_replace_swaps_all_rows_and_failure_keeps_them(spark, table):
    first = spark.createDataFrame([(1, "2023", "01")], "v bigint, ano string, mes string")
    replace_partition(spark, first, table, JAN)
    whole = LayerTable(table.name, table.root, ())
    new = spark.createDataFrame([(5, "2023", "03"), (6, "2023", "04")], "v bigint, ano string, mes string")
    assert overwrite_table(spark, new, whole) == 2
    assert _rows(spark, whole) == [(5, "2023", "03"), (6, "2023", "04")]
    bad = spark.createDataFrame([("x", "2023", "05")], "v string, ano string, mes string")
    with pytest.raises(Exception):
        overwrite_table(spark, bad, whole)  # 'x' cannot be cast to bigint under ANSI
    assert _rows(spark, whole) == [(5, "2023", "03"), (6, "2023", "04")]


def test_missing_raw_path_is_skipped_and_corrupt_file_raises(spark, tmp_path):
    from cabflow.plans.jobs import load_bronze
    from cabflow.sources.files import scan_optional, scan_period

    assert scan_optional(spark, str(tmp_path / "never-landed")) is None
    assert scan_period(spark, str(tmp_path), "yellow", {"ano": "2023", "mes": "01"}) is None
    lake = Lake.fresh(spark, "test-raw")
    result = load_bronze(spark, None, lake.bronze("yellow"), JAN, "yellow")
    assert result.status == "skipped" and not spark.catalog.tableExists(lake.bronze("yellow").name)
    bad = tmp_path / "corrupt" / "part-0.parquet"
    bad.parent.mkdir()
    bad.write_bytes(b"not a parquet file at all")  # made up for the test: a damaged landed file
    with pytest.raises(Exception):
        scan_optional(spark, str(bad.parent)).count()


def test_table_is_found_again_after_the_catalog_entry_is_gone(spark, table):
    df = spark.createDataFrame([(1, "2023", "01"), (2, "2023", "02")], "v bigint, ano string, mes string")
    replace_partition(spark, df.where("mes = '01'"), table, JAN)
    replace_partition(spark, df.where("mes = '02'"), table, FEB)
    spark.sql(f"DROP TABLE {table.name}")  # external: the files stay, as in a new session
    back = scan_table(spark, table)
    assert dict(back.dtypes)["mes"] == "string"
    assert _rows(spark, table) == [(1, "2023", "01"), (2, "2023", "02")]


def test_months_survive_a_new_session(spark, tmp_path):
    """A catalog that has forgotten the tables, as a new session's has, hides no earlier month."""
    from cabflow.plans import pipeline
    from cabflow.plans.jobs import load_bronze, refresh_period
    from cabflow.plans.lake import Lake
    from cabflow.plans.registry import YELLOW
    from tests.helpers import data_dir

    feed = pipeline.open_feed(spark, data_dir("sf0.001"))
    for i, mes in enumerate(["01", "02", "03"]):
        lake = Lake.open(spark, str(tmp_path), f"kept_{i}")
        refresh_period(spark, lake, YELLOW, feed.current("2023", mes), {"ano": "2023", "mes": mes}, feed.sources)
    tables = [lake.bronze("yellow"), lake.silver("yellow"), lake.gold("yellow", "monthly_revenue")]
    for table in [*tables, lake.stage_log()]:
        assert {r.mes for r in scan_table(spark, table).select("mes").distinct().collect()} == {"01", "02", "03"}
    january = spark.createDataFrame(scan_table(spark, tables[0]).where("mes = '01'").limit(3).toPandas(),
                                    scan_table(spark, tables[0]).schema).drop("_ingestion_timestamp")
    load_bronze(spark, january, tables[0], {})
    load_bronze(spark, january, tables[0], {"ano": "2023", "mes": "02"})
    counts = {r.mes: r["count"] for r in scan_table(spark, tables[0]).groupBy("mes").count().collect()}
    assert counts == {"01": 3, "02": 3}


def test_month_without_delivery_is_empty(spark):
    from cabflow.plans import pipeline
    from tests.helpers import data_dir

    for query in (pipeline.refine_silver_month, pipeline.publish_monthly_revenue_month,
                  pipeline.publish_hourly_passengers_month, pipeline.refresh_month):
        assert query(spark, data_dir("sf0.001"), mes="06").count() == 0


def test_failed_stage_is_logged(spark, tmp_path):
    from dataclasses import replace

    from cabflow.plans import pipeline
    from cabflow.plans.jobs import refresh_period
    from cabflow.plans.lake import Lake
    from cabflow.plans.registry import YELLOW
    from tests.helpers import data_dir

    feed, lake = pipeline.open_feed(spark, data_dir("sf0.001")), Lake.open(spark, str(tmp_path), "failing")
    with pytest.raises(ValueError):
        refresh_period(spark, lake, replace(YELLOW, rule="unknown"), feed.current("2023", "01"),
                       {"ano": "2023", "mes": "01"}, feed.sources)
    assert [(r.stage, r.status) for r in scan_table(spark, lake.stage_log()).orderBy("started_at").collect()] == [
        ("bronze", "success"), ("silver", "failed")]
