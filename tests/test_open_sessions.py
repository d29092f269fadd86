"""Sessions in processes of their own read and write one lake while another stays open."""

import os
import subprocess
import sys

from cabflow.plans.lake import Lake
from cabflow.sources.tables import LayerTable, filter_partition, overwrite_table, replace_partition, scan_table

SCHEMA = "v bigint, ano string, mes string"
OTHER = """
import sys
from pyspark.sql import SparkSession
from cabflow.plans.lake import Lake
from cabflow.sources.tables import overwrite_table, replace_partition, scan_table
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
table = Lake.open(spark, sys.argv[1], "other").bronze("yellow")
rows = lambda *r: spark.createDataFrame(list(r), "v bigint, ano string, mes string")
"""


def elsewhere(lake: Lake, code: str) -> str:
    """Run code in a new process that knows only the lake's root; returns what it prints."""
    done = subprocess.run([sys.executable, "-c", OTHER + code, lake.root], capture_output=True, text=True, timeout=300,
                          env={**os.environ, "PYTHONPATH": ":".join(filter(None, sys.path))})
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout.strip()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_open_session_keeps_what_others_have_written(spark):
    lake = Lake.fresh(spark, "test-sessions")
    table = lake.bronze("yellow")
    month = lambda v, mes: spark.createDataFrame([(v, "2023", mes)], SCHEMA)
    replace_partition(spark, month(1, "01"), table, {"ano": "2023", "mes": "01"})
    begun = scan_table(spark, table)
    assert rows(begun) == [(1, "2023", "01")]
    elsewhere(lake, "overwrite_table(spark, rows((10, '2023', '01'), (11, '2023', '01')), table)")
    assert rows(scan_table(spark, table)) == [(10, "2023", "01"), (11, "2023", "01")]
    replace_partition(spark, month(2, "02"), table, {"ano": "2023", "mes": "02"})
    seen = elsewhere(lake, "print(sorted(tuple(r) for r in scan_table(spark, table).collect()))")
    assert seen == str([(2, "2023", "02"), (10, "2023", "01"), (11, "2023", "01")])


def test_reader_sees_the_old_month_or_the_new_one(spark):
    lake = Lake.fresh(spark, "test-readers")
    table, april = lake.bronze("yellow"), {"ano": "2023", "mes": "04"}
    month = lambda start: spark.range(start, start + 500, 1, 7).selectExpr("id AS v", "'2023' AS ano", "'04' AS mes")
    replace_partition(spark, month(0), table, april)
    begun = filter_partition(scan_table(spark, table), april)
    begun._jdf.queryExecution().executedPlan()  # the reader has chosen its files
    replace_partition(spark, month(1000), table, april)
    assert {r.v for r in begun.collect()} == {*range(500)}
    assert {r.v for r in filter_partition(scan_table(spark, table), april).collect()} == {*range(1000, 1500)}


def test_two_writers_of_different_months_keep_both(spark, monkeypatch):
    from cabflow.sources import tables

    lake = Lake.fresh(spark, "test-writers")
    table = lake.bronze("yellow")
    month = lambda v, mes, more="": spark.sql(f"SELECT {v}L AS v{more}, '2023' AS ano, '{mes}' AS mes")
    replace_partition(spark, month(1, "01"), table, {"ano": "2023", "mes": "01"})
    write, others = tables.write_once, [("02", ", 'new' AS note")]

    def overtaken(*args):  # another writer takes the number first
        if others:
            mes, more = others.pop()
            replace_partition(spark, month(2, mes, more), table, {"ano": "2023", "mes": mes})
        return write(*args)

    monkeypatch.setattr(tables, "write_once", overtaken)
    replace_partition(spark, month(3, "03"), table, {"ano": "2023", "mes": "03"})
    found = {(r.v, r.mes, r.note) for r in scan_table(spark, table).collect()}
    assert found == {(1, "01", None), (2, "02", "new"), (3, "03", None)}


def test_partition_layout_can_change_with_a_full_replace(spark):
    lake = Lake.fresh(spark, "test-layout")
    table = lake.bronze("yellow")
    df = spark.createDataFrame([(1, "2023", "01"), (2, "2023", "02")], SCHEMA)
    overwrite_table(spark, df, LayerTable(table.name, table.root, ()))
    overwrite_table(spark, df.where("mes = '02'"), table)
    assert rows(scan_table(spark, table)) == [(2, "2023", "02")]
    overwrite_table(spark, df.limit(0), table)
    assert rows(scan_table(spark, table)) == [] and scan_table(spark, table).columns == ["v", "ano", "mes"]
