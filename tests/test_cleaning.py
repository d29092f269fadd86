"""The silver rule and marts on small rows built here, boundary cases included."""

import datetime as dt

import pytest

from cabflow.contracts import silver_schema
from cabflow.operators import cleaning, marts, quality
from cabflow.plans.registry import get_mart, get_rule

from tests.helpers import assert_rows_equal

T = dt.datetime


def test_rule_lowercases_and_casts_drifted_input(spark):
    df = spark.createDataFrame(
        [(T(2023, 4, 30, 23, 58), T(2023, 5, 1, 0, 7), 6, "04", "2023", 4, 8)],
        "TPEP_Pickup_Datetime timestamp, tpep_DROPOFF_datetime timestamp, vendorId smallint, MES string, "
        "Ano string, Passenger_Count bigint, total_AMOUNT int",
    )
    out = cleaning.clean_trips(df)
    assert out.columns == ["vendorid", "passenger_count", "total_amount", "tpep_pickup_datetime",
                           "tpep_dropoff_datetime", "ano", "mes"]
    types = dict(out.dtypes)
    assert types["vendorid"] == "bigint" and types["passenger_count"] == "double"
    assert out.count() == 1


def test_rule_quality_filters(spark):
    rows = [
        _trip(vendorid=21, total_amount=-0.01),
        _trip(vendorid=22, tpep_dropoff_datetime=T(2023, 3, 1, 9, 59, 59)),
        _trip(vendorid=23, tpep_dropoff_datetime=T(2023, 3, 1, 10, 0, 1)),
        _trip(vendorid=24, passenger_count=-1.0),
        _trip(vendorid=25, passenger_count=9.0, total_amount=812.75),
    ]
    out = cleaning.clean_trips(spark.createDataFrame(rows, silver_schema()))
    assert sorted(r.vendorid for r in out.collect()) == [23, 25]


def _trip(**change):
    base = dict(vendorid=1, passenger_count=1.0, total_amount=10.0,
                tpep_pickup_datetime=T(2023, 3, 1, 10), tpep_dropoff_datetime=T(2023, 3, 1, 10, 20),
                ano="2023", mes="03")
    base.update(change)
    return tuple(base.values())


BOUNDARY = [
    ("zero total", _trip(total_amount=0.0), True, False),
    ("six passengers", _trip(passenger_count=6.0), True, True),
    ("seven passengers", _trip(passenger_count=7.0), True, False),
    ("dropoff equals pickup", _trip(tpep_dropoff_datetime=T(2023, 3, 1, 10)), False, False),
    ("NULL vendor", _trip(vendorid=None), False, False),
    ("NaN passengers", _trip(passenger_count=float("nan")), False, False),
    ("last second of May", _trip(tpep_pickup_datetime=T(2023, 5, 31, 23, 59, 59),
                                 tpep_dropoff_datetime=T(2023, 6, 1, 0, 19, 59)), True, True),
    ("first instant of June", _trip(tpep_pickup_datetime=T(2023, 6, 1),
                                    tpep_dropoff_datetime=T(2023, 6, 1, 0, 20)), True, False),
]


@pytest.mark.parametrize("label,row,kept,strict", BOUNDARY, ids=[b[0] for b in BOUNDARY])
def test_boundary_rows(spark, label, row, kept, strict):
    df = spark.createDataFrame([row], silver_schema())
    assert cleaning.clean_trips(df).count() == int(kept)
    assert cleaning.clean_trips_strict(df).count() == int(strict)


def test_duplicates_kept_by_rule_and_merged_by_dedupe(spark):
    df = spark.createDataFrame([_trip(), _trip()], silver_schema())
    assert cleaning.clean_trips(df).count() == 2
    assert cleaning.dedupe_rows(cleaning.clean_trips(df)).count() == 1


def test_missing_contract_column_drops_every_row(spark):
    df = spark.createDataFrame([_trip()], silver_schema()).drop("vendorid")
    assert cleaning.clean_trips(df).count() == 0


def test_quarantine_reasons_follow_rule_order(spark):
    rows = [_trip(vendorid=None, passenger_count=0.0), _trip(passenger_count=0.0, total_amount=-1.0),
            _trip(total_amount=-1.0), _trip(tpep_dropoff_datetime=T(2023, 3, 1, 9)), _trip()]
    kept, rejected = cleaning.split_rejected(spark.createDataFrame(rows, silver_schema()))
    assert kept.count() == 1
    assert sorted(r.reason for r in rejected.collect()) == sorted(
        ["incomplete", "no_passengers", "negative_total", "not_time_ordered"])


def test_monthly_revenue_mart(spark):
    df = spark.createDataFrame(
        [("2023", "04", -3.10), ("2023", "03", 7.25), ("2023", "04", 3.20), ("2023", "04", 8.0), ("2023", "03", 12.45),
         ("2023", "04", 0.45)],
        "ano string, mes string, total_amount double",
    )
    assert_rows_equal(marts.monthly_revenue(df).collect(),
                      [("2023", "03", 2, 19.7, 9.85), ("2023", "04", 4, 8.55, 2.14)])


def test_hourly_passengers_mart(spark):
    df = spark.createDataFrame(
        [("2023", "05", T(2023, 5, 8, 23, 59, 59), 3.0), ("2023", "05", T(2023, 5, 9), 1.0),
         ("2023", "05", T(2023, 5, 21, 23), 6.0), ("2023", "05", T(2023, 4, 30, 23, 30), 3.0)],
        "ano string, mes string, tpep_pickup_datetime timestamp, passenger_count double",
    )
    assert_rows_equal(marts.hourly_passengers(df).collect(),
                      [("2023", "05", 0, 1, 1.0, 1.0), ("2023", "05", 23, 3, 12.0, 4.0)])


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([("2023", "01", 1.005)], "ano string, mes string, total_amount double")
    assert marts.monthly_revenue(df).first().avg_total_amount == 1.01


def test_fare_total_null_parts(spark):
    parts = dict(fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0,
                 improvement_surcharge=1.0, congestion_surcharge=0.0, airport_fee=None)
    df = spark.createDataFrame([{**parts, "total_amount": 16.5}, {**parts, "total_amount": 13.5,
                                                                  "airport_fee": 0.0}])
    assert df.where(quality.fare_total()).count() == 0
    assert df.where(quality.fare_total(nulls_as_zero=True)).count() == 1


def test_payment_type_null_only_with_flag(spark):
    df = spark.createDataFrame([(None,), (0,), (1,)], "payment_type bigint")
    assert df.where(quality.payment_type()).count() == 1
    assert df.where(quality.payment_type(flag_null=True)).count() == 2


def test_unknown_rule_and_mart_raise():
    with pytest.raises(ValueError):
        get_rule("nope")
    with pytest.raises(ValueError):
        get_mart("nope")


def test_quality_report_on_empty_input_gives_zeros(spark):
    from cabflow.contracts import unified_schema

    empty = spark.createDataFrame([], unified_schema())
    rows = quality.quality_report(empty).collect()
    assert len(rows) == 13 and all(r.violations == 0 for r in rows)


def test_report_scans_once_and_stays_in_the_jvm(spark):
    from cabflow.plans import reports
    from tests.helpers import data_dir

    plan = reports.quality_report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # one scan per raw trip table
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [In(landing_id" in plan or "landing_id IN" in plan
