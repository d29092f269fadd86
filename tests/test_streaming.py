"""Streaming jobs over files written here: restarts neither lose nor repeat rows."""

import datetime as dt

from pyspark.sql import functions as F

from cabflow.contracts import METER_SCHEMA, unified_schema
from cabflow.operators import cleaning, marts, quality
from cabflow.plans.lake import Lake
from cabflow.sources.tables import LayerTable, scan_table
from cabflow.streaming import jobs

from tests.helpers import assert_rows_equal

T = dt.datetime
NAN = float("nan")


def _trip(i, mes="01", passengers=1.0, total=10.0, pickup=None, landing=1):
    pickup = pickup if pickup is not None else T(2023, int(mes), 1 + i % 27, i % 24, 5)
    dropoff = None if pickup is None else pickup + dt.timedelta(minutes=12)
    return (2, pickup, dropoff, passengers, 1.5, 1.0, "N", 186, 48, 1, 7.0, 0.5, 0.5, 1.0, 0.0,
            1.0, total, 0.0, 0.0, None, landing, "2023", mes)


def _batches():
    first = [_trip(i) for i in range(20)] + [_trip(0), _trip(1, passengers=NAN), _trip(2, total=-1.0)]
    second = [_trip(i, mes="02", landing=2) for i in range(15)] + [_trip(0), _trip(3, passengers=0.0)]
    third = [_trip(i, mes="02", landing=2) for i in range(5)] + [_trip(99, mes="02", landing=2)]
    return first, second, third


def _run(spark, label, start):
    lake = Lake.fresh(spark, label)
    folder, ckpt = f"{lake.root}/in", f"{lake.root}/ckpt"
    schema = unified_schema()
    rows = []
    for batch in _batches():
        spark.createDataFrame(batch, schema).write.mode("append").parquet(folder)
        rows += batch
        start(lake, folder, ckpt).awaitTermination()  # stop after each arrival, restart next time
    return lake, spark.createDataFrame(rows, schema)


def test_stream_monthly_revenue_equals_batch_after_restarts(spark):
    holder = {}

    def start(lake, folder, ckpt):
        holder["t"] = lake.gold("yellow", "monthly_revenue")
        return jobs.monthly_revenue(spark, folder, holder["t"], ckpt)

    lake, everything = _run(spark, "stream-test-revenue", start)
    got = scan_table(spark, holder["t"]).select("ano", "mes", "total_trips", "sum_total_amount", "avg_total_amount")
    assert_rows_equal(got.collect(), marts.monthly_revenue(cleaning.clean_trips(everything)).collect())


def test_stream_quality_counts_equal_batch(spark):
    holder = {}

    def start(lake, folder, ckpt):
        holder["t"] = LayerTable(f"{lake.database}.qc", f"{lake.root}/qc", ())
        return jobs.quality_counts(spark, folder, holder["t"], ckpt)

    lake, everything = _run(spark, "stream-test-quality", start)
    assert_rows_equal(scan_table(spark, holder["t"]).collect(), quality.quality_report(everything).collect())


def test_stream_dedupe_emits_each_distinct_row_once(spark):
    out = {}

    def start(lake, folder, ckpt):
        out["p"] = f"{lake.root}/distinct"
        return jobs.dedupe_trips(spark, folder, out["p"], ckpt)

    lake, everything = _run(spark, "stream-test-dedupe", start)
    got = spark.read.parquet(out["p"])
    assert got.count() == everything.distinct().count()
    assert got.count() == got.distinct().count()
    nan_rows = got.where(F.isnan("passenger_count")).count()
    assert nan_rows == 1


def _record(pickup, received=None, total=10.0):
    return (received or pickup + dt.timedelta(hours=1), 2, pickup, pickup + dt.timedelta(minutes=12), 186, total)


def _windows(spark, *files):
    """Run the window job after each file; returns trips and late trips by hour."""
    lake = Lake.fresh(spark, "stream-test-windows")
    folder, out = f"{lake.root}/in", f"{lake.root}/windows"
    for records in files:
        spark.createDataFrame(records, METER_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        jobs.pickup_windows(spark, folder, out, f"{lake.root}/ckpt").awaitTermination()
        jobs.wrong_clock_records(spark, folder, f"{lake.root}/aside", f"{lake.root}/ckpt-aside").awaitTermination()
    found = {r.window_start: (r.trips, r.late_trips) for r in jobs.late_records(spark, folder, out).collect()}
    return found, spark.read.schema(METER_SCHEMA).parquet(f"{lake.root}/aside").collect()


def test_records_later_than_the_allowance_are_counted_as_late(spark):
    day = lambda h, m=0: T(2023, 6, 1, h, m)
    found, aside = _windows(
        spark, [_record(day(10, 5)), _record(day(10, 40)), _record(day(10, 40))], [_record(day(15))],
        [_record(day(11, 30), day(16)), _record(day(14, 10), day(16))], [_record(T(2023, 6, 2, 0))])
    # The repeated record counts once; the pickup at 11:30 came after the watermark had passed 13:00.
    assert found == {day(10): (2, 0), day(11): (0, 1), day(14): (1, 0), day(15): (1, 0)} and not aside


def test_a_wrong_clock_closes_no_window(spark):
    now = T(2023, 6, 1, 12)
    wrong = [_record(T(2024, 3, 1, 10, 5), now), _record(T(2009, 1, 1), now)]
    normal = [_record(T(2023, 6, 1, 10, i), now) for i in range(5)]
    found, aside = _windows(spark, [*wrong, normal[0]], normal[1:], [_record(T(2023, 6, 2, 0))])
    assert found == {T(2023, 6, 1, 10): (5, 0)}
    assert {r.tpep_pickup_datetime for r in aside} == {r[2] for r in wrong}


def test_small_batches_do_not_save_hundreds_of_state_partitions(spark):
    lake = Lake.fresh(spark, "stream-test-state")
    spark.createDataFrame([_record(T(2023, 6, 1, 10))], METER_SCHEMA).coalesce(1).write.parquet(f"{lake.root}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        job = jobs.pickup_windows(spark, f"{lake.root}/in", f"{lake.root}/windows", f"{lake.root}/ckpt")
        job.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    saved = {s["numShufflePartitions"] for p in job.recentProgress for s in p["stateOperators"]}
    assert saved == {max(jobs.LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)}
