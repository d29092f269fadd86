"""Column statistics against exact values computed in Python from DuckDB rows."""

import math
import statistics

from cabflow.plans import reports
from cabflow.plans.reference_sql import reference_sql

from tests.helpers import data_dir, duckdb_over

NOT_NUMERIC = {"store_and_fwd_flag", "ano", "mes", "tpep_pickup_datetime", "tpep_dropoff_datetime"}


def _rank_ok(ordered, q, got):
    """``got`` is a value whose rank is within 1% of ceil(q*n) (NaN sorts last)."""
    n = len(ordered)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    window = ordered[max(0, target - 1 - slack): target + slack]
    return any((math.isnan(w) and math.isnan(got)) or w == got for w in window)


def test_summary_stats_match_exact_values(spark):
    folder = data_dir("odd")
    cur = duckdb_over(folder).execute(reference_sql("unify_months"))
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    got = {r.column_name: r for r in reports.summary_stats(spark, folder).collect()}
    numeric = [n for n in names if n not in NOT_NUMERIC]
    assert set(got) == set(numeric)
    for i, name in enumerate(names):
        if name not in got:
            continue
        values = [float(r[i]) for r in rows if r[i] is not None]
        r = got[name]
        assert r["count"] == len(values), name
        if not values:
            assert r.mean is None and r.min is None and r.max is None
            continue
        has_nan = any(math.isnan(v) for v in values)
        finite = [v for v in values if not math.isnan(v)]
        assert r.min == min(finite), name
        if has_nan:
            assert math.isnan(r.max) and math.isnan(r.mean), name
        else:
            assert r.max == max(values), name
            assert math.isclose(r.mean, statistics.fmean(values), rel_tol=1e-9), name
            if len(values) > 1:
                assert math.isclose(r.stddev, statistics.stdev(values), rel_tol=1e-9, abs_tol=1e-12), name
        ordered = sorted(values, key=lambda v: (math.isnan(v), v))
        for q, col in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(ordered, q, col), (name, q, col)


def test_summary_stats_of_an_empty_column(spark):
    df = spark.createDataFrame([(None, 1.0), (None, float("nan"))], "a double, b double")
    from cabflow.operators.profile import summary_stats

    got = {r.column_name: r for r in summary_stats(df).collect()}
    assert got["a"]["count"] == 0 and got["a"].mean is None and got["a"].q50 is None
    assert got["b"]["count"] == 2 and math.isnan(got["b"].max) and got["b"].min == 1.0
    assert math.isnan(got["b"].q75)


def test_repeated_rows_are_compared_in_full_where_digests_meet(spark, monkeypatch):
    from pyspark.sql import functions as F

    from cabflow.operators import profile

    nan = float("nan")
    rows = [("2023", "01", 0.0, "a"), ("2023", "01", -0.0, "a"), ("2023", "01", nan, None), ("2023", "01", nan, None),
            ("2023", "01", 1.0, "a"), ("2023", "02", 0.0, "a"), (None, "02", 0.0, "a"), (None, "02", 0.0, "a")]
    df = spark.createDataFrame(rows, "ano string, mes string, x double, y string")
    expected = {("2023", "01", 5, 3, 2), ("2023", "02", 1, 1, 0), (None, "02", 2, 1, 1)}
    assert {tuple(r) for r in profile.duplicate_rows_report(df).collect()} == expected
    monkeypatch.setattr(profile.F, "xxhash64", lambda *_: F.lit(7))  # every digest alike
    assert {tuple(r) for r in profile.duplicate_rows_report(df).collect()} == expected


def test_a_new_delivery_is_the_only_one_read_for_statistics(spark):
    from cabflow.operators.profile import summary_stats
    from cabflow.plans.lake import Lake
    from cabflow.plans.profiling import refresh_statistics, statistics_table
    from cabflow.sources.tables import scan_table

    table = statistics_table(Lake.fresh(spark, "test-statistics"))
    month = lambda landing, mes, start: spark.range(start, start + 300).selectExpr(
        "id + 4000000000000000 AS vendorid", "double(id % 7) AS fare", f"{landing}L AS landing_id", "'2023' AS ano", f"'{mes}' AS mes")
    refresh_statistics(spark, month(1, "01", 0).union(month(2, "02", 500)), [1, 2], table)
    # January's rows are gone, so only its stored statistics can answer for it.
    got = refresh_statistics(spark, month(3, "02", 900), [1, 3], table)
    expected = {r.column_name: r for r in summary_stats(month(1, "01", 0).union(month(3, "02", 900))).collect()}
    assert scan_table(spark, table).select("landing_id").distinct().count() == 2
    for r in got.collect():
        want = expected[r.column_name]
        assert (r["count"], r.min, r.max) == (600, want.min, want.max)
        assert math.isclose(r.mean, want.mean, rel_tol=1e-12) and math.isclose(r.stddev, want.stddev, rel_tol=1e-9)
    exact = statistics.stdev([*range(300), *range(900, 1200)])
    assert math.isclose(expected["vendorid"].stddev, exact, rel_tol=1e-9)


def test_samples_of_all_checks_break_their_check(spark):
    from cabflow.operators import quality
    from cabflow.plans.profiling import SAMPLE_CHECKS, violation_samples
    from cabflow.sources.trips import unified_trips

    trips = unified_trips(spark, data_dir("sf0.001"))
    found = {r["check"]: r["count"] for r in violation_samples(trips, 3).groupBy("check").count().collect()}
    totals = {r["check"]: r.violations for r in quality.quality_report(trips).collect()}
    assert found == {c: min(3, totals[c]) for c in SAMPLE_CHECKS if totals[c]}
