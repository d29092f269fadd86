"""Iterative operators against brute-force versions computed in Python."""

import math
import statistics

import numpy as np

from cabflow.operators.graph import zone_flow_rank
from cabflow.operators.outliers import iterative_outlier_trim
from cabflow.operators.zones import zone_name_conflicts


def test_zone_flow_rank_matches_dense_power_iteration(spark):
    zones = spark.createDataFrame([(i,) for i in range(1, 6)], "location_id bigint")
    # Zone 5 has no outgoing trips (dangling); 99 is not a zone; 3->3 is a self-loop.
    trips = [(1, 2)] * 3 + [(2, 3), (3, 1), (3, 3), (4, 1), (1, 4), (2, 5), (99, 1), (None, 2)]
    kept = spark.createDataFrame(trips, "pulocationid bigint, dolocationid bigint")
    got = {r.location_id: r.rank for r in zone_flow_rank(kept, zones).collect()}
    n = 5
    w = np.zeros((n, n))
    for u, v in trips:
        if u in range(1, 6) and v in range(1, 6):
            w[u - 1, v - 1] += 1
    rank = np.full(n, 1 / n)
    for _ in range(2000):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += rank[u] * w[u] / out[u]
        dangling = rank[out == 0].sum()
        rank = 0.15 / n + 0.85 * (flow + dangling / n)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for i in range(n):
        assert math.isclose(got[i + 1], rank[i], rel_tol=1e-8)


def test_outlier_trim_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    ratios = list(rng.normal(5, 1, 300)) + [40.0, 60.0, -20.0, 9.0]
    rows = [("2023", "01", float(r), 1.0) for r in ratios] + [("2023", "02", 5.0, 0.0), ("2023", "02", 6.0, 1.0)]
    kept = spark.createDataFrame(rows, "ano string, mes string, total_amount double, trip_distance double")
    got = {r.mes: r for r in iterative_outlier_trim(kept).collect()}
    remaining = list(ratios)
    while True:
        m, s = statistics.mean(remaining), statistics.stdev(remaining)
        nxt = [r for r in remaining if not abs(r - m) > 3 * s]
        if len(nxt) == len(remaining):
            break
        remaining = nxt
    assert got["01"].kept_trips == len(remaining)
    assert got["01"].removed_trips == len(ratios) - len(remaining)
    assert math.isclose(got["01"].mean_ratio, statistics.mean(remaining), rel_tol=1e-9)
    assert math.isclose(got["01"].stddev_ratio, statistics.stdev(remaining), rel_tol=1e-9)
    assert got["02"].kept_trips == 1 and got["02"].removed_trips == 0


def test_outlier_trim_reads_only_cut_ranges_again(spark, monkeypatch):
    from cabflow.operators import outliers

    rng = np.random.default_rng(5)
    ratios = np.concatenate([rng.lognormal(1.5, 1.2, 4000), -rng.lognormal(0, 1, 50), [0.0, 7.0]])
    kept = spark.createDataFrame([("2023", "01", float(r), 1.0) for r in ratios], "ano string, mes string, total_amount double, trip_distance double")
    read, again = [], outliers._read_again
    monkeypatch.setattr(outliers, "_read_again", lambda r, cut, keys: read.append(len(cut)) or again(r, cut, keys))
    got = iterative_outlier_trim(kept).first()
    left, rounds = ratios, 0
    while True:
        inside = left[~(np.abs(left - left.mean()) > 3 * left.std(ddof=1))]
        rounds += 1
        if len(inside) == len(left):
            break
        left = inside
    assert rounds > 5 and len(read) <= rounds and max(read) <= 2
    assert (got.kept_trips, got.removed_trips) == (len(left), len(ratios) - len(left))
    assert math.isclose(got.mean_ratio, left.mean(), rel_tol=1e-9) and math.isclose(got.stddev_ratio, left.std(ddof=1), rel_tol=1e-9)


def test_zone_name_conflicts(spark):
    zones = spark.createDataFrame(
        [(1, "  Mill  Heights "), (2, "mill heights"), (3, "Café Row"), (4, "Café row"),
         (5, "Harbor"), (6, None)],
        "location_id bigint, zone string",
    )
    got = {r.location_id: (r.normalized_name, r.group_size) for r in zone_name_conflicts(zones).collect()}
    assert got == {1: ("mill heights", 2), 2: ("mill heights", 2),
                   3: ("café row", 2), 4: ("café row", 2)}


def _kept_rows(folder):
    from cabflow.plans.reference_sql import reference_sql
    from tests.helpers import duckdb_over

    sql = reference_sql("clean_trips").replace("SELECT * FROM clean", "SELECT * FROM kept")
    return duckdb_over(folder).execute(sql).df()
