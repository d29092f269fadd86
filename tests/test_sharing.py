"""Pairs of trips that could share a cab, against trying every pairing."""

import datetime as dt
import random

from cabflow.operators.sharing import shared_ride_potential

START = dt.datetime(2023, 1, 31, 23, 50)


def most_pairs(times: list[int], apart: int = 300) -> int:
    """The most pairs of times at most ``apart`` seconds apart, by trying every partner of the first."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    return max([most_pairs(rest)] + [
        1 + most_pairs(rest[:i] + rest[i + 1:]) for i, t in enumerate(rest) if abs(t - first) <= apart])


def test_pairs_equal_the_best_of_all_pairings(spark):
    rng, rows, groups = random.Random(4), [], {}
    for zone in range(1, 41):
        seconds = rng.sample(range(0, 2400, 60), rng.randint(1, 8))
        groups[zone] = seconds
        rows += [(zone, 100 + i % 2, START + dt.timedelta(seconds=s), i) for i, s in enumerate(seconds)]
    rows += [rows[0], (264, 100, START, 0), (1, 265, START, 0), (1, None, START, 0), (999, 100, START, 0)]
    kept = spark.createDataFrame(rows, "pulocationid bigint, dolocationid bigint, tpep_pickup_datetime timestamp, borough int")
    zones = spark.createDataFrame([(z, "here") for z in (*range(1, 41), 100, 101, 264, 265)], "location_id bigint, borough string")
    got = {r.pulocationid: (r.trips, r.shared_pairs) for r in shared_ride_potential(kept.drop("borough"), zones).collect()}
    assert got == {zone: (len(s), most_pairs(s)) for zone, s in groups.items()}


def test_no_trips_give_no_rows(spark):
    kept = spark.createDataFrame([], "pulocationid bigint, dolocationid bigint, tpep_pickup_datetime timestamp")
    zones = spark.createDataFrame([(1, "here")], "location_id bigint, borough string")
    assert shared_ride_potential(kept, zones).collect() == []
