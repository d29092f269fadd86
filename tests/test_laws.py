"""Laws of the cleaning rule on generated rows with NULLs, NaN and edge values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabflow.contracts import silver_schema
from cabflow.operators import cleaning, marts

BASE = dt.datetime(2023, 3, 1, 8, 0, 0)
maybe_float = st.one_of(st.none(), st.just(float("nan")), st.just(float("inf")),
                        st.sampled_from([-5.0, -0.0, 0.0, 0.5, 1.0, 6.0, 7.0, 12.25]))
maybe_time = st.one_of(st.none(), st.integers(-3, 3).map(lambda h: BASE + dt.timedelta(hours=h)))
row = st.tuples(st.one_of(st.none(), st.integers(1, 6)), maybe_float, maybe_float, maybe_time, maybe_time,
                st.just("2023"), st.sampled_from(["01", "02"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=30))
def test_clean_and_rejected_partition_the_input(spark, rows):
    df = spark.createDataFrame(rows, silver_schema())
    kept, rejected = cleaning.split_rejected(df)
    clean = cleaning.clean_trips(df)
    strict = cleaning.clean_trips_strict(df)
    n_kept, n_rej, n_clean = kept.count(), rejected.count(), clean.count()
    assert n_kept + n_rej == len(rows)
    assert n_kept == n_clean
    assert strict.subtract(clean).count() == 0
    assert {r.reason for r in rejected.collect()} <= {"incomplete", "no_passengers", "negative_total", "not_time_ordered"}
    mart = marts.monthly_revenue(clean).collect()
    assert sum(r.total_trips for r in mart) == n_clean
    hourly = marts.hourly_passengers(clean).collect()
    assert sum(r.total_trips for r in hourly) == n_clean
