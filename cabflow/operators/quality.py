"""The thirteen data-quality checks over unified (uncleaned) trips.

A check flags a row when its predicate is true; a NULL comparison flags
nothing, and NaN compares greater than every number (Spark's ordering).
Checks overlap, so their counts do not add up to a rejected-row total.
The report computes every count in one aggregate, so it scans once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.contracts import FARE_PARTS, PARTITION_KEYS
from cabflow.functions import duration_minutes, speed_mph, ts_literal

LINEAGE = ("landing_id", "ano", "mes")

# Check parameters as the profiling job states them.
YEAR_LO = "2023-01-01 00:00:00"
YEAR_HI = "2023-12-31 00:00:00"
SCOPE_START = "2023-01-01 00:00:00"
SCOPE_END = "2023-06-01 00:00:00"
MAX_PASSENGERS = 6
MAX_MINUTES = 1440
MAX_MILES = 100
ZONE_LO, ZONE_HI = 1, 265
RATE_LO, RATE_HI = 1, 6
FARE_TOLERANCE = 2
MAX_MPH = 100
PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def _duration() -> Column:
    return duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")


def parts_sum(nulls_as_zero: bool = False) -> Column:
    """The eight charge parts added up; NULL if any part is NULL unless ``nulls_as_zero``."""
    parts = [F.col(p) for p in FARE_PARTS]
    if nulls_as_zero:
        parts = [F.coalesce(p, F.lit(0.0)) for p in parts]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def with_derived(df: DataFrame, nulls_as_zero: bool = False) -> DataFrame:
    """Add ``duracao_minutos``, ``velocidade_mph`` and ``parts_sum``."""
    return df.withColumns(
        {"duracao_minutos": _duration(), "parts_sum": parts_sum(nulls_as_zero)}
    ).withColumn("velocidade_mph", speed_mph("trip_distance", "duracao_minutos"))


def outside_year(lo: str = YEAR_LO, hi: str = YEAR_HI) -> Column:
    p = F.col("tpep_pickup_datetime")
    return (p < ts_literal(lo)) | (p > ts_literal(hi))


def reversed_times() -> Column:
    return F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")


def non_positive_amount() -> Column:
    return F.col("total_amount") <= 0


def passenger_range(hi: float = MAX_PASSENGERS) -> Column:
    c = F.col("passenger_count")
    return (c <= 0) | (c > hi)


def charged_no_distance() -> Column:
    return (F.col("trip_distance") <= 0) & (F.col("total_amount") > 0)


def long_duration(minutes: float = MAX_MINUTES) -> Column:
    return _duration() > minutes


def long_distance(miles: float = MAX_MILES) -> Column:
    return F.col("trip_distance") > miles


def outside_scope(start: str = SCOPE_START, end: str = SCOPE_END) -> Column:
    p = F.col("tpep_pickup_datetime")
    return (p < ts_literal(start)) | (p >= ts_literal(end))


def location_ids(lo: int = ZONE_LO, hi: int = ZONE_HI) -> Column:
    pu, do = F.col("pulocationid"), F.col("dolocationid")
    return (pu < lo) | (pu > hi) | (do < lo) | (do > hi)


def rate_code(lo: float = RATE_LO, hi: float = RATE_HI) -> Column:
    c = F.col("ratecodeid")
    return (c < lo) | (c > hi)


def fare_total(tolerance: float = FARE_TOLERANCE, nulls_as_zero: bool = False) -> Column:
    return F.abs(F.col("total_amount") - parts_sum(nulls_as_zero)) > tolerance


def speed(mph: float = MAX_MPH) -> Column:
    d = _duration()
    return (d > 0) & (speed_mph("trip_distance", d) > mph)


def payment_type(allowed: Sequence[int] = PAYMENT_TYPES, flag_null: bool = False) -> Column:
    c = F.col("payment_type")
    bad = ~c.isin(list(allowed))
    return (bad | c.isNull()) if flag_null else bad


@dataclass(frozen=True)
class Check:
    name: str
    flag: Callable[..., Column]
    columns: tuple[str, ...]
    defaults: dict = field(default_factory=dict)


# The checks in report order, each with the columns its sample shows.
CHECKS: tuple[Check, ...] = (
    Check("outside_year", outside_year,
          ("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount")),
    Check("reversed_times", reversed_times,
          ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance")),
    Check("non_positive_amount", non_positive_amount,
          ("total_amount", "fare_amount", "payment_type", "passenger_count")),
    Check("passenger_range", passenger_range,
          ("passenger_count", "total_amount", "trip_distance")),
    Check("charged_no_distance", charged_no_distance,
          ("trip_distance", "total_amount", "passenger_count")),
    Check("long_duration", long_duration,
          ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "duracao_minutos")),
    Check("long_distance", long_distance,
          ("trip_distance", "total_amount", "duracao_minutos")),
    Check("outside_scope", outside_scope, ("tpep_pickup_datetime",)),
    Check("location_ids", location_ids, ("pulocationid", "dolocationid")),
    Check("rate_code", rate_code, ("ratecodeid",)),
    Check("fare_total", fare_total, ("total_amount", *FARE_PARTS, "parts_sum")),
    Check("speed", speed, ("trip_distance", "duracao_minutos", "velocidade_mph")),
    Check("payment_type", payment_type, ("payment_type",)),
)
CHECKS_BY_NAME = {c.name: c for c in CHECKS}


def get_check(name: str) -> Check:
    try:
        return CHECKS_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown check {name!r}; known: {sorted(CHECKS_BY_NAME)}") from None


def flagged_rows(df: DataFrame, name: str, **params) -> DataFrame:
    """The offending rows of one check, duplicates repeated, with its columns."""
    check = get_check(name)
    derived = with_derived(df, nulls_as_zero=params.get("nulls_as_zero", False))
    return derived.where(check.flag(**params)).select(*LINEAGE, *check.columns)


def violation_sample(df: DataFrame, name: str = "long_distance", n: int = 5, **params) -> DataFrame:
    """Up to ``n`` offending rows of one check for a person to inspect."""
    return flagged_rows(df, name, **params).limit(n)


def _counts(checks: Sequence[Check]) -> list[Column]:
    return [F.count_if(c.flag()).alias(c.name) for c in checks]


def quality_report(df: DataFrame, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """One row per check with its violation count, from a single aggregate."""
    wide = df.agg(*_counts(checks))
    return wide.unpivot([], [c.name for c in checks], "check", "violations")


def quality_report_by_month(
    df: DataFrame, checks: Sequence[Check] = CHECKS, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Violations per file month and check, zero counts included.

    Partial aggregation leaves one row per month and task before the
    shuffle, so hot months cost nothing extra.
    """
    wide = df.groupBy(*keys).agg(*_counts(checks))
    return wide.unpivot(list(keys), [c.name for c in checks], "check", "violations")


def any_flag(checks: Sequence[Check]) -> Column:
    out = checks[0].flag()
    for c in checks[1:]:
        out = out | c.flag()
    return out


SUSPECT_CHECKS = ("long_distance", "location_ids", "rate_code", "fare_total", "speed", "payment_type")


def drop_suspect_trips(df: DataFrame, names: Sequence[str] = SUSPECT_CHECKS) -> DataFrame:
    """Rows no chosen check flags; a check that cannot decide (NULL) keeps the row."""
    flag = any_flag([get_check(n) for n in names])
    return df.where(~F.coalesce(flag, F.lit(False)))
