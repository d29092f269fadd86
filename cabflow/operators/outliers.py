"""Iterative three-sigma trimming of the charge per mile, per file month.

The ratios are read in full once, into value ranges with their count, mean and squared
deviations.  What a round keeps is always one interval of values, so later rounds
add up whole ranges and read again only those that the interval's ends cut through.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabflow.contracts import PARTITION_KEYS
from cabflow.session import new_run_dir

SIGMAS = 3.0
#: Ranges per unit of the ratio's logarithm: each spans about 1.6% of its values' size.
RANGES = 64


def _spreads() -> list[Column]:
    return [F.count("ratio").alias("n"), F.avg("ratio").alias("mean"), (F.var_pop("ratio") * F.count("ratio")).alias("squares"),
            F.min("ratio").alias("lo"), F.max("ratio").alias("hi")]


@dataclass(frozen=True)
class Spread:
    """Count, mean, squared deviations and bounds of some ratios."""

    n: int
    mean: float
    squares: float
    lo: float
    hi: float

    @classmethod
    def of(cls, row: Row) -> Spread:
        return cls(row.n, row.mean, row.squares, row.lo, row.hi)

    @classmethod
    def merged(cls, parts: Iterable[Spread]) -> Spread:
        parts = [*parts]
        n = sum(p.n for p in parts)
        mean = math.fsum(p.n * p.mean for p in parts) / n
        squares = math.fsum(p.squares + p.n * (p.mean - mean) ** 2 for p in parts)
        return cls(n, mean, squares, min(p.lo for p in parts), max(p.hi for p in parts))

    @property
    def deviation(self) -> float | None:
        """The sample deviation, None for a single value."""
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None

    def keeps(self, value: float, sigmas: float) -> bool:
        return self.n == 1 or not abs(value - self.mean) > sigmas * self.deviation


def _value_range() -> Column:
    size = F.least(F.floor(F.log1p(F.abs("ratio")) * RANGES), F.lit(1_000_000)).cast("int")
    return F.when(F.col("ratio") < 0, -size).otherwise(size)


def iterative_outlier_trim(
    kept: DataFrame, sigmas: float = SIGMAS, keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Remove rows whose ratio is more than ``sigmas`` sample deviations from the
    month's mean, recomputing mean and deviation until a round removes nothing.

    A month without any ratio has no trips kept and none removed.
    """
    spark, folder = kept.sparkSession, new_run_dir(kept.sparkSession, "ratios")
    d = F.col("trip_distance")
    usable = (d > 0) & ~F.isnan(d)
    kept.select(*keys, F.when(usable, F.col("total_amount") / d).alias("ratio")).withColumn(
        "part", _value_range()).sortWithinPartitions(*keys, "part").write.parquet(folder)
    ratios = spark.read.parquet(folder)
    ranges: dict[tuple, dict[int, Spread]] = {}
    for row in ratios.groupBy(*keys, "part").agg(*_spreads()).collect():  # as many as months and ranges
        own = ranges.setdefault(tuple(row[k] for k in keys), {})
        if row.n:
            own[row.part] = Spread.of(row)
    now = {month: Spread.merged(parts.values()) for month, parts in ranges.items() if parts}
    start, active = {month: s.n for month, s in now.items()}, {*now}
    while active:  # every round takes a row from each active month or settles it
        cut = []
        for month in active:
            spread, parts = now[month], ranges[month]
            for part, own in [*parts.items()]:
                low, high = (spread.keeps(v, sigmas) for v in (own.lo, own.hi))
                if not (low or high) and (own.lo > spread.mean) == (own.hi > spread.mean):
                    del parts[part]
                elif not (low and high):
                    del parts[part]  # until it is read again
                    cut.append((*month, part, own.lo, own.hi, spread.mean, sigmas * spread.deviation))
        for row in _read_again(ratios, cut, keys) if cut else ():
            ranges[tuple(row[k] for k in keys)][row.part] = Spread.of(row)
        new = {month: Spread.merged(ranges[month].values()) for month in active}
        active = {month for month in active if new[month].n < now[month].n}
        now |= new
    result = [(*m, now[m].n, start[m] - now[m].n, now[m].mean, now[m].deviation) if m in now else (*m, 0, 0, None, None) for m in ranges]
    return spark.createDataFrame(result, ", ".join(f"{k} string" for k in keys) + (
        ", kept_trips bigint, removed_trips bigint, mean_ratio double, stddev_ratio double"))


def _read_again(ratios: DataFrame, cut: list[tuple], keys: Sequence[str]) -> list[Row]:
    """What the new interval leaves of the ranges it cuts, at most two per month."""
    named = ", ".join(f"{k} string" for k in keys) + ", part int, least double, most double, mean double, far double"
    inside = F.col("ratio").between(F.col("least"), F.col("most")) & ~(F.abs(F.col("ratio") - F.col("mean")) > F.col("far"))
    parts = sorted({row[len(keys)] for row in cut})
    return ratios.where(F.col("part").isin(parts)).join(
        ratios.sparkSession.createDataFrame(cut, named), [*keys, "part"]).where(inside).select(*keys, "part", "ratio").groupBy(
        *keys, "part").agg(*_spreads()).collect()
