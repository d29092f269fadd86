"""The silver cleaning rule and its variants.

The rule keeps five typed business columns and drops incomplete and invalid
trips.  It is a projection plus one filter, so it runs inside the scan's
codegen stage with no shuffle; the NULL tests reach Parquet as pushed
filters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from cabflow.contracts import PARTITION_KEYS, SILVER_BUSINESS, SILVER_COLUMNS
from cabflow.functions import ts_literal
from cabflow.operators.schema import conform, lowercase_columns

STUDY_START = "2023-01-01 00:00:00"
STUDY_END = "2023-06-01 00:00:00"


def _complete(required: Mapping[str, DataType]) -> Column:
    tests = []
    for name, t in required.items():
        c = F.col(name)
        tests.append(c.isNotNull())
        if isinstance(t, (DoubleType, FloatType)):
            tests.append(~F.isnan(c))
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def is_complete() -> Column:
    """No NULL or NaN in any of the five business columns."""
    return _complete(SILVER_BUSINESS)


def is_occupied() -> Column:
    return F.col("passenger_count") > 0


def is_non_negative() -> Column:
    return F.col("total_amount") >= 0


def is_time_ordered() -> Column:
    return F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")


def passes_clean_rule() -> Column:
    """True for rows the silver rule keeps (columns already cast to silver types)."""
    return is_complete() & is_occupied() & is_non_negative() & is_time_ordered()


def drop_incomplete(df: DataFrame, required: Mapping[str, DataType] = SILVER_BUSINESS) -> DataFrame:
    """Drop rows with NULL, or NaN in a float column, in any required column."""
    return df.where(_complete(required))


def keep_occupied(df: DataFrame) -> DataFrame:
    """Keep ``passenger_count > 0``; there is no upper bound."""
    return df.where(is_occupied())


def keep_non_negative(df: DataFrame) -> DataFrame:
    """Keep ``total_amount >= 0``, so free trips stay."""
    return df.where(is_non_negative())


def keep_time_ordered(df: DataFrame) -> DataFrame:
    """Keep dropoff strictly after pickup, so zero-length trips go."""
    return df.where(is_time_ordered())


def keep_clean(df: DataFrame) -> DataFrame:
    """Rows passing the silver rule, with all their columns ("kept trips")."""
    return df.where(passes_clean_rule())


def clean_trips(df: DataFrame, keep: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """The silver rule: five typed business columns plus the partition labels.

    Lower-cases names, casts to the contract (a missing column is NULL, so
    every row then drops), drops rows with NULL or NaN in a business column,
    and keeps ``passenger_count > 0``, ``total_amount >= 0`` and dropoff
    strictly after pickup.  Exact duplicates stay.
    """
    return conform(lowercase_columns(df), SILVER_BUSINESS, keep).where(passes_clean_rule())


def clean_card_slips(df: DataFrame, keep: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """The silver rule for card slips: as ``clean_trips``, with the tip in place of the total."""
    columns = {"tip_amount" if n == "total_amount" else n: t for n, t in SILVER_BUSINESS.items()}
    return conform(lowercase_columns(df), columns, keep).where(
        _complete(columns) & is_occupied() & (F.col("tip_amount") >= 0) & is_time_ordered())


def clean_trips_strict(
    df: DataFrame,
    start: str = STUDY_START,
    end: str = STUDY_END,
    max_passengers: float = 6,
) -> DataFrame:
    """The documented stricter checklist: the silver rule, pickup in
    ``[start, end)``, ``total_amount > 0`` and at most ``max_passengers``."""
    pickup = F.col("tpep_pickup_datetime")
    return clean_trips(df).where(
        (pickup >= ts_literal(start))
        & (pickup < ts_literal(end))
        & (F.col("total_amount") > 0)
        & (F.col("passenger_count") <= max_passengers)
    )


def rejection_reason() -> Column:
    """The first silver rule a row fails, NULL when it passes."""
    return (
        F.when(~is_complete(), F.lit("incomplete"))
        .when(~is_occupied(), F.lit("no_passengers"))
        .when(~is_non_negative(), F.lit("negative_total"))
        .when(~is_time_ordered(), F.lit("not_time_ordered"))
    )


def split_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver rows, rejected rows with ``reason``) of one input.

    Both sides come from one conformed projection; the rejected side holds
    the seven silver columns and the first rule each row failed.
    """
    conformed = conform(lowercase_columns(df), SILVER_BUSINESS, PARTITION_KEYS)
    tagged = conformed.withColumn("reason", rejection_reason())
    kept = tagged.where(F.col("reason").isNull()).select(*SILVER_COLUMNS)
    rejected = tagged.where(F.col("reason").isNotNull())
    return kept, rejected


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once.

    A hash aggregate on every column: the map side merges local copies
    before the shuffle, so even a group of copies holding a large share of
    the rows leaves each task with one row per distinct value.
    """
    return df.dropDuplicates()
