"""Scalar column expressions built from Spark built-ins (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(text: str) -> Column:
    """A timestamp literal read in the session zone, like the cast trip times."""
    return F.lit(text).cast("timestamp")


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``, over 60.

    Fractions of a second are dropped from each time before subtracting, so
    the value can be zero or negative; NULL when a time is NULL.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60.0)


def speed_mph(distance: str | Column, minutes: str | Column) -> Column:
    """Miles per hour; NULL when the duration is zero or an input is NULL."""
    return F.try_divide(_col(distance), _col(minutes) / F.lit(60.0))


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals (Spark's ``round``)."""
    return F.round(_col(c), scale)


def is_missing(name: str, data_type: DataType) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def month_start(ano: str | Column = "ano", mes: str | Column = "mes") -> Column:
    """First instant of the file month named by the ``ano`` and ``mes`` labels."""
    return F.make_timestamp(
        _col(ano).cast("int"), _col(mes).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def month_end(ano: str | Column = "ano", mes: str | Column = "mes") -> Column:
    """First instant after the file month (exclusive end)."""
    return F.add_months(month_start(ano, mes), 1).cast("timestamp")
