"""Column expressions shared by the operators."""

from cabflow.functions.columns import (
    duration_minutes,
    is_missing,
    month_end,
    month_start,
    round_half_up,
    speed_mph,
    ts_literal,
)

__all__ = [
    "duration_minutes",
    "is_missing",
    "month_end",
    "month_start",
    "round_half_up",
    "speed_mph",
    "ts_literal",
]
