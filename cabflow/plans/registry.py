"""Named cleaning rules and marts, and the declared datasets.

Rules are ``DataFrame -> DataFrame``; marts are ``DataFrame -> DataFrame``
over a fact table (a mart that needs other tables reaches them through
``fact.sparkSession``).  Users add their own with ``register_rule`` and
``register_mart``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cabflow.contracts import PARTITION_KEYS
from cabflow.operators import cleaning, marts

Transform = Callable[[DataFrame], DataFrame]

_RULES: dict[str, Transform] = {
    "nyc_yellow_taxi": cleaning.clean_trips,
    "nyc_yellow_taxi_strict": cleaning.clean_trips_strict,
    "card_slips": cleaning.clean_card_slips,
}
_MARTS: dict[str, Transform] = {
    "monthly_revenue": marts.monthly_revenue,
    "hourly_passengers": marts.hourly_passengers,
    "monthly_tips": marts.monthly_tips,
}


def register_rule(name: str, rule: Transform) -> None:
    _RULES[name] = rule


def register_mart(name: str, mart: Transform) -> None:
    _MARTS[name] = mart


def get_rule(name: str) -> Transform:
    if name not in _RULES:
        raise ValueError(f"unknown cleaning rule {name!r}; known: {sorted(_RULES)}")
    return _RULES[name]


def get_mart(name: str) -> Transform:
    if name not in _MARTS:
        raise ValueError(f"unknown mart {name!r}; known: {sorted(_MARTS)}")
    return _MARTS[name]


def apply_rule(df: DataFrame, name: str) -> DataFrame:
    return df.transform(get_rule(name))


def build_mart(fact: DataFrame, name: str) -> DataFrame:
    return fact.transform(get_mart(name))


@dataclass(frozen=True)
class Dataset:
    """A declared dataset: its cleaning rule, marts and partition keys."""

    name: str
    rule: str
    marts: tuple[str, ...] = ()
    partition_keys: tuple[str, ...] = PARTITION_KEYS


YELLOW = Dataset("yellow", "nyc_yellow_taxi", ("monthly_revenue", "hourly_passengers"))
CARD_SLIPS = Dataset("card_slips", "card_slips", ("hourly_passengers", "monthly_tips"))
