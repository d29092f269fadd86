"""Auditing deliveries before they are published."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.quality import CHECKS
from cabflow.operators.schema import lowercase_columns, union_drifted
from cabflow.plans.jobs import refresh_period
from cabflow.plans.lake import Lake
from cabflow.plans.registry import Dataset
from cabflow.sources.landings import DELIVERED, Landing, read_landing
from cabflow.sources.tables import replace_partition

PUBLISHED, HELD, MISSING = "published", "held", "missing"


@dataclass(frozen=True)
class Audit:
    """What an audit found in a landing, and what became of it."""

    landing_id: int
    ano: str
    mes: str
    rows: int
    published_rows: int | None
    worst_share: float | None
    decision: str


def measure(raw: DataFrame) -> tuple[int, float | None]:
    """A delivery's rows and the largest share of them that one check flags, in one pass."""
    found = union_drifted([raw]).agg(F.count(F.lit(1)), *[F.count_if(c.flag()) for c in CHECKS]).first()
    return found[0], max(found[1:]) / found[0] if found[0] else None


def refresh_audited(
    spark: SparkSession, lake: Lake, dataset: Dataset, landings: Sequence[Landing], sources: dict[int, str],
    most_flagged: float = 0.1, least_size: float = 0.8,
) -> list[Audit]:
    """Publish each landing that passes its audit, in order; hold back the others.

    A delivery is held if it is empty, if one check flags more than ``most_flagged`` of
    its rows, or if it has less than ``least_size`` of the rows published for its month
    before.  Held rows go to a table of their own, and no layer changes.
    """
    published: dict[tuple[str, str], int] = {}
    audits = []
    for landing in landings:
        month = landing.ano, landing.mes
        before = published.get(month)
        if landing.status != DELIVERED:
            refresh_period(spark, lake, dataset, landing, landing.partition, sources)
            audits.append(Audit(landing.landing_id, *month, 0, before, None, MISSING))
            continue
        raw = read_landing(spark, sources, landing.landing_id)
        rows, worst = measure(raw) if raw is not None else (0, None)
        held = not rows or worst > most_flagged or before is not None and rows < least_size * before
        if not held:
            refresh_period(spark, lake, dataset, landing, landing.partition, sources)
            published[month] = rows
        elif rows:
            replace_partition(spark, lowercase_columns(raw), lake.held(dataset.name), {"landing_id": str(landing.landing_id)})
        audits.append(Audit(landing.landing_id, *month, rows, before, worst, HELD if held else PUBLISHED))
    return audits
