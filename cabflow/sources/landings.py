"""The landing manifest: which delivered file is current for each month.

A month may have several landing attempts: missing ones, a delivery and
later corrected re-deliveries.  The latest delivered attempt replaces the
earlier ones.  The manifest holds one row per attempt, so it grows with the
number of deliveries, never with the trip volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.files import scan_parquet

DELIVERED = "delivered"
MISSING = "missing"
GROUP = ("dataset", "ano", "mes")



@dataclass(frozen=True)
class Landing:
    landing_id: int
    dataset: str
    ano: str
    mes: str
    landed_at: object
    status: str

    @property
    def partition(self) -> dict[str, str]:
        return {"ano": self.ano, "mes": self.mes}


def current_landings(landings: DataFrame) -> DataFrame:
    """Per (dataset, ano, mes): the current delivered landing and attempt counts.

    ``current_landing_id`` is the delivered attempt with the latest
    ``landed_at`` (ties broken by the larger id), NULL when none was
    delivered; ``superseded_count`` is the number of older deliveries.
    """
    delivered = F.col("status") == F.lit(DELIVERED)
    latest = F.max(F.when(delivered, F.struct(F.col("landed_at"), F.col("landing_id"))))
    n_delivered = F.count_if(delivered)
    return (
        landings.groupBy(*GROUP)
        .agg(
            latest.alias("_latest"),
            n_delivered.alias("delivered_count"),
            F.count_if(F.col("status") == F.lit(MISSING)).alias("missing_count"),
        )
        .select(
            *GROUP,
            F.col("_latest.landing_id").alias("current_landing_id"),
            F.col("_latest.landed_at").cast("timestamp").alias("current_landed_at"),
            "delivered_count",
            "missing_count",
            F.greatest(F.col("delivered_count") - 1, F.lit(0)).alias("superseded_count"),
        )
    )


def current_landing_ids(landings: DataFrame) -> DataFrame:
    """One column ``landing_id``: the current delivered landing of every month."""
    return (
        current_landings(landings)
        .where(F.col("current_landing_id").isNotNull())
        .select(F.col("current_landing_id").alias("landing_id"))
    )


def landings_in_order(landings: DataFrame) -> list[Landing]:
    """Every landing attempt in landed order (the manifest is small metadata)."""
    rows = landings.orderBy("landed_at", "landing_id").collect()
    return [
        Landing(r.landing_id, r.dataset, r.ano, r.mes, r.landed_at, r.status) for r in rows
    ]


def keep_landings(trips: DataFrame, landing_ids: DataFrame) -> DataFrame:
    """Rows of ``trips`` whose ``landing_id`` is one of ``landing_ids``.

    The id list is manifest-sized.  It becomes an ``IN`` filter that reaches the
    Parquet scan, so row groups of other deliveries are skipped.
    """
    return trips.where(F.col("landing_id").isin(sorted({r[0] for r in landing_ids.collect()})))


def landing_sources(
    spark: SparkSession, raw_tables: Sequence[str]
) -> dict[int, str]:
    """Which raw table holds each landing, from one pruned scan per table.

    Reads only the ``landing_id`` column and keeps one row per landing, so
    the result is manifest-sized.
    """
    found: dict[int, str] = {}
    for path in raw_tables:
        for row in scan_parquet(spark, path).select("landing_id").distinct().collect():
            found[row.landing_id] = path
    return found


def read_landing(
    spark: SparkSession, sources: Mapping[int, str], landing_id: int
) -> DataFrame | None:
    """The rows of one landed file with the schema its own source carries.

    Returns None when the landing has no rows in any source (a missing file).
    """
    path = sources.get(landing_id)
    if path is None:
        return None
    return scan_parquet(spark, path).where(F.col("landing_id") == F.lit(landing_id))
