"""Where a dataset's layers live and what they are called in the catalog."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cabflow.session import new_run_dir
from cabflow.sources.storage import matching
from cabflow.sources.tables import LayerTable, latest_state, table_exists

BRONZE, SILVER = "bronze", "silver"


def gold_stage(mart: str) -> str:
    return f"gold_{mart}"


@dataclass(frozen=True)
class Lake:
    """A folder of layer tables and the catalog database naming them."""

    root: str
    database: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str) -> "Lake":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/_catalog'")
        return cls(root.rstrip("/"), database)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "lake") -> "Lake":
        """An empty lake below the session's shared folder."""
        root = new_run_dir(spark, label)
        return cls.open(spark, root, f"cabflow_{uuid.uuid4().hex[:12]}")

    @classmethod
    def found(cls, spark: SparkSession, root: str) -> "Lake":
        """The lake below ``root`` under a new database name, for a session that knows nothing else.

        Every table that an earlier session has written there can be read by name.
        """
        lake = cls.open(spark, root, f"cabflow_{uuid.uuid4().hex[:12]}")
        for layer, dataset in lake.stored(spark):
            table = lake._table(layer, dataset, ())
            table_exists(spark, LayerTable(table.name, table.root, latest_state(spark, table).keys))
        for table in (lake.stage_log(), lake.withdrawals()):
            table_exists(spark, table)
        return lake

    def stored(self, spark: SparkSession) -> list[tuple[str, str]]:
        """The layer and dataset of every table found on storage."""
        return [tuple(path.split("/")[-3:-1]) for path in matching(spark, f"{self.root}/*/*/current")]

    def _table(self, layer: str, dataset: str, keys: tuple[str, ...]) -> LayerTable:
        return LayerTable(f"{self.database}.{layer}_{dataset}", f"{self.root}/{layer}/{dataset}", keys)

    def bronze(self, dataset: str, keys: tuple[str, ...] = ("ano", "mes")) -> LayerTable:
        return self._table(BRONZE, dataset, keys)

    def silver(self, dataset: str, keys: tuple[str, ...] = ("ano", "mes")) -> LayerTable:
        return self._table(SILVER, dataset, keys)

    def quarantine(self, dataset: str, keys: tuple[str, ...] = ("ano", "mes")) -> LayerTable:
        return self._table("quarantine", dataset, keys)

    def gold(self, dataset: str, mart: str, keys: tuple[str, ...] = ("ano", "mes")) -> LayerTable:
        # The dataset is part of the name, so two datasets sharing a mart never collide.
        return self._table(gold_stage(mart), dataset, keys)

    def held(self, dataset: str) -> LayerTable:
        """Deliveries that an audit has held back, one partition each."""
        return self._table("held", dataset, ("landing_id",))

    def withdrawals(self) -> LayerTable:
        """Deliveries that were rolled back and must not return."""
        return LayerTable(f"{self.database}.withdrawals", f"{self.root}/withdrawals", ())

    def stage_log(self) -> LayerTable:
        return LayerTable(f"{self.database}.stage_runs", f"{self.root}/stage_runs", ())

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"
