"""What reports see of a month while another process replaces it."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import LayerTable, filter_partition, scan_table


def month_trips(spark: SparkSession, table: LayerTable, partition: Mapping[str, str]) -> int:
    """Trips that a table holds for one month: its rows, or the sum of a mart's ``total_trips``."""
    rows = filter_partition(scan_table(spark, table), partition)
    trips = F.sum("total_trips") if "total_trips" in rows.columns else F.count("*")
    return int(rows.agg(trips).first()[0] or 0)


def watch_month(spark: SparkSession, tables: Mapping[str, LayerTable], partition: Mapping[str, str],
                begin: Callable[[], Callable[[], bool]]) -> DataFrame:
    """Read a month from every table again and again while something else works on it.

    ``begin`` starts that work after the first reading and returns a function telling
    whether it has ended; the last reading follows its end.  Returns ``table_name,
    version, trips``: the different counts of each table, numbered as first seen.
    """
    seen: dict[str, list[int]] = {name: [] for name in tables}

    def read() -> None:
        for name, table in tables.items():
            trips = month_trips(spark, table, partition)
            if trips not in seen[name]:
                seen[name].append(trips)

    read()
    ended = begin()
    while not ended():
        read()
    read()
    rows = [(name, version, trips) for name, counts in seen.items() for version, trips in enumerate(counts, 1)]
    return spark.createDataFrame(rows, "table_name string, version int, trips bigint")
