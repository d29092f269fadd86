"""Plain Parquet scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, folder or glob with the schema its files carry."""
    return spark.read.parquet(path)


def scan_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """Read ``path``, or return None when it does not exist.

    Only a missing path counts as "nothing landed"; any other failure
    (a corrupt file, a permission error) is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def table_path(data_dir: str, name: str) -> str:
    """Where a named table of a data folder lives (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def period_path(root: str, dataset: str, partition: dict[str, str]) -> str:
    """``<root>/<dataset>/ano=YYYY/mes=MM/data.parquet``: where a month's file, or folder of files, lands."""
    parts = "/".join(f"{k}={v}" for k, v in partition.items())
    return f"{root.rstrip('/')}/{dataset}/{parts}/data.parquet"


def scan_period(spark: SparkSession, root: str, dataset: str, partition: dict[str, str]) -> DataFrame | None:
    """The landed input of one dataset and month, None when nothing landed."""
    return scan_optional(spark, period_path(root, dataset, partition))
