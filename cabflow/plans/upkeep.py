"""Keeping a lake's files in order: merge small ones, remove what replaced months left behind.

No row changes.  A month's merged files are written beside the old ones and the month is
then switched to them, unless it was replaced meanwhile; a failed run leaves it as it was.

Only folders that this process has written are removed.  Those of earlier processes are
returned, for an operator to delete by the rules of the storage they lie on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.sources.storage import matching, remove_folder
from cabflow.sources.tables import LayerTable, commit, latest_state, new_folder, scan_table, written_folders

#: Files are merged into ones of about this size; a file is small below half of it.
FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class Upkeep:
    table: str
    files_before: int
    files_after: int
    merged: int
    removed: int
    left_behind: tuple[str, ...]


def stored_folders(spark: SparkSession, table: LayerTable, file_bytes: int = FILE_BYTES) -> list[Row]:
    """``folder, files, small, bytes, changed`` of every folder with data files, in use or not."""
    below = matching(spark, f"{table.root.rstrip('/')}/data")
    if not below:
        return []
    root = below[0].removesuffix("data")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load(below[0]).select("path", "length", "modificationTime")
    return files.groupBy(F.expr(f"substring(regexp_replace(path, '/[^/]*$', ''), {len(root) + 1})").alias("folder")).agg(
        F.count("*").alias("files"), F.count_if(F.col("length") < file_bytes // 2).alias("small"),
        F.sum("length").alias("bytes"), F.max(F.unix_seconds("modificationTime")).alias("changed")).collect()


def merge_small_files(spark: SparkSession, table: LayerTable, file_bytes: int = FILE_BYTES) -> int:
    """Rewrite the partitions that hold two small files or more; returns how many."""
    state, merged = latest_state(spark, table), 0
    stored = {r.folder: r for r in stored_folders(spark, table, file_bytes)}
    for place, folder in state.folders.items() if state else ():
        found = stored.get(folder)
        if found is None or found.small < 2:
            continue
        data = StructType([f for f in state.schema.fields if f.name not in state.keys])
        new, root = new_folder(table, place), table.root.rstrip("/")
        spark.read.schema(data).parquet(f"{root}/{folder}").coalesce(-(-found.bytes // file_bytes)).write.parquet(f"{root}/{new}")
        commit(spark, table, lambda now: replace(now, folders={**now.folders, place: new}) if now.folders.get(place) == folder else now)
        merged += 1
    return merged


def remove_replaced(spark: SparkSession, table: LayerTable, least_age: dt.timedelta) -> tuple[int, tuple[str, ...]]:
    """Remove the folders that no partition uses and nothing has written to for ``least_age``.

    Returns how many went, and those of other processes, which stay.  A reader that began
    before a month was replaced still needs its old folder, so the age should exceed the longest query.
    """
    state, root = latest_state(spark, table), table.root.rstrip("/")
    used = {*state.folders.values()} if state else set()
    before = dt.datetime.now(dt.timezone.utc).timestamp() - least_age.total_seconds()
    unused = [f"{root}/{r.folder}" for r in stored_folders(spark, table) if r.folder not in used and r.changed <= before]
    own = [f for f in unused if any(f == w or f.startswith(f"{w}/") for w in written_folders)]
    for folder in own:
        remove_folder(spark, folder)
    return len(own), tuple(sorted({*unused} - {*own}))


def maintain(spark: SparkSession, tables: Iterable[LayerTable], least_age: dt.timedelta = dt.timedelta(days=7),
             file_bytes: int = FILE_BYTES) -> list[Upkeep]:
    """Merge small files of each table and remove its replaced folders."""
    done = []
    for table in tables:
        before = sum(r.files for r in stored_folders(spark, table))
        merged = merge_small_files(spark, table, file_bytes)
        removed, left = remove_replaced(spark, table, least_age)
        done.append(Upkeep(table.name, before, sum(r.files for r in stored_folders(spark, table)), merged, removed, left))
    return done


def row_counts(spark: SparkSession, tables: dict[str, LayerTable]) -> DataFrame:
    """``table_name, rows`` of each table, by the names given."""
    counts = [scan_table(spark, t).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, t in tables.items()]
    out = counts[0]
    for more in counts[1:]:
        out = out.union(more)
    return out
