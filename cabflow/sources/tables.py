"""Layer tables: Parquet folders whose months are switched one at a time.

Every write goes to a folder of its own.  Then a note beside the table says which
folder each month is in now, and the session's catalog is told the new location.
So a failed write changes nothing, and a reader sees a month as it was or as it is,
never half of it: the files of the old one stay where they are.

Notes are numbered, and no number is written twice.  A writer that finds its number
taken reads the newer note and adds its month to that.  Every read and write here
first compares the newest note with what the catalog was told, so a session that
stays open sees, and keeps, what others have written meanwhile.  A new session finds
all tables from the notes alone.

New columns are added to a table's schema (older files read them as NULL); columns
that it already has keep their first type and the input is cast to it.
``cabflow.plans.upkeep`` merges small files and removes replaced folders.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cabflow.operators.schema import align_to_schema
from cabflow.sources.storage import matching, read_text, write_once


@dataclass(frozen=True)
class LayerTable:
    """A catalog name, the folder holding the table, and its partition keys."""

    name: str
    root: str
    partition_cols: tuple[str, ...] = ("ano", "mes")


@dataclass(frozen=True)
class State:
    """One note: the table's schema, its partition keys and the folder of each partition.

    Partitions are written like ``ano=2023/mes=04``; a table without keys has the single one ``""``.
    Folders are relative to the table's root.
    """

    number: int
    schema: StructType
    keys: tuple[str, ...]
    folders: Mapping[str, str]


#: Folders that this process has written, and what it last told the catalog about each table.
written_folders: set[str] = set()
_told: dict[str, tuple[str, State]] = {}
_telling = threading.RLock()


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _lit(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _spec(partition: str) -> str:
    """``ano=2023/mes=04`` as SQL."""
    pairs = [p.split("=", 1) for p in partition.split("/")]
    return "(" + ", ".join(f"`{k}` = {_lit(unquote(v))}" for k, v in pairs) + ")"


def _root(table: LayerTable) -> str:
    return table.root.rstrip("/")


def new_folder(table: LayerTable, below: str = "") -> str:
    """A new name for a folder of data, relative to the table's root."""
    folder = "/".join(p for p in ("data", below, uuid.uuid4().hex[:16]) if p)
    written_folders.add(f"{_root(table)}/{folder}")
    return folder


def latest_state(spark: SparkSession, table: LayerTable) -> State | None:
    """What the newest note beside the table says, None if it was never written."""
    notes = matching(spark, f"{_root(table)}/current/*.json")
    if not notes:
        return None
    said = json.loads(read_text(spark, notes[-1]))
    return State(int(notes[-1].rsplit("/", 1)[1][:-5]), StructType.fromJson(said["schema"]), tuple(said["keys"]), said["folders"])


def commit(spark: SparkSession, table: LayerTable, change: Callable[[State | None], State]) -> State:
    """Note a change on top of the newest state, whoever wrote that, and tell the catalog."""
    while True:
        before = latest_state(spark, table)
        after = change(before)
        after = replace(after, number=before.number + 1 if before else 1)
        said = json.dumps({"schema": after.schema.jsonValue(), "keys": after.keys, "folders": dict(after.folders)}, indent=1)
        if write_once(spark, f"{_root(table)}/current", f"{after.number:010d}.json", said, f"draft-{uuid.uuid4().hex}"):
            _tell_catalog(spark, table, after)
            return after


def _tell_catalog(spark: SparkSession, table: LayerTable, state: State) -> None:
    """Bring the catalog entry to ``state`` with as few changes as needed."""
    with _telling:
        root, known = _told.get(table.name, (None, None))
        if not spark.catalog.tableExists(table.name):
            known = None
        elif known is None or root != _root(table) or known.keys != state.keys:  # not this process's entry for the table
            spark.sql(f"DROP TABLE {_quote(table.name)}")
            known = None
        if known and known.number >= state.number:
            return
        name = _quote(table.name)
        if known is None:
            data = [f for f in state.schema.fields if f.name not in state.keys]
            parts = f" PARTITIONED BY ({', '.join(f'`{k}`' for k in state.keys)})" if state.keys else ""
            spark.sql(f"CREATE TABLE {name} ({_ddl([*data, *(StructField(k, StringType()) for k in state.keys)])}) USING parquet"
                      f"{parts} LOCATION {_lit(f'{_root(table)}/{state.folders.get('', 'data')}')}")
            known = replace(state, folders={"": state.folders.get("")})
        names = {f.name for f in known.schema.fields}
        if added := [f for f in state.schema.fields if f.name not in names]:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(added)})")
        moved = {p: f"{_root(table)}/{folder}" for p, folder in state.folders.items() if known.folders.get(p) != folder}
        if not state.keys:
            for folder in moved.values():
                spark.sql(f"ALTER TABLE {name} SET LOCATION {_lit(folder)}")
        else:
            new = [f"PARTITION {_spec(p)} LOCATION {_lit(f)}" for p, f in moved.items() if p not in known.folders]
            if new:
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new)}")
            for p, folder in moved.items():
                if p in known.folders:
                    spark.sql(f"ALTER TABLE {name} PARTITION {_spec(p)} SET LOCATION {_lit(folder)}")
            for p in known.folders:
                if p and p not in state.folders:
                    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION {_spec(p)}")
        spark.sql(f"REFRESH TABLE {name}")
        _told[table.name] = _root(table), state


def table_exists(spark: SparkSession, table: LayerTable) -> bool:
    """Whether the table was ever written; brings the catalog up to date with it."""
    state = latest_state(spark, table)
    if state:
        _tell_catalog(spark, table, state)
    return state is not None


def table_schema(spark: SparkSession, table: LayerTable) -> StructType | None:
    """The table's schema (data columns, then partition columns), None if absent."""
    state = latest_state(spark, table)
    return state.schema if state else None


def scan_table(spark: SparkSession, table: LayerTable) -> DataFrame:
    """Current rows by catalog name; partition labels stay strings."""
    table_exists(spark, table)
    return spark.table(table.name)


def scan_table_optional(spark: SparkSession, table: LayerTable) -> DataFrame | None:
    return spark.table(table.name) if table_exists(spark, table) else None


def filter_partition(df: DataFrame, partition: Mapping[str, str]) -> DataFrame:
    """Equality on every partition key; no keys keeps every row.

    On a catalog table the test becomes a partition filter, so only the
    matching folders are listed and read.
    """
    for k, v in partition.items():
        df = df.where(F.col(k) == F.lit(str(v)))
    return df


def _shaped(df: DataFrame, table: LayerTable, state: State | None) -> DataFrame:
    """``df`` with the table's columns and types, then its own new columns, then the partition keys as strings."""
    if state:
        df = align_to_schema(df, state.schema)
    own, new = {f.name for f in df.schema.fields}, df.schema.fields
    before = [f for f in state.schema.fields if f.name not in table.partition_cols] if state else []
    data = before + [f for f in new if f.name not in {*table.partition_cols, *(b.name for b in before)}]
    return df.select(*[(F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name) for f in data],
                     *[F.col(k).cast("string").alias(k) for k in table.partition_cols])


def _merged(before: State | None, new: StructType) -> StructType:
    """``new`` with the columns that another writer has added since it was shaped."""
    mine = {f.name: f.dataType for f in new.fields}
    others = before.schema.fields if before else []
    if clash := [f.name for f in others if f.name in mine and f.dataType != mine[f.name]]:
        raise ValueError(f"columns {clash} were added with another type meanwhile; run this write again")
    return StructType([*new.fields, *(f for f in others if f.name not in mine)])


@dataclass(frozen=True)
class Prepared:
    """Rows written beside a table; ``switch`` puts them in place of what the table held there."""

    rows: int
    frame: DataFrame
    switch: Callable[[], object]


def prepare_partition(spark: SparkSession, df: DataFrame, table: LayerTable, partition: Mapping[str, str]) -> Prepared:
    """Write a partition's next rows without showing them yet.

    A row whose partition labels differ from ``partition``, or a failing cast, fails the write.
    """
    if set(partition) != set(table.partition_cols):
        raise ValueError(f"{table.name} is partitioned by {table.partition_cols}, got {dict(partition)}")
    for k in table.partition_cols:
        if k not in df.columns:
            raise ValueError(f"input lacks partition column {k!r}")
    shaped = _shaped(df, table, latest_state(spark, table))
    for k, v in partition.items():
        stray = F.raise_error(F.lit(f"row outside partition {k}={v} of {table.name}")).cast("boolean")
        shaped = shaped.where((F.col(k) == F.lit(str(v))) | stray)
    place = "/".join(f"{k}={partition[k]}" for k in table.partition_cols)
    folder = new_folder(table, place)
    data = shaped.drop(*table.partition_cols)
    rows = _write(data, f"{_root(table)}/{folder}")
    frame = spark.read.schema(data.schema).parquet(f"{_root(table)}/{folder}").withColumns(
        {k: F.lit(str(partition[k])) for k in table.partition_cols})
    return Prepared(rows, frame, lambda: commit(spark, table, lambda now: State(
        0, _merged(now, shaped.schema), table.partition_cols, {**(now.folders if now else {}), place: folder})))


def replace_partition(
    spark: SparkSession, df: DataFrame, table: LayerTable, partition: Mapping[str, str]
) -> int:
    """Replace one partition with ``df`` and keep the rest; returns rows written.

    Reruns are idempotent.  Empty input clears the partition.  After a failed
    write the old rows remain.
    """
    new = prepare_partition(spark, df, table, partition)
    new.switch()
    return new.rows


def _write(df: DataFrame, folder: str, keys: Sequence[str] = ()) -> int:
    seen = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write
    (writer.partitionBy(*keys) if keys else writer).parquet(folder)
    return int(seen.get["rows"])


def _write_all(spark: SparkSession, df: DataFrame, table: LayerTable) -> tuple[int, dict[str, str]]:
    """Write ``df`` to a new folder; returns its rows and the folder of each partition it has."""
    folder = new_folder(table)
    rows = _write(df, f"{_root(table)}/{folder}", table.partition_cols)
    if not table.partition_cols:
        return rows, {"": folder}
    found = matching(spark, f"{_root(table)}/{folder}" + "/*=*" * len(table.partition_cols))
    places = ["/".join(path.split("/")[-len(table.partition_cols):]) for path in found]
    return rows, {place: f"{folder}/{place}" for place in places}


def prepare_overwrite(spark: SparkSession, df: DataFrame, table: LayerTable) -> Prepared:
    """Write all rows of a table's next version without showing them yet."""
    shaped = _shaped(df, table, latest_state(spark, table))
    rows, folders = _write_all(spark, shaped, table)
    kept = [f"{_root(table)}/{folder}" for folder in folders.values()]
    base = kept[0].removesuffix("/" + next(iter(folders))) if kept else ""
    frame = (spark.read.option("basePath", base).schema(shaped.schema).parquet(*kept) if kept
             else spark.createDataFrame([], shaped.schema))
    return Prepared(rows, frame, lambda: commit(
        spark, table, lambda now: State(0, _merged(now, shaped.schema), table.partition_cols, folders)))


def overwrite_table(spark: SparkSession, df: DataFrame, table: LayerTable) -> int:
    """Replace every row of the table in one write; returns rows written.

    A failed write leaves the old rows readable.
    """
    new = prepare_overwrite(spark, df, table)
    new.switch()
    return new.rows


def append_rows(spark: SparkSession, df: DataFrame, table: LayerTable) -> None:
    """Add rows to a table without partitions."""
    state = latest_state(spark, table)
    if state is None:
        overwrite_table(spark, df, table)
        return
    _shaped(df, table, state).write.mode("append").parquet(f"{_root(table)}/{state.folders['']}")
    commit(spark, table, lambda now: now)  # a new number, so that open sessions list the files again


def replace_present_partitions(spark: SparkSession, df: DataFrame, table: LayerTable) -> None:
    """Replace every partition that ``df`` has rows for and keep the others.

    Suited to complete snapshots (a streaming aggregate's full result),
    where a partition never disappears from one snapshot to the next.
    """
    shaped = _shaped(df, table, latest_state(spark, table))
    _, folders = _write_all(spark, shaped, table)
    commit(spark, table, lambda now: State(
        0, _merged(now, shaped.schema), table.partition_cols, {**(now.folders if now else {}), **folders}))
