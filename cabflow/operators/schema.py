"""Schema alignment for drifting monthly trip files.

Deliveries change column case (``Airport_fee`` / ``airport_fee``), widen or
narrow types (int, bigint, double) and add columns.  These operators bring
them to one shape with a single projection each, so Catalyst folds them into
the scan's codegen stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from cabflow.contracts import TRIP_COLUMNS, UNIFIED_COLUMNS

INGESTION_COLUMN = "_ingestion_timestamp"


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every top-level column name.

    Raises ValueError when two names differ only by case, since lower-casing
    would make them ambiguous.
    """
    lowered = [c.lower() for c in df.columns]
    dupes = sorted({c for c in lowered if lowered.count(c) > 1})
    if dupes:
        raise ValueError(f"columns differ only by case: {dupes}")
    if lowered == df.columns:
        return df
    return df.toDF(*lowered)


def align_to_schema(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Cast the columns ``df`` shares with ``schema`` to the schema's types.

    New columns are left alone; with no schema (a first load) nothing
    changes.  The first type written wins, so a later 2.7 in a bigint column
    becomes 2.
    """
    if schema is None:
        return df
    target = {f.name.lower(): f.dataType for f in schema.fields}
    casts = {
        c: F.col(c).cast(target[c])
        for c, t in df.dtypes
        if c in target and t != target[c].simpleString()
    }
    return df.withColumns(casts) if casts else df


def stamp_load_time(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``_ingestion_timestamp``: one value for every row of the load."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(INGESTION_COLUMN, value)


def stamp_partition(df: DataFrame, partition: Mapping[str, str]) -> DataFrame:
    """Add each partition label as a string constant, replacing same-named columns."""
    if not partition:
        return df
    return df.withColumns({k: F.lit(str(v)) for k, v in partition.items()})


def conform(
    df: DataFrame, contract: Mapping[str, DataType], keep: Sequence[str] = ("ano", "mes")
) -> DataFrame:
    """Cast to ``contract``, add its missing columns as typed NULL, keep only it and ``keep``."""
    present = set(df.columns)
    cols = [
        (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n)
        for n, t in contract.items()
    ]
    cols += [F.col(k) for k in keep if k not in contract]
    return df.select(*cols)


def cast_known(df: DataFrame, contract: Mapping[str, DataType]) -> DataFrame:
    """Cast the contract columns that are present; add and drop nothing."""
    casts = {
        n: F.col(n).cast(t)
        for n, t in contract.items()
        if n in df.columns and dict(df.dtypes)[n] != t.simpleString()
    }
    return df.withColumns(casts) if casts else df


def union_drifted(
    frames: Iterable[DataFrame], contract: Mapping[str, DataType] = UNIFIED_COLUMNS
) -> DataFrame:
    """Lower-case and cast each frame, then union by name.

    Duplicates are kept; a column a frame lacks is NULL.  Contract columns
    come first in contract order (typed NULL when no frame has them), any
    other columns follow.
    """
    aligned = [cast_known(lowercase_columns(f), contract) for f in frames]
    if not aligned:
        raise ValueError("nothing to unify")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)
    known = [
        (F.col(n) if n in merged.columns else F.lit(None).cast(t)).alias(n)
        for n, t in contract.items()
    ]
    extra = [c for c in merged.columns if c not in contract]
    return merged.select(*known, *extra)


def _same_type(a: DataType, b: DataType) -> bool:
    times = (TimestampType, TimestampNTZType)
    if isinstance(a, times) and isinstance(b, times):
        return True
    return a == b


def schema_drift_report(
    spark: SparkSession,
    sources: Mapping[str, StructType],
    contract: Mapping[str, DataType] = TRIP_COLUMNS,
) -> DataFrame:
    """Compare each source's columns with the trip contract.

    One row per source column and one per contract column the source lacks;
    ``status`` is missing, extra, same, case, type or case_and_type.  Works
    on schemas (file footers), so it reads no trip rows.
    """
    rows = []
    for table, schema in sources.items():
        seen = set()
        for f in schema.fields:
            name = f.name.lower()
            seen.add(name)
            if name not in contract:
                status, ctype = "extra", None
            else:
                ctype = contract[name].simpleString()
                case_ok = f.name == name
                type_ok = _same_type(f.dataType, contract[name])
                status = {
                    (True, True): "same",
                    (False, True): "case",
                    (True, False): "type",
                    (False, False): "case_and_type",
                }[(case_ok, type_ok)]
            rows.append((table, f.name, name, f.dataType.simpleString(), ctype, status))
        for name, t in contract.items():
            if name not in seen:
                rows.append((table, None, name, None, t.simpleString(), "missing"))
    return spark.createDataFrame(
        rows,
        "table_name string, source_name string, column_name string, "
        "source_type string, contract_type string, status string",
    )
