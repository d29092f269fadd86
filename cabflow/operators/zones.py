"""Zone lookup checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def normalize_zone_name(names: pd.Series) -> pd.Series:
    """Trim, collapse inner white space, Unicode NFC, lower case (vectorised per batch)."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", " ".join(s.split())).lower()
    )


def zone_name_conflicts(zones: DataFrame) -> DataFrame:
    """Zones whose names collide once blanks, case and Unicode form are normalised."""
    named = zones.where(F.col("zone").isNotNull()).select(
        "location_id", "zone", normalize_zone_name("zone").alias("normalized_name")
    )
    sized = named.withColumn(
        "group_size", F.count(F.lit(1)).over(Window.partitionBy("normalized_name"))
    )
    return sized.where(F.col("group_size") > 1).select(
        "location_id", "zone", "normalized_name", F.col("group_size").cast("bigint")
    )
