"""Column expressions for words and lines, shared by the corpus operators.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import new_run_dir

BLANKS = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` after writing it to the shared folder, so nothing before it runs twice."""
    folder = new_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def trimmed(text: Column) -> Column:
    """The text without blanks at both ends."""
    return F.btrim(text, F.lit(BLANKS))


def words(text: Column) -> Column:
    """The words of a text in order, as an array; empty for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BLANK_RUN), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256_utf8(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``withColumns`` whose values are computed exactly once per row.

    The optimizer may copy a column's expression to every place that reads it,
    even into a lambda that runs once per word.  It never does so across a
    generator, so the values pass through one that returns a single row.
    """
    rest = [c for c in df.columns if c not in columns]
    values = F.struct(*[v.alias(k) for k, v in columns.items()])
    return df.select(*rest, F.explode(F.array(values)).alias("_computed")).select(*rest, "_computed.*")
