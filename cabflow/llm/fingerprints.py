"""Document fingerprints and the search for near ones, in built-in Spark functions.

A fingerprint is a SimHash: every distinct word of a text votes on 64 signed
bits, and long words, which say more about a text, weigh more.  The votes are
sums that Spark merges inside each task, so a text costs one shuffled row.

The search cuts fingerprints into blocks and keeps a table for every choice
of blocks that may stay equal.  A fingerprint within the radius of another
shares its entry in at least one table, so none is missed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.text import with_computed, words

BITS = 64
RADIUS, BLOCKS = 3, 5
#: A word of up to this many characters has weight 1; each further one adds 1.
LIGHT_CHARS = 4


def fingerprint_texts(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``df`` without the text columns in ``texts``, plus a fingerprint (bigint) for each.

    ``texts`` maps a text column to the name of its fingerprint.  Equal texts
    have equal fingerprints; a null or blank text has 0.  Rows are told apart
    by their position, so repeated rows and null keys keep their own results.
    """
    rest = [c for c in df.columns if c not in texts and c not in texts.values()]
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    split = with_computed(
        rows.select("_row", *rest, F.posexplode(F.array(*[F.col(t) for t in texts])).alias("_which", "_text")),
        _words=F.concat(F.array_distinct(words(F.col("_text"))), F.array(F.lit(""))))
    terms = split.select("_row", "_which", *rest, F.explode("_words").alias("_word")).select(
        "_row", "_which", *rest, F.xxhash64("_word").alias("_h"),
        F.when(F.col("_word") == "", F.lit(0)).otherwise(
            F.greatest(F.length("_word") - (LIGHT_CHARS - 1), F.lit(1))).cast("bigint").alias("_weight"))
    # One sum counts bit i in its lower and bit i + 32 in its upper half.
    halves = F.lit((1 << 32) + 1)
    votes = terms.groupBy("_row", "_which", *rest).agg(
        F.sum("_weight").alias("_all"),
        *[F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(halves) * F.col("_weight")).alias(f"_b{i}") for i in range(32)])
    count = [F.col(f"_b{i}").bitwiseAND(F.lit((1 << 32) - 1)) for i in range(32)] + [
        F.shiftrightunsigned(f"_b{i}", 32) for i in range(32)]
    signs = [F.when(n * 2 > F.col("_all"), F.lit(_mask([i]))).otherwise(F.lit(0)) for i, n in enumerate(count)]
    prints = votes.select("_row", "_which", *rest, reduce(Column.bitwiseOR, signs).alias("_print"))
    return prints.groupBy("_row", *rest).agg(*[
        F.max(F.when(F.col("_which") == i, F.col("_print"))).alias(n) for i, n in enumerate(texts.values())
    ]).drop("_row")


def _mask(bits) -> int:
    """The signed 64-bit number in which just ``bits`` are set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits on which two fingerprints agree."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def as_hex(fingerprint: Column) -> Column:
    """16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_fingerprints(asked: DataFrame, known: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs ``(asked, found)`` of fingerprints that differ in at most ``radius`` bits.

    Both inputs hold distinct fingerprints in their first column.  ``blocks``
    must exceed ``radius``; more blocks mean more tables with longer keys, which
    larger collections need.
    """
    edges = [i * BITS // blocks for i in range(blocks + 1)]
    masks = [_mask(b for k in kept for b in range(edges[k], edges[k + 1]))
             for kept in combinations(range(blocks), blocks - radius)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        own = F.col(df.columns[0])
        return df.select(own.alias(name), F.posexplode(F.array(*[own.bitwiseAND(F.lit(m)) for m in masks])).alias(
            "table", "entry"))

    pairs = tables(asked, "asked").join(tables(known, "found"), ["table", "entry"])
    return pairs.where(differing_bits(F.col("asked"), F.col("found")) <= radius).select("asked", "found").distinct()
