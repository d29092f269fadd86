"""Cutting a corpus into shards of nearly equal size.

Equal texts fall into the same cell, and the cells, largest first, are the atomic
groups of a minimax partition: the smallest shard capacity is found by binary
search, and each try fills shards greedily.  Within that capacity every shard
closes near an even share of the bytes left, so a text that fills more than a
shard stands alone and the others stay equal.  There are never more than
``CELLS`` cells, so the search is small at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text import read_documents

SHARDS, CELLS = 40, 1 << 16
#: Rows of one cell are numbered in so many tasks.
NUMBERING_PARTS = 64
ROW_BYTES = 16


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity for which ``shards`` contiguous runs hold all ``sizes``."""
    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if cut_points(sizes, middle)[-1] < shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each group when shards are filled in order up to ``capacity``."""
    shard = filled = 0
    out = [0] if not sizes else []
    for size in sizes:
        if filled + size > capacity:
            shard, filled = shard + 1, 0
        filled += size
        out.append(shard)
    return out


def even_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each group, for sizes in descending order.

    No shard exceeds the least capacity, and none is empty if there are enough groups.
    """
    capacity = smallest_capacity(sizes, shards)
    needed, end, held = [0] * (len(sizes) + 1), len(sizes), 0  # shards for the groups from here on
    for i in reversed(range(len(sizes))):
        held += sizes[i]
        while held > capacity:
            end -= 1
            held -= sizes[end]
        needed[i] = needed[end] + 1
    shard, filled, left, out = 0, 0, sum(sizes), []
    for i, size in enumerate(sizes):
        open_ = shards - shard
        enough = filled + size / 2 > left / open_ and needed[i] < open_
        if filled and (enough or filled + size > capacity):
            shard, filled, left = shard + 1, 0, left - filled
        filled += size
        out.append(shard)
    return out


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    A row weighs the UTF-8 bytes of its text and 16 more; a null text counts
    as empty.  Equal texts share a shard.  Slots number a shard's rows from 0
    without gaps.  Rows that repeat an id get slots of their own.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    cell = F.pmod(F.xxhash64(body), F.lit(CELLS)).cast("int")
    rows = docs.select(F.col(id_col), (F.octet_length(body) + ROW_BYTES).cast("bigint").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"), cell.alias("_cell"),
                       F.pmod(F.xxhash64(id_col), F.lit(NUMBERING_PARTS)).cast("int").alias("_part")).checkpoint()
    counts = rows.groupBy("_cell", "_part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).checkpoint()
    cells = counts.groupBy("_cell").agg(F.sum("rows"), F.sum("bytes").alias("bytes")).orderBy(F.desc("bytes"), "_cell").collect()
    sizes = [r[2] for r in cells]
    placed, before, last = [], 0, 0
    for (number, count, _), shard in zip(cells, even_cuts(sizes, shards)):
        before = 0 if shard != last else before
        placed.append((number, shard, before))
        before, last = before + count, shard
    starts = spark.createDataFrame(placed, "_cell int, shard int, _before bigint")
    earlier = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.withColumn("_earlier", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(starts, "_cell")
    own = Window.partitionBy("_cell", "_part").orderBy(id_col)
    return (
        rows.withColumn("_own", F.row_number().over(own) - 1)
        .join(parts.select("_cell", "_part", "shard", (F.col("_before") + F.col("_earlier")).alias("_start")),
              ["_cell", "_part"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("_start") + F.col("_own")).alias("slot"))
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs``, whose ids are unique, as one folder per shard with the rows' slots."""
    (docs.join(assigned.select(id_col, "shard", "slot"), id_col).repartition("shard", F.col("slot") % 16)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def shards_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards whose sizes in bytes are nearly equal."""
    return assign_shards(read_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
