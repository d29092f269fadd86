"""Line deduplication over levelled sorted runs of line hashes.

Documents enter in batches, newest id first.  Each batch becomes a run, a table
sorted by line hash that says how many documents hold the line and which of
them is the newest.  Before a batch is added, an anti join drops the lines
that the runs already know to be common, so a line that fills the corpus adds
nothing after its first batches.  When a level holds ``FAN_IN`` runs they are
merged into one run of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.text import lower_ascii, read_documents, sha256_utf8, trimmed
from cabflow.session import new_run_dir

MIN_DOCUMENTS, MIN_CHARS = 3, 20
BATCHES, FAN_IN = 6, 3
HASH = ["hash_a", "hash_b"]


class LineRuns:
    """Runs of ``(hash_a, hash_b, docs, newest)`` below ``folder``, which must be shared."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS, fan_in: int = FAN_IN):
        self.spark, self.folder, self.min_documents, self.fan_in = spark, folder, min_documents, fan_in
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(hash_a, hash_b, doc)``; batches come with falling ``doc``."""
        batch = lines.distinct().groupBy(*HASH).agg(F.count("*").alias("docs"), F.max("doc").alias("newest"))
        known = self._all()
        if known is not None:
            batch = batch.join(known.where(F.col("docs") >= self.min_documents), HASH, "left_anti")
        self._write(batch, 0)

    def merged(self) -> DataFrame | None:
        """One row per line hash over all runs; None before the first batch."""
        runs = self._all()
        return None if runs is None else _merge(runs)

    def _all(self) -> DataFrame | None:
        paths = [p for level in self.levels for p in level]
        return self.spark.read.parquet(*paths) if paths else None

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self._written}"
        self._written += 1
        run.sortWithinPartitions(*HASH).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fan_in:
            merged = _merge(self.spark.read.parquet(*self.levels[level]))
            self.levels[level] = []
            self._write(merged, level + 1)


def _merge(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("newest").alias("newest"))


def line_key(line: Column) -> Column:
    """What makes two lines equal: the text between its blanks, A-Z as a-z."""
    return lower_ascii(trimmed(line))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """``docs`` without the lines that at least three documents hold, except in the newest of them.

    Adds ``n_lines`` and ``n_dropped``; ``text`` keeps the other lines.  Lines
    whose key is shorter than 20 characters always stay.  A null id counts as
    the oldest, rows that repeat an id as one document, and a null text as one
    empty line that stays null.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line-runs")
    oldest = F.lit(-(1 << 63))
    keyed = docs.withColumns({"_doc": F.coalesce(F.col(id_col).cast("bigint"), oldest),
                              "_text_hash": F.xxhash64(text)})
    cuts = sorted({c for c in keyed.select(F.percentile_approx("_doc", [i / batches for i in range(1, batches)], 1000))
                   .first()[0] or []}, reverse=True)
    batch = reduce(lambda rest, at: F.when(F.col("_doc") > cuts[at], at).otherwise(rest),
                   reversed(range(len(cuts))), F.lit(len(cuts)))
    key = line_key(F.col("_line"))
    lines = (
        keyed.select("_doc", "_text_hash", batch.alias("batch"), F.posexplode(F.split(text, "\n")).alias("_at", "_line"))
        .where(F.length(key) >= MIN_CHARS)
        .select("batch", F.col("_doc").alias("doc"), "_text_hash", "_at",
                F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b"))
    )
    lines.write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    for i in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == i).select(*HASH, "doc"))
    common = runs.merged().where(F.col("docs") >= MIN_DOCUMENTS)
    dropped = (
        lines.join(common, HASH).where(F.col("doc") < F.col("newest")).select("doc", "_text_hash", "_at").distinct()
        .groupBy(F.col("doc").alias("_doc"), "_text_hash").agg(F.sort_array(F.collect_list("_at")).alias("_gone"))
    )
    whole = F.split(F.coalesce(text, F.lit("")), "\n")
    parts = F.expr("""
        flatten(transform(sequence(0, size(_gone)), i ->
          slice(_lines, coalesce(get(_gone, i - 1), -1) + 2,
                coalesce(get(_gone, i), size(_lines)) - coalesce(get(_gone, i - 1), -1) - 1)))""")
    return (
        keyed.drop("n_lines", "n_dropped").join(dropped, ["_doc", "_text_hash"], "left")
        .withColumn("_lines", whole)
        .withColumns({"n_lines": F.size("_lines").cast("bigint"),
                      "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint"),
                      text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(parts, "\n"))})
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )


def common_lines_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of what is left."""
    found = drop_common_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped",
                        sha256_utf8(F.coalesce("text", F.lit(""))).alias("kept_sha256"))
