"""Turning raw documents into token ids: clean, deduplicate, mix and encode.

Each stage takes all documents that the stage before it kept, and its result
is written before the next one starts, so a failed run repeats one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.byte_pair import encode_texts
from cabflow.llm.line_runs import drop_common_lines
from cabflow.llm.quality_rules import keep_good_documents
from cabflow.llm.simhash_neighbours import near_duplicate_groups
from cabflow.llm.source_mix import apply_mix
from cabflow.llm.text import read_documents
from cabflow.session import new_run_dir

SHINGLE_WORDS, MAX_BITS = 4, 4


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that are rejected."""
    return keep_good_documents(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that many documents share in the newest of them only."""
    left = drop_common_lines(docs).drop("n_lines", "n_dropped")
    return left.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes).get("n_chars", "bigint"))).select(*docs.columns)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, null last.

    Of rows that share this id, the hash of the whole row decides.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64(*docs.columns).alias("row"))
    keyed = docs.withColumn("_key", key)
    groups = near_duplicate_groups(keyed.select("_key", "text"), SHINGLE_WORDS, MAX_BITS, "_key").where("_key = component_id")
    first = groups.groupBy("_key").agg(F.count("*").alias("rows")).checkpoint()
    kept = keyed.join(first.select("_key"), "_key", "left_semi")
    if not first.where("rows > 1").isEmpty():  # rows that are equal in every column
        kept = kept.dropDuplicates(["_key"])
    return kept.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents until sources are near their target weights."""
    return apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").drop("decoded")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", dedupe_lines),
    ("SimHash near-dedup", dedupe_documents),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each result is written and read again."""
    folder, docs = new_run_dir(spark, "corpus"), read_documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
