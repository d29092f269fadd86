"""Near-duplicate documents by SimHash, searched with vantage-point trees.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits.  A fingerprint is cut into pieces; fingerprints within
``max_bits`` of each other have a piece that differs in at most
``max_bits // pieces`` bits.  For every piece a vantage-point tree splits the
fingerprints by their Hamming distance to chosen points.  The triangle bound
tells which branches can hold a neighbour, so a fingerprint near a boundary
visits the shards on both sides.  Inside a shard whole fingerprints are
compared, so the links found are exact.

Distances to a point bunch around half the bits when all 64 are measured at
once, and the bound then prunes almost nothing.  With one piece more than
``max_bits``, the default, the bound per piece is zero and every fingerprint
visits one shard per piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.fingerprints import as_hex
from cabflow.llm.components import connected_components
from cabflow.llm.text import read_documents
from cabflow.session import shared_dir

#: Fingerprints that choose the trees' vantage points; the trees then hold all fingerprints.
SAMPLE_ROWS = 20_000
#: Fingerprints that a shard is planned for, and the most that one task compares.
SHARD_ROWS, TASK_ROWS = 4_000, 60_000
_VOTE_ROWS = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The majority vote of the XXH64 hashes (seed 42) of all runs of ``shingle_words`` words.

    A-Z count as a-z.  A shorter text votes with its whole word sequence, and a
    text without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _VOTE_ROWS):
        part = hashes[at : at + _VOTE_ROWS].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``fingerprint`` (bigint)."""
    rest = [c for c in docs.columns if c not in (text, "fingerprint")]
    schema = docs.select(*rest, F.lit(0).cast("bigint").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = pa.array([simhash(t.as_py(), shingle_words) for t in b.column(text)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in rest), prints], [*rest, "fingerprint"])

    return docs.select(*rest, text).mapInArrow(run, schema)


class PieceTree:
    """A vantage-point tree over one piece of the fingerprints; its leaves are shards."""

    def __init__(self, sample: np.ndarray, shift: int, bits: int, radius: int, leaf_rows: int, first_shard: int):
        self.shift, self.mask, self.radius = np.uint64(shift), np.uint64((1 << bits) - 1), radius
        self.shards, self._random = first_shard, np.random.default_rng(7)
        self.root = self._grow(self._piece(sample), leaf_rows)

    def _piece(self, prints: np.ndarray) -> np.ndarray:
        return (prints >> self.shift) & self.mask

    def _grow(self, pieces: np.ndarray, leaf_rows: int):
        if len(pieces) > leaf_rows:
            best = None
            for point in self._random.choice(pieces, 8):
                away = np.bitwise_count(pieces ^ point)
                for cut in {int(np.median(away)), int(np.median(away)) - 1}:
                    inside = int((away <= cut).sum())
                    uneven = abs(2 * inside - len(pieces))
                    if 0 < inside < len(pieces) and (best is None or uneven < best[0]):
                        best = (uneven, point, cut)
            if best:
                _, point, cut = best
                away = np.bitwise_count(pieces ^ point)
                return point, cut, self._grow(pieces[away <= cut], leaf_rows), self._grow(pieces[away > cut], leaf_rows)
        self.shards += 1
        return self.shards - 1

    def visits(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(shard, positions in prints)`` for every shard that can hold a neighbour."""
        pieces, todo = self._piece(prints), [(self.root, np.arange(len(prints)))]
        while todo:
            node, at = todo.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at
                continue
            point, cut, near, far = node
            away = np.bitwise_count(pieces[at] ^ point).astype(int)
            todo += [(near, at[away - self.radius <= cut]), (far, at[away + self.radius > cut])]


def plant_trees(sample: np.ndarray, rows: int, max_bits: int, pieces: int, shard_rows: int) -> list[PieceTree]:
    """One tree per piece, deep enough that ``rows`` fingerprints fill shards of about ``shard_rows``."""
    leaf_rows = max(2, int(len(sample) * shard_rows / max(rows, 1)))
    edges, trees, shards = np.linspace(0, 64, pieces + 1).astype(int), [], 0
    for low, high in zip(edges, edges[1:]):
        trees.append(PieceTree(sample, int(low), int(high - low), max_bits // pieces, leaf_rows, shards))
        shards = trees[-1].shards
    return trees


def local_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each cluster of ``prints`` to its first member: a link fewer than members.

    A fingerprint that has been reached is never compared again, so a large
    group of near copies costs little more than its size.
    """
    left, u, v = prints, [], []
    while len(left) > 1:
        first, left, todo = left[0], left[1:], [left[:1]]
        while todo and len(left):
            reached = np.zeros(len(left), bool)
            for x in (now := todo.pop())[:64]:
                reached |= np.bitwise_count(left ^ x) <= max_bits
            if len(now) > 64:
                todo.append(now[64:])
            if reached.any():
                todo.append(left[reached])
                u.append(left[reached])
                v.append(np.full(int(reached.sum()), first))
                left = left[~reached]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *u]), np.concatenate([none, *v])


def near_links(prints: DataFrame, max_bits: int, pieces: int | None = None, shard_rows: int = SHARD_ROWS,
               task_rows: int = TASK_ROWS) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` holds one bigint column of distinct fingerprints.  A shard with
    more than ``task_rows`` rows is dealt into blocks, and every pair of blocks
    is a task of its own.
    """
    name, pieces = prints.columns[0], pieces or max_bits + 1
    rows = prints.count()
    # A uniform sample of at most SAMPLE_ROWS fingerprints, the same on every run.
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = prints.where(F.pmod(F.xxhash64(name), F.lit(1 << 30)) <= int(share * (1 << 30))).limit(2 * SAMPLE_ROWS)
    known = np.sort(np.array([r[0] for r in sample.collect()], np.int64)).view(np.uint64)
    trees = plant_trees(known, rows, max_bits, pieces, shard_rows)

    def to_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = frame[name].to_numpy(np.int64)
            for tree in trees:
                for shard, at in tree.visits(own.view(np.uint64)):
                    yield pd.DataFrame({"shard": shard, "print": own[at]})

    visits = prints.mapInPandas(to_shards, "shard int, print bigint")
    crowded = {r.shard: -(-r["count"] // (task_rows // 2))
               for r in visits.groupBy("shard").count().where(F.col("count") > task_rows).collect()}

    def to_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = frame["shard"].map(crowded).fillna(0).astype(int)
            yield frame[parts == 0].assign(a=0, b=0)
            for n in parts[parts > 0].unique():
                few = frame[parts == n]
                block = few["print"].to_numpy() % n
                for other in range(n):
                    yield few.assign(a=np.minimum(block, other), b=np.maximum(block, other))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        u, v = local_links(frame["print"].to_numpy(np.int64).view(np.uint64), max_bits)
        return pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    blocks = visits.mapInPandas(to_blocks, "shard int, print bigint, a int, b int") if crowded else (
        visits.selectExpr("*", "0 AS a", "0 AS b"))
    return blocks.groupBy("shard", "a", "b").applyInPandas(compare, "u bigint, v bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id``: the smallest id reachable over links.

    One row per row of ``docs``, repeated ids included.  A null id is returned
    with its fingerprint and joins its group, whose id it never is; a group of
    null ids only has a null id.  Null and blank texts share fingerprint 0 and
    are linked like any other text.  Further columns are dropped.
    """
    shared_dir(docs.sparkSession)
    own = with_fingerprint(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")), shingle_words,
                           "_text").checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min("_id").alias("_first")).checkpoint()
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    joined = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root"))
    groups = joined.groupBy("_root").agg(F.min("_first").alias("component_id"))
    member = joined.join(groups, "_root").select("fingerprint", "component_id")
    return own.join(member, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    found = near_duplicate_groups(read_documents(spark, data_dir), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", as_hex(F.col("fingerprint")))
