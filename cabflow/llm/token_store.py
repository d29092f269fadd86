"""Token ids of a corpus on disk, with constant-time access by document key.

The payload is a table of blocks.  A block holds the ids of consecutive documents
as raw little-endian integers, 16 bits wide if the vocabulary allows, and their
counts.  It holds no keys.  The index is a minimal perfect hash function per
bucket of keys: it sends each key to a slot of its own, and the slot holds a
fingerprint of the key, the block and the offset.  Both are Parquet tables in a
folder that the whole cluster can reach.  The index has a folder per bucket, so a
read by keys opens only the buckets and blocks that it needs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabflow.llm.byte_pair import byte_letters
from cabflow.llm.text import read_documents
from cabflow.session import new_run_dir

#: Bytes of text that one task encodes, and ids that a block holds at least, unless it is a task's last.
TASK_BYTES, BLOCK_IDS = 24 << 20, 1 << 20
BUCKET_KEYS = 20_000
INDEX = "levels array<binary>, prints array<int>, blocks array<bigint>, places array<int>, buckets int, bucket int"

#: Words that a worker remembers, about, and the longest that it keeps.
CACHED_WORDS, CACHED_CHARS = 1_600_000, 64
#: Blanks that are encoded together with, or depend on, what stands around them.
_LINKED_BLANKS = re.compile(r"\s\s|\s\Z")
#: A mark at a word's end that forms one piece with the mark before it.
_LINKED_MARKS = re.compile(r"[.,](?<=[^a-zA-Z0-9\s][.,])(?<!\w[.,])(?=\s|\Z)|_[.,](?=\s|\Z)")


class WordEncoder(dict):
    """The ids of texts as raw integers, from the tokenizers library, which sees most words only once.

    A byte-level vocabulary never joins a letter or digit to a mark after it, nor anything
    to a blank after it.  So a text with single blanks only is cut before each of them and
    before the full stop or comma at a word's end, and the ids of the pieces are joined.
    Other texts, and those with special tokens, go to the library whole.

    The entries are pieces seen lately.  When they are half of what may be kept, they become
    the older half, from which those seen again come back.
    """

    def __init__(self, definition: str, width: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]] + ["\0"]  # marks the cuts
        steps = spec["pre_tokenizer"] or {}
        self.cuts = spec["normalizer"] is None and (steps.get("type"), steps.get("add_prefix_space")) == ("ByteLevel", False)
        self.library, self.width, self.older = Tokenizer.from_str(definition), width, {}
        self.model, self.letters = self.library.model, dict(enumerate(byte_letters()))
        self.library.no_truncation()
        self.library.no_padding()

    def whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.width).tobytes()

    def word(self, piece: str) -> bytes:
        """The ids of a piece.  Letters after a blank are a single piece to the library too, so its model takes them as they are."""
        if piece[:1] != " " or not piece[1:].isalpha():
            return self.whole(piece)
        shown = piece.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.model.tokenize(shown)], self.width).tobytes()

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            found = self.word(piece)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        if not self.cuts or _LINKED_BLANKS.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        linked = _LINKED_MARKS.search(text)
        text = text.replace(" ", "\0 ").replace("\n", "\0\n")
        if not linked:
            text = text.replace(".\0", "\0.\0").replace(",\0", "\0,\0")
        return b"".join(map(self.__getitem__, text.split("\0")))


_encoders: dict[tuple[int, str], WordEncoder] = {}


def _encoder(definition: str, width: str) -> WordEncoder:
    key = hash(definition), width
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition, width)
    return _encoders[key]


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key and the seed."""
    x = keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Sends n distinct 64-bit keys to the slots 0 to n - 1, a different one each.

    Every level has twice as many bits as keys left.  A key that is alone on its
    bit owns it; the others try the next level.  The slot is the number of owned
    bits before.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.starts = np.cumsum([0, *(int(b.sum()) for b in levels)])
        self.ranks = [np.cumsum(b) - 1 for b in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            bit = _hash(keys, len(levels)) % np.uint64(2 * len(keys))
            taken = np.bincount(bit.astype(np.int64), minlength=2 * len(keys)) == 1
            levels.append(taken)
            keys = keys[~taken[bit]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that were not built in, any slot for others."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, owned in enumerate(self.levels):
            bit = (_hash(keys[left], level) % np.uint64(len(owned))).astype(np.int64)
            here = owned[bit]
            out[left[here]] = self.starts[level] + self.ranks[level][bit[here]]
            left = left[~here]
        return out

    def to_bytes(self) -> list[bytes]:
        return [len(b).to_bytes(8, "little") + np.packbits(b).tobytes() for b in self.levels]

    @classmethod
    def from_bytes(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(b, np.uint8, offset=8), count=int.from_bytes(b[:8], "little")).astype(bool)
                    for b in levels])


def _key_print(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1000) >> np.uint64(33)).astype(np.int32)


class TokenStore:
    """A payload and its index below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _buckets(self, keys: DataFrame, buckets: int) -> DataFrame:
        return keys.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int"))

    def write(self, docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text: str = "text") -> None:
        """Encode ``docs`` in ascending order of their bigint ids, each followed by ``end_id``.

        A null text has only its end id.  Null ids come first and are not indexed;
        of rows that repeat an id, the index knows one.
        """
        definition = self.spark.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))
        wide = Tokenizer.from_file(tokenizer).get_vocab_size() > 1 << 16 or end_id >= 1 << 16
        width = "<u4" if wide else "<u2"
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode_text = _encoder(definition.value, width).encode
            end, block = np.array([end_id], width).tobytes(), TaskContext.get().partitionId() << 32
            keys, parts = [], []

            def full() -> pa.RecordBatch:
                counts = [len(p) // len(end) for p in parts]
                return pa.RecordBatch.from_pydict(
                    {"block": [block], "width": [len(end)], "ids": [b"".join(parts)], "counts": [counts], "keys": [keys]},
                    pa.schema({"block": pa.int64(), "width": pa.int32(), "ids": pa.binary(),
                               "counts": pa.list_(pa.int64()), "keys": pa.list_(pa.int64())}))

            held = 0
            for batch in batches:
                for at in range(0, batch.num_rows, 50):
                    some = batch.slice(at, 50)
                    new = [encode_text(t or "") + end for t in some.column(1).to_pylist()]
                    keys.extend(some.column(0).to_pylist())
                    parts.extend(new)
                    held += sum(map(len, new))
                    if held >= BLOCK_IDS * len(end):
                        yield full()
                        block, keys, parts, held = block + 1, [], [], 0
            if parts:
                yield full()

        ordered = docs.select(F.col(id_col).cast("bigint").alias("key"), F.col(text).alias("text")).repartitionByRange(
            max(1, -(-size // TASK_BYTES)), "key").sortWithinPartitions("key")
        ordered.mapInArrow(encode, "block bigint, width int, ids binary, counts array<bigint>, keys array<bigint>").write.option(
            "compression", "zstd").parquet(f"{self.folder}/payload")
        self._write_index()

    def _write_index(self) -> None:
        places = self._payload().select("block", F.arrays_zip("keys", "counts").alias("d")).select(
            "block", F.posexplode("d").alias("place", "d")).select("block", "place", F.col("d.keys").alias("key")).where(
            "key IS NOT NULL")
        places = places.groupBy("key").agg(F.min(F.struct("block", "place")).alias("at")).select("key", "at.*")
        buckets = places.count() // BUCKET_KEYS + 1

        def build(frame: pd.DataFrame) -> pd.DataFrame:
            keys = frame["key"].to_numpy(np.int64)
            table = PerfectHash.build(keys)
            order = np.argsort(table.slots(keys))
            return pd.DataFrame({"bucket": frame["bucket"].iloc[:1], "levels": [table.to_bytes()],
                                 "prints": [_key_print(keys[order])], "blocks": [frame["block"].to_numpy()[order]],
                                 "places": [frame["place"].to_numpy()[order]]})

        self._buckets(places, buckets).groupBy("bucket").applyInPandas(
            build, "bucket int, levels array<binary>, prints array<int>, blocks array<bigint>, places array<int>"
        ).withColumn("buckets", F.lit(buckets)).write.partitionBy("bucket").parquet(f"{self.folder}/index")

    def _payload(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/payload")

    def locate(self, keys: DataFrame, few: bool = False) -> DataFrame:
        """``key, block, place`` for every known key in the first column of ``keys``.

        An unknown key is recognised by its fingerprint, except for one in two billion.
        With ``few`` keys, only their buckets of the index are read.
        """
        index = self.spark.read.schema(INDEX).parquet(f"{self.folder}/index")
        first = index.select("buckets").first()
        asked = self._buckets(keys.select(F.col(keys.columns[0]).cast("bigint").alias("key")).where("key IS NOT NULL"),
                              first[0] if first else 1)
        if few:
            index = index.where(F.col("bucket").isin([r[0] for r in asked.select("bucket").distinct().collect()]))

        def look_up(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
            own = asked["key"].to_numpy(np.int64)
            if not len(index):
                return pd.DataFrame({"key": own[:0], "block": own[:0], "place": own[:0]})
            row = index.iloc[0]
            slots = PerfectHash.from_bytes(list(row["levels"])).slots(own)
            known = (slots >= 0) & (np.asarray(row["prints"])[slots] == _key_print(own))
            own, slots = own[known], slots[known]
            return pd.DataFrame({"key": own, "block": np.asarray(row["blocks"])[slots],
                                 "place": np.asarray(row["places"])[slots]})

        return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
            look_up, "key bigint, block bigint, place int")

    def read(self, keys: Sequence[int]) -> DataFrame:
        """``key, token_ids`` of the known ones among ``keys``, decoding only the blocks that hold them."""
        asked = self.spark.createDataFrame([(k,) for k in {*keys}], "key bigint")
        found = self.locate(asked, few=True).collect()
        places = self.spark.createDataFrame(found, "key bigint, block bigint, place int")
        blocks = self._payload().where(F.col("block").isin([*{r.block for r in found}]))
        return self._decoded(blocks).join(F.broadcast(places), ["block", "place"]).select("key", "token_ids")

    def documents(self) -> DataFrame:
        """Every stored document: ``block, place, start, token_ids``.

        ``start`` counts the ids of all documents before it; ``token_ids`` are
        little-endian unsigned 32-bit integers.
        """
        totals = self._payload().select("block", F.shiftright("block", 32).alias("task"), F.aggregate(
            "counts", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
        sum_before = lambda order: F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        tasks = totals.groupBy("task").agg(F.sum("n").alias("n")).select("task", sum_before(Window.orderBy("task")).alias("task_start"))
        starts = totals.select("block", "task", sum_before(Window.partitionBy("task").orderBy("block")).alias("start")).join(
            tasks, "task").select("block", (F.col("task_start") + F.col("start")).alias("block_start"))
        return self._decoded(self._payload()).join(starts, "block").select(
            "block", "place", (F.col("block_start") + F.col("own_start")).alias("start"), "token_ids")

    def _decoded(self, blocks: DataFrame) -> DataFrame:
        """``block, place, own_start, token_ids`` of every document in ``blocks`` of the payload."""
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    block, width, raw, counts = (batch.column(c)[i] for c in ("block", "width", "ids", "counts"))
                    ids = np.frombuffer(raw.as_buffer(), f"<u{width.as_py()}")
                    counts = counts.values.to_numpy()
                    ends = np.cumsum(counts)
                    for at in range(0, len(counts), 1000):
                        few = range(at, min(at + 1000, len(counts)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([block.as_py()] * len(few), pa.int64()), pa.array(few, pa.int32()),
                             pa.array(ends[few.start:few.stop] - counts[few.start:few.stop], pa.int64()),
                             pa.array([ids[ends[k] - counts[k]:ends[k]].astype("<u4").tobytes() for k in few], pa.binary())],
                            ["block", "place", "own_start", "token_ids"])

        return blocks.select("block", "width", "ids", "counts").mapInArrow(
            read, "block bigint, place int, own_start bigint, token_ids binary")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, then look every document up in the files.

    Returns each document's start, its number of ids and their checksum.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    store = TokenStore(spark, new_run_dir(spark, "tokens"))
    store.write(docs, f"{folder}/byte_bpe_50k.json", end_id=2)
    found = store.documents().select("block", "place", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                                     F.crc32("token_ids").alias("ids_crc32"))
    return store.locate(docs.select("doc_id")).join(found, ["block", "place"]).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
