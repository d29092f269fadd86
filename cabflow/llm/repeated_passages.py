"""Removing passages that a document with a smaller id already holds.

A passage is a window of 13 consecutive words.  Of the word pairs in a window,
the one with the smallest hash is its minimiser.  Consecutive windows with the
same minimiser form a super-k-mer, which travels as one packed string to the
bucket of its minimiser.  Equal windows therefore meet in one bucket, where they
are sorted by hash and compared byte by byte.

A frequent word pair is the minimiser of very many windows.  The text of every
bucket is therefore measured first, and the windows of a crowded bucket are dealt
to several by the hash of all their words, so equal ones still meet.

Neighbouring buckets travel in one parcel and are told apart by the receiving task.
A larger corpus has more buckets, and a task's text would reach each of them in
shreds too short to compress.

A super-k-mer that occurs in several documents of one packing step is sent for
the smallest id only, since the others are decided there.  A passage that
fills the corpus so reaches its bucket once per step, not once per document.
What is decided already goes to any bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.text import read_documents, sha256_utf8

WINDOW_WORDS = 13
#: Bytes of text packed in one step, and bytes of packed text planned for a bucket.
STEP_BYTES, BUCKET_BYTES = 2 << 20, 4 << 20
#: A bucket with more than so many times ``BUCKET_BYTES`` is crowded.
CROWDED = 4
#: Bytes of text from which parcels are filled, and buckets that travel in one parcel.
PARCEL_BYTES, SHARE = 16 << 20, 8
#: Longer texts are packed in overlapping pieces of so many words.
PIECE_WORDS = 200_000
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        out = np.full(length, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


class Ranges:
    """Hashes of any byte ranges of ``text``: equal bytes have equal hashes wherever they stand."""

    def __init__(self, text: bytes):
        self.text = text
        size = ((len(text) >> 20) + 1) << 20
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(text) + 1, np.uint64)
        values = self._sums[1:]  # worked on in place, since a task holds little else
        values[:] = np.frombuffer(text, np.uint8)
        values += np.uint64(1)
        values *= self._up[: len(text)]
        np.cumsum(values, out=values)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def held_before(self, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whether the same bytes also stand in a range of a smaller document."""
        out = np.zeros(len(starts), bool)
        if not len(starts):
            return out
        hashes = self.hashes(starts, ends)
        order = np.argsort(hashes)
        heads = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        sizes = np.diff(np.append(heads, len(order)))
        if (sizes == 1).all():
            return out
        shared = np.repeat(sizes > 1, sizes)
        group = np.repeat(np.arange(len(heads)), sizes)[shared]
        rows = order[shared]
        first = rows[np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))]
        first = np.repeat(first, sizes[sizes > 1])
        smallest = np.repeat(np.minimum.reduceat(docs[order], heads), sizes)[shared]
        out[rows] = docs[rows] > smallest
        text = self.text
        different = [text[a:b] != text[c:d] for a, b, c, d in zip(
            starts[rows].tolist(), ends[rows].tolist(), starts[first].tolist(), ends[first].tolist())]
        for g in np.unique(group[np.array(different)]):  # other bytes with the same hash
            clashing = rows[group == g]
            least: dict[bytes, int] = {}
            for r in clashing:
                own = text[starts[r]:ends[r]]
                least[own] = min(least.get(own, docs[r]), docs[r])
            out[clashing] = [docs[r] > least[text[starts[r]:ends[r]]] for r in clashing]
        return out


def _word_ranges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of ``text``, each followed by one space."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    return np.concatenate([[0], ends[:-1] + 1]).astype(np.int64), ends


#: A text's id, the hash that tells rows with the same id apart, its first word's place, and its words.
Piece = tuple[int, int, int, list[bytes]]


class Buckets:
    """Numbers of the buckets: the planned ones, then the further parts of crowded ones.

    Only crowded buckets are listed, so a task's copy of the plan stays small.
    """

    def __init__(self, planned: int, parts: dict[int, int] | None = None):
        self.planned = planned
        listed = sorted((parts or {}).items())
        self.crowded, self.parts = np.array(listed, np.int64).reshape(-1, 2).T
        self.second = planned + np.cumsum(self.parts - 1) - (self.parts - 1)
        self.count = planned + int((self.parts - 1).sum())

    @classmethod
    def planned_for(cls, text_bytes: int, bucket_bytes: int) -> Buckets:
        return cls(3 * text_bytes // bucket_bytes + 1)

    def split(self, crowded: dict[int, int], bucket_bytes: int, k: int) -> Buckets:
        """Deal the ``crowded`` buckets, given with their bytes, over parts of about ``bucket_bytes``.

        Windows that travel alone take up to k / 2 times the bytes of their super-k-mer.
        """
        return Buckets(self.planned, {bucket: size * k // (2 * bucket_bytes) + 1 for bucket, size in crowded.items()})

    def dealt(self, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which places of ``bucket`` hold a crowded one, and that one's place in the list."""
        at = np.searchsorted(self.crowded, bucket)
        found = np.flatnonzero(np.append(self.crowded, -1)[at] == bucket)
        return found, at[found]


class Runs:
    """The super-k-mers in ``pieces`` of (doc, tag, first word, words), and their buckets.

    In a bucket of several parts, a run ends where the next window belongs to another part.
    """

    def __init__(self, pieces: list[Piece], buckets: Buckets, k: int):
        self.text = b"".join(b" ".join(p[3]) + b" " for p in pieces)
        self.ranges, (starts, ends) = Ranges(self.text), _word_ranges(self.text)
        counts = np.array([len(p[3]) for p in pieces])
        piece = np.repeat(np.arange(len(pieces)), counts)
        pairs = self.ranges.hashes(starts[:-1], ends[1:])
        least = sliding_window_view(pairs, k - 1).argmin(axis=1) + np.arange(len(pairs) - k + 2)
        windows = np.flatnonzero(piece[: len(least)] == piece[k - 1:])
        least = least[windows]
        bucket = ((pairs[least] >> np.uint64(20)) % np.uint64(buckets.planned)).astype(np.int64)
        dealt, at = buckets.dealt(bucket)
        whole = self.ranges.hashes(starts[windows[dealt]], ends[windows[dealt] + k - 1]) >> np.uint64(20)
        part = (whole % buckets.parts[at].astype(np.uint64)).astype(np.int64)
        bucket[dealt] = np.where(part > 0, buckets.second[at] + part - 1, bucket[dealt])
        new = np.concatenate([[True], (np.diff(windows) != 1) | (np.diff(least) != 0) | (np.diff(bucket) != 0)])
        first = windows[new]
        last = windows[np.append(np.flatnonzero(new)[1:] - 1, len(windows) - 1)] + k - 1
        self.bucket, self.piece, self.words = bucket[new], piece[first], last - first + 1
        self.within = first - (np.cumsum(counts) - counts)[self.piece]
        self.starts, self.ends = starts[first], ends[last]


def weigh(steps: Iterable[list[Piece]], buckets: Buckets, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that the pieces have text for, and how many bytes."""
    used, total = np.zeros(0, np.int64), np.zeros(0)
    for pieces in steps:
        pieces = [p for p in pieces if len(p[3]) >= k]
        if pieces:
            runs = Runs(pieces, buckets, k)
            used, at = np.unique(np.concatenate([used, runs.bucket]), return_inverse=True)
            total = np.bincount(at, np.concatenate([total, runs.ends - runs.starts + 1]))
    return used, total.astype(np.int64)


def pack(steps: Iterable[list[Piece]], buckets: Buckets, k: int) -> Iterator[list[tuple[int, bytes]]]:
    """Lists of ``(parcel, packed string)``; a parcel holds the super-k-mers of ``SHARE`` buckets.

    Parcels are filled from ``PARCEL_BYTES`` of text, so they stay long enough to compress well.
    """
    held, size = [], 0
    for pieces in steps:
        pieces = [p for p in pieces if len(p[3]) >= k]
        if pieces:
            held.append(_addressed(pieces, buckets, k))
            size += len(held[-1][0])
        if size >= PARCEL_BYTES:
            yield _parcels(held)
            held, size = [], 0
    if held:
        yield _parcels(held)


def _addressed(pieces: list[Piece], buckets: Buckets, k: int) -> tuple[bytes, np.ndarray]:
    """The text of one step and, per super-k-mer, its start, end, bucket, doc, tag, first word and words.

    The number of words is negative where a smaller document of the step holds the same string.
    """
    runs = Runs(pieces, buckets, k)
    doc, tag, base = (np.array([p[i] for p in pieces], np.int64)[runs.piece] for i in range(3))
    decided = runs.ranges.held_before(runs.starts, runs.ends, doc)
    anywhere = hash((int(doc[0]), int(doc[-1]), int(base[0]))) % buckets.count
    return runs.text, np.stack([runs.starts, runs.ends, np.where(decided, anywhere, runs.bucket), doc, tag,
                                base + runs.within, np.where(decided, -runs.words, runs.words)])


def _parcels(held: list[tuple[bytes, np.ndarray]]) -> list[tuple[int, bytes]]:
    text = b"".join(t for t, _ in held)
    shift = np.repeat(np.cumsum([0, *(len(t) for t, _ in held[:-1])]), [r.shape[1] for _, r in held])
    runs = np.concatenate([r for _, r in held], axis=1)
    runs[:2] += shift
    runs = runs[:, np.argsort(runs[2], kind="stable")]
    parcel = runs[2] // SHARE
    cuts = np.append(np.flatnonzero(np.concatenate([[True], np.diff(parcel) != 0])), len(parcel))
    squeeze, out = zstandard.ZstdCompressor(level=9), []
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        refs = np.ascontiguousarray(np.diff(runs[3:, a:b], axis=1, prepend=0))
        starts, ends, bucket = runs[:3, a:b][:, runs[6, a:b] > 0]
        head = np.concatenate([[b - a], np.bincount(bucket % SHARE, minlength=SHARE),
                               np.bincount(bucket % SHARE, ends - starts + 1, SHARE)]).astype(np.int64)
        planes = refs.view(np.uint8).reshape(4, b - a, 8).transpose(0, 2, 1)  # equal high bytes side by side
        out.append((int(parcel[a]), squeeze.compress(b"".join(
            [head.tobytes(), planes.tobytes(), *(text[s:e] for s, e in zip(starts.tolist(), (ends + 1).tolist()))]))))
    return out


def unpack_repeats(packed: list[bytes], k: int) -> np.ndarray:
    """Rows (doc, tag, first word, end word) of the windows that a smaller document holds.

    Takes all strings of one parcel and compares the windows of one bucket at a time.
    """
    opened, out = zstandard.ZstdDecompressor(), [np.zeros((4, 0), np.int64)]
    refs, texts = [[] for _ in range(SHARE)], [[] for _ in range(SHARE)]
    for blob in packed:
        raw = opened.decompress(blob)
        n, *sizes = np.frombuffer(raw, np.int64, 1 + 2 * SHARE).tolist()
        at = 8 * (1 + 2 * SHARE)
        planes = np.frombuffer(raw, np.uint8, 32 * n, at).reshape(4, 8, n).transpose(0, 2, 1)
        found = np.cumsum(np.ascontiguousarray(planes).view(np.int64).reshape(4, n), axis=1)
        doc, tag, first, length = found[:, found[3] < 0]
        out.append(np.stack([doc, tag, first, first - length]))
        found, row, at = found[:, found[3] > 0], 0, at + 32 * n
        for share in range(SHARE):
            rows, size = sizes[share], sizes[SHARE + share]
            refs[share].append(found[:, row:row + rows])
            texts[share].append(raw[at:at + size])
            row, at = row + rows, at + size
    for share in range(SHARE):
        if any(texts[share]):
            out.append(_repeats(np.concatenate(refs[share], axis=1), b"".join(texts[share]), k))
        texts[share] = []
    return np.concatenate(out, axis=1)


def _repeats(refs: np.ndarray, text: bytes, k: int) -> np.ndarray:
    """Repeated windows among the super-k-mers of one bucket; windows side by side become one row."""
    doc, tag, at, length = refs
    starts, ends = _word_ranges(text)
    owner = np.repeat(np.arange(len(doc)), length - k + 1)
    begin = np.cumsum(length) - length
    step = np.arange(len(owner)) - np.repeat(np.cumsum(length - k + 1) - (length - k + 1), length - k + 1)
    word = begin[owner] + step
    held = Ranges(text).held_before(starts[word], ends[word + k - 1], doc[owner])
    owner, step = owner[held], step[held]
    if not len(owner):
        return np.zeros((4, 0), np.int64)
    new = np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(step) != 1)])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(owner) - 1)
    o = owner[new]
    return np.stack([doc[o], tag[o], at[o] + step[new], at[o] + step[last] + k])


def drop_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id",
                           text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` without the words of passages that a smaller id holds too.

    Adds ``n_words`` and ``n_removed``; ``text`` holds the words left, joined by
    single spaces.  Passages are judged on the texts as given.  A null id counts
    as the smallest, rows that repeat an id do not touch each other, and a null
    text becomes an empty one.
    """
    k, new = window_words, ["n_words", "n_removed"]
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63)))
    size, = docs.agg(F.sum(F.octet_length(text))).first()
    planned = Buckets.planned_for(size or 0, bucket_bytes)
    # Only where ids repeat does it take a hash of the text to tell their rows apart.
    repeats = not docs.groupBy(id_col).count().where("count > 1").isEmpty()
    keyed = docs.withColumns({"_doc": key, "_tag": F.xxhash64(text) if repeats else F.lit(0).cast("bigint")})

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        pieces, held = [], 0
        for batch in batches:
            for doc, tag, body in zip(*(batch.column(i) for i in range(3))):
                found = (body.as_py() or "").encode("utf-8", "replace").split()
                for at in range(0, max(1, len(found) - k + 1), PIECE_WORDS):
                    part = found[at:at + PIECE_WORDS + k - 1]
                    pieces.append((doc.as_py(), tag.as_py(), at, part))
                    held += sum(map(len, part)) + len(part)
                    if held >= STEP_BYTES:
                        yield pieces
                        pieces, held = [], 0
        yield pieces

    def to_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, total = weigh(steps(batches), planned, k)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total)], ["bucket", "bytes"])

    def to_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in pack(steps(batches), buckets, k):
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.binary())], ["parcel", "packed"])

    def repeated(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(unpack_repeats(frame["packed"].tolist(), k).T, columns=["_doc", "_tag", "first", "end"])

    read = keyed.select("_doc", "_tag", text)
    weights = read.mapInArrow(to_weights, "bucket bigint, bytes bigint").groupBy("bucket").agg(F.sum("bytes").alias("bytes"))
    crowded = dict(weights.where(F.col("bytes") > CROWDED * bucket_bytes).collect())
    buckets = planned.split(crowded, bucket_bytes, k)
    spans = read.mapInArrow(to_parcels, "parcel bigint, packed binary").groupBy("parcel").applyInPandas(
        repeated, "_doc bigint, _tag bigint, first bigint, end bigint")
    spans = spans.groupBy("_doc", "_tag").agg(F.collect_list(F.struct("first", "end")).alias("_spans"))
    rest = [c for c in docs.columns if c not in (text, *new)]
    schema = docs.select(*rest, F.lit("").alias(text), *[F.lit(0).cast("bigint").alias(c) for c in new]).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, counts, removed = [], [], []
            for body, gone in zip(batch.column(text), batch.column("_spans")):
                found = (body.as_py() or "").encode("utf-8", "replace").split()
                keep = np.ones(len(found), bool)
                for span in gone.as_py() or []:
                    keep[span["first"]:span["end"]] = False
                left.append(b" ".join([w for w, stays in zip(found, keep.tolist()) if stays] if gone.is_valid else found))
                counts.append(len(found))
                removed.append(len(found) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(left, pa.binary()).cast(pa.string()),
                 pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*rest, text, *new])

    joined = keyed.join(spans, ["_doc", "_tag"], "left").select(*rest, text, "_spans")
    return joined.mapInArrow(cut, schema)


def passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of what is left."""
    found = drop_repeated_passages(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", sha256_utf8(F.col("text")).alias("kept_sha256"))
