"""Groups the spelling variants of a corpus's words around their most frequent form.

Words one letter apart are found in a bit-sliced index.  For every position and letter
it holds a bitset of the words with that letter there.  A word is read letter by letter
against all indexed words at once: one bitset follows the words without an error so
far, three more those with one error, in which the position has shifted by at most one.

A single error leaves the first or the last few letters of a word alone, so words meet
only in the bucket of their start or of their end.  Large buckets are cut into blocks,
and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.text import stored

#: Words have at least this many letters and occurrences.
MIN_LETTERS, MIN_COUNT = 6, 5
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
#: Words and letters in a block of a bucket, about, and distinct words that a task counts before it passes them on.
BLOCK_WORDS, BLOCK_LETTERS, HELD_WORDS = 4096, 100_000, 500_000
#: 64-bit words of one bitset operation, about.
STEP_SIZE = 1 << 14

#: Letters are A-Z, a-z and the code points from 0xC0 to 0xFF, each a byte in Latin-1; A-Z are lowered, the rest is blank.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The maximal runs of letters in a text, in Latin-1, with A-Z lowered."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each word of enough letters and occurrences stands in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= MIN_LETTERS}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(letter_runs(value.as_py()))
                if len(found) >= HELD_WORDS:
                    yield held()
                    found.clear()
        yield held()

    return docs.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= MIN_COUNT)


class PositionIndex:
    """Bitsets over ``words``, in whose order their bits lie."""

    def __init__(self, words: list[bytes]):
        self.width = -(-len(words) // 64)
        sizes = np.array([len(w) for w in words])
        letters = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.keys, row = np.unique(place * 256 + letters, return_inverse=True)
        self.rows = self._bitsets(row, word, len(self.keys))
        self.sizes, row = np.unique(sizes, return_inverse=True)
        self.of_size = self._bitsets(row, np.arange(len(words)), len(self.sizes))

    def _bitsets(self, row: np.ndarray, word: np.ndarray, rows: int) -> np.ndarray:
        """One bitset per row, and an empty one at the end."""
        out = np.zeros((rows + 1, self.width), np.uint64)
        np.bitwise_or.at(out, (row, word >> 6), np.uint64(1) << (word & 63).astype(np.uint64))
        return out

    def _with(self, known: np.ndarray, bitsets: np.ndarray, asked: np.ndarray) -> np.ndarray:
        at = np.searchsorted(known, asked)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != asked)] = len(known)
        return bitsets[at]

    def near(self, letters: np.ndarray, sizes: np.ndarray, apart: int = 0) -> np.ndarray:
        """For each asked word the bitset of the words exactly one error away.

        ``letters`` has a row per asked word, longest first.  Words that share their first
        ``apart`` letters with the asked one are left out.
        """
        none = np.zeros((len(sizes), self.width), np.uint64)
        same, changed, longer, shorter = ~none, none, none, none.copy()
        out, left_out = none.copy(), none
        before = none  # no word has a letter before its first
        for place in range(sizes[0]):
            asked = int((sizes > place).sum())
            key = letters[:asked, place].astype(np.int64)
            here = self._with(self.keys, self.rows, place * 256 + key)
            after = self._with(self.keys, self.rows, (place + 1) * 256 + key)
            if place:
                before = self._with(self.keys, self.rows, (place - 1) * 256 + key)
            same, changed, longer, shorter = same[:asked], changed[:asked], longer[:asked], shorter[:asked]
            shorter = shorter & before[:asked] | same  # the asked word has one letter more
            longer = (longer | same) & after  # the indexed word has one letter more
            changed = changed & here | same & ~here
            same = same & here
            if place + 1 == apart:
                left_out = same
            ended = int((sizes > place + 1).sum())
            if ended < asked:
                own = slice(ended, asked)
                size = np.full(asked - ended, place + 1)
                out[own] = (changed[own] & self._with(self.sizes, self.of_size, size)
                            | (longer[own] | same[own]) & self._with(self.sizes, self.of_size, size + 1)
                            | shorter[own] & self._with(self.sizes, self.of_size, size - 1))
        return out & ~left_out


def _nearest(words: np.ndarray, counts: np.ndarray, asked: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """For each asked word, how many of ``words`` are near, and which is the most frequent (-1: none).

    The most frequent word has the first bit.
    """
    order = np.lexsort((words, -counts))
    index = PositionIndex(list(words[order]))
    near, first = np.zeros(len(asked), np.int64), np.full(len(asked), -1)
    longest = np.argsort([-len(w) for w in asked], kind="stable")
    step = max(1, STEP_SIZE // index.width)
    for at in range(0, len(asked), step):
        own = longest[at:at + step]
        sizes = np.array([len(w) for w in asked[own]])
        letters = np.frombuffer(b"".join([w.ljust(sizes[0]) for w in asked[own]]), np.uint8).reshape(len(own), sizes[0])
        found = index.near(letters, sizes, apart)
        near[own] = np.bitwise_count(found).sum(1)
        part = (found != 0).argmax(1)
        bits = found[np.arange(len(own)), part]
        bit = np.bitwise_count((bits & -bits) - np.uint64(1)).astype(np.int64)
        first[own] = np.where(bits != 0, order[np.minimum(part * 64 + bit, len(order) - 1)], -1)
    return near, first


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Near words within a block, or between the two blocks of one bucket."""
    words = np.array([w.encode("latin-1") for w in frame["word"]], object)
    counts, block, ends = frame["n"].to_numpy(), frame["block"].to_numpy(), frame["ends"].iloc[0]
    apart = MIN_LETTERS // 2 if ends else 0  # words with the same start have met there
    sides = [np.flatnonzero(block == b) for b in np.unique(block)]
    near, form = np.zeros(len(words), np.int64), np.full(len(words), -1)
    own, other = frame["first"].iloc[0], frame["second"].iloc[0]
    pairs = [(sides[0], sides[0])] if own == other else [(sides[0], sides[-1]), (sides[-1], sides[0])] if len(sides) > 1 else []
    for asked, indexed in pairs:
        near[asked], first = _nearest(words[indexed], counts[indexed], words[asked], apart)
        form[asked] = np.where(first >= 0, indexed[first], -1)
    found = near > 0
    return pd.DataFrame({"word": frame["word"][found], "n_near": near[found], "form": frame["word"].to_numpy()[form[found]],
                         "form_n": counts[form[found]]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for each of ``words(word, n)`` with a word one error away.

    ``form`` is the most frequent of the near words, of equally frequent ones the first in code-point order.
    """
    piece = MIN_LETTERS // 2
    sided = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("ends")).withColumn(
        "piece", F.when(F.col("ends"), F.expr(f"right(word, {piece})")).otherwise(F.expr(f"left(word, {piece})")))
    blocks = sided.groupBy("ends", "piece").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_WORDS), F.ceil(F.sum(F.length("word")) / BLOCK_LETTERS)).cast("int").alias("blocks"))
    dealt = sided.join(blocks, ["ends", "piece"]).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "word", "n", "ends", "piece", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    found = paired.groupBy("ends", "piece", "first", "second").applyInPandas(
        _compare, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of the distinct ``words(word, n)``.

    A word's form is its most frequent near word if that is ``FORM_RATIO`` times as frequent
    or more.  The root is the last of the chain of forms.  Every step of a chain multiplies
    the count, which bounds its length.
    """
    words = stored(words, "words")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "forms")
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = math.log(max(found.agg(F.max("form_n")).first()[0] or 1, 1) / MIN_COUNT + 1, FORM_RATIO)
    for _ in range(math.ceil(math.log2(max(steps, 1))) + 1):  # each round doubles the steps followed
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
