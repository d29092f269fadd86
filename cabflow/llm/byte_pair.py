"""Byte-pair encoding and decoding of documents.

The merges of a word run over a doubly linked list of its symbols.  A priority
queue holds the possible merges by rank; an entry whose symbols have changed
since is stale and skipped.  Decoding joins the vocabulary strings of the ids.

Texts are encoded in Arrow batches.  Each worker keeps the results of the words
it has seen, because a corpus repeats most of its words.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.text import read_documents

#: Words a worker remembers before it starts anew, and the longest word it keeps.
CACHED_WORDS, CACHED_CHARS = 400_000, 64
#: str.split() also cuts at these, which are not white space in Unicode.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordVocabulary:
    """A lower-casing vocabulary with word ends, from the JSON of its tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._piece = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._letters = byte_letters()
        self._known: dict[str, tuple[bytes, str]] = {}

    def merge(self, piece: str) -> list[str]:
        """The vocabulary strings of one piece of text without blanks."""
        symbols = [self._letters[b] for b in piece.encode("utf-8", "replace")]
        symbols[-1] += self.end
        last, ranks = len(symbols), self.ranks
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        queue = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        heapify(queue)
        while queue:
            _, i, left, right = heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= last or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, ""
            after[i] = k = after[j]
            if k < last:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < last and (pair := (symbols[a], symbols[b])) in ranks:
                    heappush(queue, (ranks[pair], a, *pair))
        return [s for s in symbols if s]

    def _word(self, word: str) -> tuple[bytes, str]:
        found = self._known.get(word)
        if found is None:
            if word.endswith((".", ",")) and word[-2:-1].isalpha():  # the mark is a piece of its own
                (ids, strings), (mark, shown) = self._word(word[:-1]), self._word(word[-1])
                found = ids + mark, f"{strings} {shown}"
            else:
                merged = [s for piece in self._piece.findall(word) for s in self.merge(piece)]
                found = np.array([self.ids[s] for s in merged], "<u4").tobytes(), " ".join(merged)
            if len(word) <= CACHED_CHARS:
                if len(self._known) >= CACHED_WORDS:
                    self._known.clear()
                self._known[word] = found
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids as little-endian unsigned 32-bit integers, and their decoded text."""
        cut = self._cut and any(s in text for s in self.special)
        parts = []
        for part in self._cut.split(text) if cut else [text]:
            if part in self.special:
                parts.append((self.special[part].to_bytes(4, "little"), part))
                continue
            # Letters are lowered one by one, so a capital sigma never takes its final form.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            whole = _WHITE_SPACE.split(part) if _SEPARATORS.search(part) else part.split()
            known = self._known
            parts += [known.get(w) or self._word(w) for w in whole]
        return b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts if p[1]])


_loaded: dict[int, WordVocabulary] = {}


def _vocabulary(definition: str) -> WordVocabulary:
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordVocabulary(definition)
    return _loaded[key]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit) and ``decoded`` in place of its text.

    ``vocabulary`` is the path of the tokenizer file on Spark's driver, which sends
    it to the executors.  A null text counts as empty and has no ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))
    new = ["token_ids", "decoded"]
    rest = [c for c in docs.columns if c not in (text, *new)]
    schema = docs.select(*rest, F.lit(b"").alias(new[0]), F.lit("").alias(new[1])).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids, decoded = zip(*[words.encode(t or "") for t in some.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(c) for c in rest), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    [*rest, *new])

    return docs.select(*rest, text).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = encode_texts(read_documents(spark, data_dir).select("doc_id", "text"), f"{folder}/word_bpe_49k.json")
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
