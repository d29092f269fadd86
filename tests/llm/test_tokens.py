"""Encoders against the tokenizers library, and the store's lookups."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from cabflow.llm import token_store
from cabflow.llm.byte_pair import WordVocabulary, encode_texts
from cabflow.llm.token_store import PerfectHash, TokenStore, WordEncoder
from cabflow.session import new_run_dir

WORDS = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["a", ".", ",", "é.", "中,", "'s", "  ", "\n", "\x1c", "\x85", "Σ", "İ", "²", "<|endoftext|>", "!?", "😀", "I'LL", " the", "\x00"]


def raw(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_merges_equal_the_library():
    own, library, rng = WordVocabulary(WORDS.read_text("utf-8")), Tokenizer.from_file(str(WORDS)), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(ODD, k=rng.randint(0, 9)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == (raw(ids), library.decode(ids, skip_special_tokens=False)), text


def test_joined_words_equal_whole_texts(monkeypatch):
    monkeypatch.setattr(token_store, "CACHED_WORDS", 50)  # the words are forgotten now and then
    own, library, rng = WordEncoder(BYTES.read_text("utf-8"), "<u4"), Tokenizer.from_file(str(BYTES)), random.Random(6)
    assert own.cuts
    odd = [*ODD, " ", " ", " ", "\n", "\t", "\r", "\xa0", "\u2028", "don't", "x.", "7,", "...", "a.b,", "<|end", "of", "\x1f", "e\u0301."]
    for _ in range(4000):
        text = "".join(rng.choices(odd, k=rng.randint(0, 12)))
        assert own.encode(text) == raw(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_documents_keep_their_ids(docs, texts, no_docs):
    library = Tokenizer.from_file(str(WORDS))
    found = encode_texts(docs, str(WORDS)).select("doc_id", "token_ids").collect()
    assert Counter((r.doc_id, bytes(r.token_ids)) for r in found) == Counter(
        (i, raw(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts)
    assert encode_texts(no_docs, str(WORDS)).count() == 0


def test_perfect_hash_uses_every_slot_once():
    keys = np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 5000)
    table = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(table.slots(keys)) == list(range(len(keys)))


def test_store_finds_each_document(spark, docs, texts, no_docs):
    store = TokenStore(spark, new_run_dir(spark, "store"))
    store.write(docs, str(BYTES), end_id=2)
    library = Tokenizer.from_file(str(BYTES))
    ids = {}
    for i, t in texts:
        ids.setdefault(i, []).append(raw([*library.encode(t or "", add_special_tokens=False).ids, 2]))
    stored = store.documents().orderBy("start").collect()
    assert Counter(bytes(r.token_ids) for r in stored) == Counter(x for own in ids.values() for x in own)
    assert [r.start for r in stored] == [sum(len(s.token_ids) // 4 for s in stored[:n]) for n in range(len(stored))]
    asked = spark.createDataFrame([(i,) for i in [*{i for i, _ in texts}, -5, 10**12]], "id bigint")
    found = store.locate(asked).join(store.documents(), ["block", "place"]).collect()
    assert {r.key for r in found} == {i for i in ids if i is not None}
    assert all(bytes(r.token_ids) in ids[r.key] for r in found)
    some = store.read([101, 105, -5]).collect()
    assert {r.key for r in some} == {101, 105} and all(bytes(r.token_ids) in ids[r.key] for r in some)
    empty = TokenStore(spark, new_run_dir(spark, "store"))
    empty.write(no_docs, str(BYTES), end_id=2)
    assert empty.documents().count() == empty.locate(asked).count() == empty.read([1]).count() == 0


def test_a_read_by_keys_opens_only_their_buckets_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_store, "BUCKET_KEYS", 20)
    monkeypatch.setattr(token_store, "TASK_BYTES", 500)
    store = TokenStore(spark, new_run_dir(spark, "store"))
    store.write(spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text"), str(BYTES), end_id=2)
    index, decoded, opened = Path(store.folder.removeprefix("file:"), "index"), store._decoded, []
    monkeypatch.setattr(store, "_decoded", lambda blocks: opened.append(blocks.count()) or decoded(blocks))
    assert len([*index.glob("bucket=*")]) > 5 and store._payload().count() > 2
    assert store.locate(spark.range(7, 8), few=True).count() == 1
    assert [r.key for r in store.read([7]).collect()] == [7] and opened == [1]
