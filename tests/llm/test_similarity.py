"""Fingerprints and their searches against comparing every pair."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import dedupe_documents
from cabflow.llm.components import connected_components
from cabflow.llm.fingerprints import fingerprint_texts, near_fingerprints
from cabflow.llm.simhash_neighbours import near_duplicate_groups, near_links, simhash


def near_copies(seed: int) -> list[int]:
    """Made-up fingerprints: some at random, some a few bits apart in chains."""
    rng = np.random.default_rng(seed)
    found = [int(x) for x in rng.integers(-(1 << 63), 1 << 63, 150)]
    for start in found[:20]:
        for _ in range(6):
            start ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False))
            found.append(start)
    return sorted({*found, 0, -1})


def groups(prints: list[int], bits: int) -> set[frozenset]:
    left, out = set(prints), set()
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            x = todo.pop()
            group.add(x)
            near = {y for y in left if ((x ^ y) & (1 << 64) - 1).bit_count() <= bits}
            left -= near
            todo += near
        out.add(frozenset(group))
    return out


@pytest.mark.parametrize("pieces,task_rows", [(5, 60_000), (2, 60_000), (1, 40)])
def test_trees_find_every_group(spark, pieces, task_rows):
    prints = near_copies(pieces)
    links = near_links(spark.createDataFrame([(p,) for p in prints], "p bigint"), 4, pieces, 20, task_rows)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    found = {}
    for p in prints:
        found.setdefault(roots.get(p, p), set()).add(p)
    assert {frozenset(g) for g in found.values()} == groups(prints, 4)


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {r.root for r in connected_components(chain).collect()} == {0}


def test_documents_join_the_smallest_id(docs, texts):
    found = near_duplicate_groups(docs, 4, 4).collect()
    prints = {t: simhash(t, 4) for _, t in texts}
    group = {p: g for g in groups(list({*prints.values()}), 4) for p in g}
    least = {g: min((i for i, t in texts if i is not None and group[prints[t]] == g), default=None) for g in {*group.values()}}
    assert Counter(map(tuple, found)) == Counter((i, prints[t], least[group[prints[t]]]) for i, t in texts)


def test_one_row_stays_of_each_group(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, c), (2, d), (3, d), (3, b)]
    left = dedupe_documents(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (1, b), (None, c), (2, d)])


def test_block_tables_find_every_near_fingerprint(spark):
    prints = near_copies(9)
    df = spark.createDataFrame([(p,) for p in prints], "p bigint")
    expected = {(a, b) for a in prints for b in prints if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {tuple(r) for r in near_fingerprints(df, df).collect()} == expected


def test_fingerprints_follow_the_text(docs, texts, no_docs):
    found = fingerprint_texts(docs.withColumn("copy", F.col("text")).withColumn("same", F.col("text")),
                              {"copy": "a", "same": "b"}).select("text", "a", "b").collect()
    assert len(found) == len(texts) and all(r.a == r.b for r in found)
    assert len({(r.text, r.a) for r in found}) == len({t for _, t in texts})
    assert all(r.a == 0 for r in found if not (r.text or "").strip())
    assert fingerprint_texts(no_docs, {"text": "a"}).count() == 0
    assert near_duplicate_groups(no_docs, 4, 4).count() == 0


def test_fingerprints_equal_a_plain_vote(docs, texts):
    def voted(text):
        words = {w: max(1, len(w) - 3) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")}
        hashes = {w: xxhash.xxh64_intdigest(w.encode(), 42) for w in words}
        value = sum(1 << i for i in range(64) if 2 * sum(n for w, n in words.items() if hashes[w] >> i & 1) > sum(words.values()))
        return value - (value >> 63 << 64)

    found = fingerprint_texts(docs.select("doc_id", "text"), {"text": "print"}).collect()
    assert Counter((r.doc_id, r.print) for r in found) == Counter((i, voted(t)) for i, t in texts)
