"""Quality rules, line deduplication and passage removal against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest

from cabflow.llm.line_runs import LineRuns, drop_common_lines
from cabflow.llm.quality_rules import keep_good_documents, quality_verdicts
from cabflow.llm.repeated_passages import CROWDED, Buckets, Ranges, drop_repeated_passages, pack, unpack_repeats, weigh
from cabflow.session import new_run_dir

BLANKS = " \t\n\x0b\f\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures_equal_a_plain_count(docs, texts):
    def measures(text):
        w = words(text)
        windows = list(zip(w, w[1:], w[2:]))
        seen = Counter(windows)
        covered = {i + j for i, x in enumerate(windows) if seen[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    rows = quality_verdicts(docs).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, rows)) == Counter(measures(t) for _, t in texts)


def test_junk_goes_and_clean_text_stays(spark):
    clean = " ".join(f"Item{i} has part{i * 7}." for i in range(30))
    table = "\n".join(f"cell{i} | value{i} | note{i} | x{i} |" for i in range(30))
    rows = [(1, clean, 0), (2, clean + "\nAll rights reserved.", 0), (3, table, 0), (4, "Buy now!! " * 60, 0), (5, None, 0)]
    kept = {r.doc_id: r for r in keep_good_documents(spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")).collect()}
    assert kept.keys() == {1, 2} and kept[1].text == kept[2].text == clean and kept[2].n_chars == len(clean)


def test_menus_go_and_prose_stays(spark):
    clean = " ".join(f"Item{i} has part{i * 7}." for i in range(30))
    menu = ["Products", "Careers", "About us", "Our team", "Press", "", "Contact", "Help and support", "Shop", "Blog"]
    prose = "Home is where most of the people in this small survey said that they read."
    steps = "\n".join(["Flour", "Milk", "Two eggs"])
    texts = ["\n".join(menu * 6), "\n".join([clean, *menu]), f"{clean}\n{prose}\n{steps}", f"{clean}\nHome"]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    kept = {r.doc_id: r.text.rstrip() for r in keep_good_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")).collect()}
    assert kept == {1: clean, 2: texts[2], 3: clean}


def test_verse_and_scripts_without_marks_stay(spark):
    nouns, verbs = "river lantern winter garden silence morning harbour".split(), "sleeps wakes drifts burns falls sings".split()
    verse = "\n".join(f"{'The' if i % 3 else 'Soft'} {nouns[i % 7]} {verbs[i % 6]}" for i in range(40))
    # Made-up syllables in one long line of Thai letters.
    thai = " ".join(chr(0x0E01 + i % 40) * 2 + chr(0x0E01 + i // 40) for i in range(120))
    kept = keep_good_documents(spark.createDataFrame([(1, verse), (2, thai)], "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: verse, 2: thai}


def test_common_lines_stay_in_the_newest_document(docs, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(BLANKS).translate(lower)
    holders = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if i is None else i)

    def expected(i, text):
        lines = (text or "").split("\n")
        own = -1 if i is None else i
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        return i, None if text is None else "\n".join(left), len(lines), len(lines) - len(left)

    found = drop_common_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect())) == Counter(
        expected(*t) for t in texts)


def test_runs_are_compacted(spark):
    runs = LineRuns(spark, new_run_dir(spark, "runs"), fan_in=2)
    for doc in (9, 8, 7, 6, 5):
        runs.add(spark.createDataFrame([(1, 1, doc), (2, doc, doc)], "hash_a bigint, hash_b bigint, doc bigint"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    common = {(r.hash_a, r.hash_b): (r.docs, r.newest) for r in runs.merged().collect()}
    assert common[1, 1][0] >= 3 and common[1, 1][1] == 9 and common[2, 6] == (1, 6)


@pytest.mark.parametrize("bucket_bytes", [4 << 20, 300])
def test_passages_of_earlier_documents_are_removed(docs, texts, bucket_bytes):
    first = {}
    for i, text in texts:
        w = words(text)
        for k in range(len(w) - 12):
            window = tuple(w[k:k + 13])
            first[window] = min(first.get(window, 1 << 60), -1 if i is None else i)

    def expected(i, text):
        w = words(text)
        keep = [True] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < (-1 if i is None else i):
                keep[k:k + 13] = [False] * 13
        return i, " ".join(x for x, k in zip(w, keep) if k), len(w), len(w) - sum(keep)

    found = drop_repeated_passages(docs, bucket_bytes=bucket_bytes)
    assert Counter(map(tuple, found.select("doc_id", "text", "n_words", "n_removed").collect())) == Counter(
        expected(*t) for t in texts)


def test_a_frequent_word_pair_is_dealt_over_buckets():
    # The pair with the smallest hash of many, so that it is the minimiser wherever it stands.
    names = [b"a%d" % i for i in range(5000)]
    hashes = [int(Ranges(n + b" " + n).hashes(np.array([0]), np.array([2 * len(n) + 1]))[0]) for n in names]
    pair = [names[hashes.index(min(hashes))]] * 2
    pieces = [(doc, 0, 0, [w for i in range(50) for w in (*pair, *(b"w%d-%d" % (doc % 90, 9 * i + j) for j in range(9)))])
              for doc in range(100)]
    size, most = sum(len(w) + 1 for p in pieces for w in p[3]), 20_000
    planned = Buckets.planned_for(size, most)
    before = dict(zip(*weigh([pieces[:50], pieces[50:]], planned, 13)))
    crowded = {int(i): int(n) for i, n in before.items() if n > CROWDED * most}
    buckets = planned.split(crowded, most, 13)
    assert max(before.values()) > size / 2 and weigh([pieces], buckets, 13)[1].max() <= CROWDED * most
    found = {}
    for parcel, packed in [x for half in (pieces[:50], pieces[50:]) for xs in pack([half], buckets, 13) for x in xs]:
        found.setdefault(parcel, []).append(packed)
    rows = np.concatenate([unpack_repeats(packed, 13) for packed in found.values()], axis=1)
    assert {*rows[0].tolist()} == {*range(90, 100)}


def test_packed_strings_stay_short_in_a_large_corpus():
    rng = np.random.default_rng(3)
    words = np.array([b"w%x" % i for i in range(20_000)])
    steps = [[(doc, 0, 0, words[(rng.pareto(1, 1000) * 40).astype(int) % len(words)].tolist()) for doc in range(at, at + 400)]
             for at in range(0, 4000, 400)]
    size = lambda corpus: sum(len(packed) for xs in pack(steps, Buckets.planned_for(corpus, 4 << 20), 13) for _, packed in xs)
    assert size(30 << 30) < 1.2 * size(1 << 29)


def test_empty_tables(no_docs):
    assert keep_good_documents(no_docs).count() == 0
    assert drop_common_lines(no_docs).count() == 0
    assert drop_repeated_passages(no_docs).count() == 0
