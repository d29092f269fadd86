"""Source mixing, sharding and chat turns."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from cabflow.llm.chat_turns import ROLES, SIGNS, STATES, SpeakerModel, parse_transcripts, train
from cabflow.llm.sharding import assign_shards, cut_points, even_cuts, smallest_capacity
from cabflow.llm.source_mix import apply_mix, mix_documents, route, share_out, take_to_quotas


def test_excess_over_twice_a_source_is_shared_again():
    targets = share_out({"a": 10, "b": 100, "c": 100}, 315, {"a": 5, "b": 2, "c": 1}, 2)
    assert targets["a"] == 20 and abs(targets["b"] - 590 / 3) < 1e-9 and abs(sum(targets.values()) - 315) < 1e-9


def test_flow_repeats_only_what_quotas_need():
    given = route({("a",): 100, ("a", "b"): 50, (): 30}, {"a": 120, "b": 40})
    assert given[()] == 0 and given[("a",)] + given[("a", "b")] == 160
    assert given[("a",)] <= 120 and given[("a", "b")] >= 40 and given[("a",)] >= 100


def test_flow_is_the_cheapest_of_all_routings():
    patterns = {("a",): 2, ("a", "b"): 1, ("b",): 1}
    arcs = [(p, s) for p in patterns for s in p]
    cost = lambda given: sum(n + max(0, n - patterns[p]) for p, n in given.items())
    for quotas in ({"a": a, "b": b} for a, b in product(range(6), repeat=2)):
        best = (0, 0)
        for words in product(*[range(2 * patterns[p] + 1) for p, _ in arcs]):
            given, got = dict.fromkeys(patterns, 0), dict.fromkeys(quotas, 0)
            for (p, s), n in zip(arcs, words):
                given[p] += n
                got[s] += n
            if all(n <= 2 * patterns[p] for p, n in given.items()) and all(got[s] <= q for s, q in quotas.items()):
                best = max(best, (sum(words), -cost(given)))
        given = route(patterns, quotas, uses=2)
        assert (sum(given.values()), -cost(given)) == best


def test_mix_meets_every_target(docs, texts, no_docs):
    rows = mix_documents(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source, target in {(r.source, r.target) for r in rows}:
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mix_documents(docs.repartition(3)).collect()))
    mixed = apply_mix(docs)
    assert mixed.columns == docs.columns
    assert apply_mix(no_docs).count() == mix_documents(no_docs).count() == 0


def test_mixed_documents_are_whole(docs, texts):
    targets = {r.source: r.target for r in mix_documents(docs).select("source", "target").distinct().collect()}
    mixed, longest = apply_mix(docs).collect(), max(len((t or "").split()) for _, t in texts)
    assert {(r.doc_id, r.text) for r in mixed} <= {*texts}
    for source, target in targets.items():
        assert -1 <= sum(len(r.text.split()) for r in mixed if r.source == source) - target < longest


def test_overlapping_sources(spark):
    sized = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(10).alias("size"), F.when(
        F.col("id") < 50, F.array(F.lit("a"), F.lit("b"))).when(F.col("id") < 190, F.array(F.lit("b"))).alias("sources"))
    taken = take_to_quotas(sized, {"a": 700, "b": 900})
    assert taken.agg(F.sum("taken")).first()[0] == 1600
    assert taken.where("sources IS NULL").agg(F.sum("taken")).first()[0] == 0


def test_capacity_is_the_least_possible():
    for sizes in product([1, 4, 9], repeat=5):
        capacity = smallest_capacity(sizes, 3)
        assert cut_points(sizes, capacity)[-1] < 3
        assert capacity == max(sizes) or cut_points(sizes, capacity - 1)[-1] >= 3


def test_even_cuts_fill_every_shard_within_the_capacity():
    for sizes in product([1, 4, 9, 30], repeat=5):
        sizes = sorted(sizes, reverse=True)
        shard = even_cuts(sizes, 3)
        assert shard == sorted(shard) and {*shard} == {0, 1, 2}
        assert max(sum(s for s, n in zip(sizes, shard) if n == i) for i in range(3)) <= smallest_capacity(sizes, 3)


def test_one_large_group_leaves_the_other_shards_equal(spark):
    text = F.when(F.col("id") % 3 == 0, F.lit("the same text")).otherwise(F.format_string("text %08d", "id"))
    rows = assign_shards(spark.range(12_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    *others, large = sorted(r.bytes for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect())
    assert len(others) == 39 and large == 4000 * 29 and others[-1] < 1.05 * others[0]


def test_shards_hold_equal_texts_together(docs, texts, no_docs):
    rows = assign_shards(docs, 4).collect()
    assert len(rows) == len(texts)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    homes = {}
    for r in rows:
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert assign_shards(no_docs).count() == 0


def test_speakers_are_the_likeliest_of_all_paths():
    rng = np.random.default_rng(2)
    model = SpeakerModel(rng.integers(0, 9, STATES * (1 + STATES + SIGNS)))
    for _ in range(10):
        signs = rng.integers(0, SIGNS, 4).tolist()
        likely = lambda path: (model.first[path[0]] + sum(model.signs[s, x] for s, x in zip(path, signs))
                               + sum(model.moves[a, b] for a, b in zip(path, path[1:])))
        assert abs(likely(model.states(signs)) - max(map(likely, product(range(STATES), repeat=4)))) < 1e-9
    assert model.states([]) == []


def test_turns_are_recovered(spark):
    # Invented chat turns; every fifth marker is missing.
    def chat(n):
        text, lines = [], []
        for turn in range(n % 4 + 2):
            role = ROLES[1 + turn % 2]
            said = ["What about this one?"] if turn % 2 == 0 else ["It is fine.", "Nothing else is known about it."]
            mark = "" if (n + turn) % 5 == 0 else ("Human: ", "Bot: ")[turn % 2]
            text += [mark + said[0], *said[1:], ""]
            lines += [(role, turn)] * (len(said) + 1)
        return n, "\n".join(text), lines

    schema = "id int, text string, line_turns array<struct<role: string, turn: int>>"
    known = spark.createDataFrame([chat(n) for n in range(200)], schema)
    model = train(known.where("id < 100"))
    found = parse_transcripts(known.where("id >= 100"), model).collect()
    right = [a == b.role for r in found for a, b in zip(r.line_roles, r.line_turns) if a]
    assert sum(right) > 0.95 * len(right)
    odd = parse_transcripts(spark.createDataFrame([(1, None), (2, " \n"), (3, "Note: plain")], "id int, text string"), model)
    assert {r.id: r.rendered.count("<|end|>") for r in odd.collect()} == {1: 0, 2: 0, 3: 1}
