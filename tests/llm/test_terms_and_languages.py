"""Source audit and spelling variants against plain Python; language labels on held-out texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cabflow.llm import source_divergence, spelling_variants
from cabflow.llm.language_id import UNKNOWN, ByteNetwork, identify_languages, train_network
from cabflow.llm.source_divergence import audit_sources, shares
from cabflow.llm.spelling_variants import count_words, group_variants

LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(word: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in word)


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts) -> dict[str, tuple]:
    counts = Counter(lowered(w) for t in texts for w in LETTER_RUN.findall(t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_error_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def misspelled_texts() -> list[str | None]:
    """Made-up words in frequent and rare spellings, with chains of forms and equal counts."""
    rng = random.Random(8)
    stems = ["".join(rng.choices("abÀé÷", k=rng.randint(5, 9))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "abababab" * 40]
    words = []
    for stem in stems:
        for times in (200, 30, 5, 5):
            words += [stem] * times
            at = rng.randrange(len(stem))
            stem = rng.choice([stem[:at] + stem[at + 1:], stem[:at] + "b" + stem[at:], stem[:at] + "A" + stem[at + 1:]])
    rng.shuffle(words)
    return [" ".join(words[i::50]) for i in range(50)] + ["中文 xĀyzzzzz, ok", "", None]


def test_variants_equal_comparing_every_pair(spark, monkeypatch):
    texts = misspelled_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    expected = variants(texts)
    assert sum(v[0] != v[1] and v[0] is not None for v in expected.values()) > 5  # chains of forms
    for block in (4096, 7):
        monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
        found = group_variants(count_words(docs)).collect()
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected and len(found) == len(expected)
    assert group_variants(count_words(docs.limit(0))).count() == 0


def audit(rows) -> dict[tuple, tuple]:
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([x or "" for x in row] for row in rows):
        terms = [lowered(w) for w in TERM.findall(text)]
        held[lang].update({*terms})
        counts[lang, source].update(terms)
    out = {}
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]
        own = {s: Counter({t: c[t] for t in kept}) for (l, s), c in counts.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        whole, by = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        far = lambda p, q: (p - q) ** 2 // q
        for s in own:
            pairs = [(-sum(far(by[s][t], by[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(-far(by[s][t], whole[t]), t) for t in kept if own[s][t] and by[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:200])):
                out |= {(lang, s, part, item): (-value, rank) for rank, (value, item) in enumerate(sorted(items), 1)}
    return out


def test_audit_equals_plain_python(spark, monkeypatch):
    rng = random.Random(2)
    words = [a + b for a in ("Lor", "tem", "né", "中", "zum", "x") for b in ("", "a", "É", "ti", "s", "1o")]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]),
             rng.choice([None, "", *[" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(9)]])) for _ in range(150)]
    rows += [("fr", "a", "few words"), ("fr", "b", None), ("it", "only", "?"), *rows[:5]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, source string, text string, rank string").repartition(4)
    expected = audit(rows)
    for terms, portion, held in ((8192, 1 << 20, 1 << 20), (5, 40, 10)):
        monkeypatch.setattr(source_divergence, "SHARD_TERMS", terms)
        monkeypatch.setattr(source_divergence, "PORTION_BYTES", portion)
        monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
        found = audit_sources(docs).collect()
        assert {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in found} == expected and len(found) == len(expected)
    assert audit_sources(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_very_large_counts():
    total = 3_000_000_000_000_017
    counts = [1, 12_345_678_901, total // 3, total - 1, total]
    assert shares(np.array(counts), total).tolist() == [1 + 10**9 * c // total for c in counts]


def test_gradients_equal_small_changes_of_the_loss():
    network, rng = ByteNetwork("abc"), np.random.default_rng(0)
    windows, truth = rng.integers(97, 122, (6, 3)).astype(np.uint8), np.array([0, 1, 2])
    _, slopes = network.gradients(windows, truth)
    for weight, slope in zip(network.weights, slopes):
        at, own = np.unravel_index(np.abs(slope).argmax(), slope.shape), []
        for change in (0.01, -0.02):
            weight[at] += change
            own.append(network.gradients(windows, truth)[0])
        weight[at] += 0.01
        assert abs((own[0] - own[1]) / 0.02 - slope[at]) < 0.002


def labelled(seed: int, n: int) -> list[tuple]:
    """Made-up languages that differ in which syllables follow each other."""
    rng, out = random.Random(seed), []
    for i in range(n):
        lang = rng.choice(["aa", "bb", "cc"])
        parts = {"aa": ("ta", "ke", "mor"), "bb": ("at", "ek", "rom"), "cc": ("tä", "ke", "rom")}[lang]
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.choice([8, 40, 900]))]
        out.append((i, lang, " ".join(words)))
    return out


def test_languages_of_texts_that_were_held_out(spark):
    schema = "doc_id bigint, lang string, text string"
    known = [*labelled(1, 400), (None, None, "unlabelled"), (1, "dd", None), (2, "dd", "42")]
    network = train_network(spark.createDataFrame(known, schema))
    assert network.languages == ["aa", "bb", "cc"]
    new = labelled(2, 200)
    odd = [(-1, "x", None), (-2, "x", ""), (-3, "x", "12 %"), (None, "x", "t"), (-4, "x", "t")]
    docs = spark.createDataFrame([(*r, "clash") for r in new + odd], f"{schema}, score string").repartition(3)
    found = identify_languages(docs, network).collect()
    assert len(found) == len(new) + len(odd) and all(0 <= r.score <= 1 for r in found)
    right = [r.lang_pred == r.lang for r in found if r.lang != "x"]
    assert sum(right) >= 0.97 * len(right)
    assert {r.doc_id for r in found if r.lang_pred == UNKNOWN} == {-1, -2, -3}
    assert identify_languages(docs.limit(0), network).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, train_network(docs.limit(0))).collect()} == {UNKNOWN}


def test_every_byte_of_a_long_text_counts_alike():
    network = ByteNetwork("ab")
    text = bytes(np.random.default_rng(4).integers(97, 122, 64 * 9 + 5).astype(np.uint8))
    found = network.pool([b"", text, b"short"])
    starts = [*range(0, 64 * 9, 64), len(text) - 64]
    labels = [network.label(np.frombuffer(text[s:s + 64], np.uint8)[:, None])[:, :, 0] for s in starts]
    whole = np.concatenate([*labels[:-1], labels[-1][-5:]])
    assert len(whole) == len(text) and np.allclose(found[1], whole.mean(0), atol=1e-5)
