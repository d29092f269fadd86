"""Compares the word use of a corpus's sources, language by language.

The texts are read twice.  The first pass counts in how many documents of its language
each term occurs and keeps the terms with enough of them.  These are dealt into shards;
in each, a minimal perfect hash gives every term a slot and the terms themselves are
stored by slot.  The second pass has the shards at hand and counts the kept terms of
every source in plain arrays, one number per slot.  A term counts only if the one
stored in its slot is the same.

Shards are broadcast in portions of a fixed size.  A vocabulary larger than a portion
takes a further reading of the texts for each portion more.

Null texts, languages and sources count as empty strings.  All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text import read_documents, stored
from cabflow.llm.token_store import PerfectHash
from cabflow.session import new_run_dir

#: Documents of its language that a kept term occurs in, at least.
MIN_DOCUMENTS = 3
#: Terms of a shard and bytes of terms in a portion, about; each term takes some 60 bytes more while it is looked up.
SHARD_TERMS, PORTION_BYTES = 8192, 24 << 20
#: Terms that a task holds before it counts or passes them on, about.
HELD_TERMS = 250_000
#: Shares are in billionths.
SCALE = 1_000_000_000
#: Terms reported for each source, at most.
TOP_TERMS = 200

#: A term is a run of ASCII letters and characters beyond ASCII.  A-Z are lowered, other ASCII characters are blanks.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256))
KEYS = ["lang", "source"]


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _rows(**columns: tuple[pa.DataType, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for t, v in columns.values()], [*columns])


def _known(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*KEYS, "text")])


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang, term`` for the terms that enough documents of the language hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held() -> Iterator[pa.RecordBatch]:
            for lang, found in by_lang.items():
                yield _rows(lang=(pa.string(), [lang] * len(found)), term=(pa.string(), [t.decode() for t in found]),
                            n=(pa.int64(), found.values()))
            by_lang.clear()

        by_lang: defaultdict[str, Counter[bytes]] = defaultdict(Counter)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for lang, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    by_lang[lang].update({*terms_of(text)})
                if sum(map(len, by_lang.values())) >= HELD_TERMS:
                    yield from held()
        yield from held()

    return docs.select("lang", "text").mapInArrow(count, "lang string, term string, n bigint").groupBy("lang", "term").agg(
        F.sum("n").alias("n")).where(F.col("n") >= MIN_DOCUMENTS).select("lang", "term")


def _hashes(terms: list[bytes]) -> np.ndarray:
    """The 64-bit hashes that Spark's ``xxhash64`` gives the same terms."""
    return np.array([xxhash.xxh64_intdigest(t, 42) for t in terms], np.uint64).view(np.int64)


def build_shards(terms: DataFrame) -> DataFrame:
    """``lang, shards, shard, levels, terms``: a perfect hash per shard and its terms by slot."""
    def build(frame: pd.DataFrame) -> pd.DataFrame:
        own = [t.encode() for t in frame["term"]]
        hashes = _hashes(own)
        table = PerfectHash.build(hashes)
        by_slot = np.array(own, object)[np.argsort(table.slots(hashes))]
        return frame[["lang", "shards", "shard"]].iloc[:1].assign(levels=[table.to_bytes()], terms=[[t.decode() for t in by_slot]])

    shards = stored(terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards")), "languages")
    dealt = terms.join(shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int"))
    return dealt.groupBy("lang", "shard").applyInPandas(
        build, "lang string, shards int, shard int, levels array<binary>, terms array<string>")


class _Lookup:
    """Places of terms in the shards at hand.  Those of one language lie one after the other."""

    def __init__(self, shards: list[tuple]):
        self.shards, self.sizes, self.tables = {}, defaultdict(int), {}
        for lang, count, shard, levels, terms in shards:
            self.shards[lang] = count
            self.tables[lang, shard] = (self.sizes[lang], PerfectHash.from_bytes([bytes(b) for b in levels]),
                                        np.array([t.encode() for t in terms], object))
            self.sizes[lang] += len(terms)

    def places(self, lang: str, terms: list[bytes]) -> np.ndarray:
        """The place of each term; one past the last for those that are in no shard at hand."""
        out, own = np.full(len(terms), self.sizes[lang]), np.array(terms, object)
        hashes = _hashes(terms)
        dealt = np.mod(hashes, self.shards[lang])
        order = np.argsort(dealt, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(dealt[order])) + 1):
            if table := self.tables.get((lang, int(dealt[some[0]]))):
                start, slots_of, kept = table
                slots = slots_of.slots(hashes[some])
                known = (slots >= 0) & (kept[slots] == own[some])
                out[some[known]] = start + slots[known]
        return out


def _packed(counts: np.ndarray) -> bytes:
    """The slots that are not empty and their counts, after the numbers of slots and of full ones."""
    full = np.flatnonzero(counts)
    return np.array([len(counts), len(full)], "<u4").tobytes() + full.astype("<u4").tobytes() + counts[full].astype("<u8").tobytes()


def _unpacked(data: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of slots, the full ones and their counts."""
    size, full = np.frombuffer(data, "<u4", 2).tolist()
    return size, np.frombuffer(data, "<u4", full, 8), np.frombuffer(data, "<u8", full, 8 + 4 * full).astype(np.int64)


def count_slots(docs: DataFrame, shards: list[tuple]) -> DataFrame:
    """``lang, shard, source, counts``: partial counts of the terms in ``shards``, by slot.

    A task reads its texts source by source, so it holds the slots of one source at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_Lookup(shards))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, places = shared.value, {}
        lang = source = slots = None
        terms: list[bytes] = []

        def add() -> None:
            if lang in lookup.shards:
                if len(places) >= HELD_TERMS:
                    places.clear()
                if new := [*{*terms}.difference(places)]:
                    places.update(zip(new, lookup.places(lang, new).tolist()))
                np.add.at(slots, np.fromiter(map(places.__getitem__, terms), np.int64, len(terms)), 1)
            terms.clear()

        def held() -> pa.RecordBatch:
            parts = [(shard, slots[start:start + len(kept)]) for (own, shard), (start, _, kept) in lookup.tables.items() if own == lang]
            parts = [(shard, _packed(part)) for shard, part in parts if part.any()]
            return _rows(lang=(pa.string(), [lang] * len(parts)), shard=(pa.int32(), [p[0] for p in parts]),
                         source=(pa.string(), [source] * len(parts)), counts=(pa.binary(), [p[1] for p in parts]))

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for new_lang, new_source, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    if (new_lang, new_source) != (lang, source):
                        if slots is not None:
                            add()
                            yield held()
                        if new_lang != lang:
                            places.clear()
                        lang, source, slots = new_lang, new_source, np.zeros(lookup.sizes.get(new_lang, 0) + 1, np.int64)
                    terms += terms_of(text)
                    if len(terms) >= HELD_TERMS:
                        add()
        if slots is not None:
            add()
            yield held()

    return docs.select(*KEYS, "text").sortWithinPartitions(*KEYS).mapInArrow(
        count, "lang string, shard int, source string, counts binary")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of one shard's counts by source, as they arrive."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        lang, shard = batch.column("lang")[0], batch.column("shard")[0]
        for source, packed in zip(batch.column("source").to_pylist(), batch.column("counts")):
            size, full, counts = _unpacked(packed.as_py())
            if source not in sums:
                sums[source] = np.zeros(size, np.int64)
            sums[source][full] += counts
    sources = sorted(sums)
    yield _rows(lang=(pa.string(), [lang.as_py()]), shard=(pa.int32(), [shard.as_py()]), sources=(pa.list_(pa.string()), [sources]),
                counts=(pa.list_(pa.binary()), [[_packed(sums[s]) for s in sources]]),
                totals=(pa.list_(pa.int64()), [[int(sums[s].sum()) for s in sources]]))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(SCALE * counts / total)`` for counts up to ``total``, which may exceed what the product leaves room for."""
    whole, rest = np.divmod(counts, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def divergences(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // other


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial results of one shard: sums for each pair of sources, and each source's leading terms."""
    for row in chain.from_iterable(batch.itertuples() for batch in batches):
        names, size = list(row.names), int(row.n_terms)
        terms = np.array([] if row.terms is None else [t.encode() for t in row.terms], object)
        counts = np.zeros((len(names), len(terms)), np.int64)
        at = {name: i for i, name in enumerate(names)}
        for source, packed in zip(row.sources, row.counts) if row.sources is not None else ():
            _, full, found = _unpacked(packed)
            counts[at[source], full] = found
        own = np.stack([shares(c + 1, int(n) + size) if size else c for c, n in zip(counts, row.totals)])
        for i, name in enumerate(names):
            values = [int(divergences(own[i], other).sum()) for other in own]
            yield _result(row.lang, name, "pair", names[:i] + names[i + 1:], values[:i] + values[i + 1:])
        if not len(terms):
            continue
        whole = shares(counts.sum(0) + 1, int(sum(row.totals)) + size)
        for name, count, share in zip(names, counts, own):
            found = np.flatnonzero((count > 0) & (share > whole))
            value = divergences(share[found], whole[found])
            best = np.lexsort((terms[found], -value))[:TOP_TERMS]
            yield _result(row.lang, name, "term", [t.decode() for t in terms[found[best]]], value[best])


def _result(lang: str, source: str, part: str, items: list, values) -> pd.DataFrame:
    return pd.DataFrame({"lang": lang, "source": source, "part": part, "item": pd.Series(items, dtype=object),
                         "value": np.asarray(values, np.int64)})


def audit_sources(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source's word use is from the others'.

    In part ``pair`` the items are the other sources of the language.  In part ``term``
    they are the terms that a source uses more than its language does, the strongest first.
    """
    spark, docs = docs.sparkSession, _known(docs)
    index = stored(build_shards(stored(kept_terms(docs), "terms")), "shards")
    sizes = index.select("lang", "shard", F.size("terms").alias("n"), F.aggregate(
        "terms", F.lit(0).cast("bigint"), lambda a, t: a + F.octet_length(t)).alias("bytes"))
    folder = new_run_dir(spark, "slots")
    for portion in _portions(sizes.orderBy("lang", "shard").collect()):
        wanted = spark.createDataFrame(portion, "lang string, shard int")
        shards = index.join(wanted, ["lang", "shard"], "left_semi").select("lang", "shards", "shard", "levels", "terms").collect()
        count_slots(docs, [tuple(r) for r in shards]).write.mode("append").parquet(folder)
    counts = spark.read.schema("lang string, shard int, source string, counts binary").parquet(folder)
    sums = stored(counts.groupBy("lang", "shard").applyInArrow(
        _add_up, "lang string, shard int, sources array<string>, counts array<binary>, totals array<bigint>"), "sums")
    languages = stored(_by_language(docs, sizes, sums), "languages")
    shards = sums.select("lang", "shard", "sources", "counts").join(index.select("lang", "shard", "terms"), ["lang", "shard"])
    empty = languages.where("n_terms = 0")  # without any kept term, all sources are alike
    return _ranked(shards.join(languages, "lang").unionByName(empty, allowMissingColumns=True))


def _portions(shards: list) -> Iterator[list[tuple[str, int]]]:
    """Shards in portions of ``PORTION_BYTES``; at least one portion, which may be empty."""
    held, size = [], 0
    for lang, shard, _, own in shards:
        if held and size + own > PORTION_BYTES:
            yield held
            held, size = [], 0
        held.append((lang, shard))
        size += own
    yield held


def _by_language(docs: DataFrame, sizes: DataFrame, sums: DataFrame) -> DataFrame:
    """``lang, names, totals, n_terms``: each language's sources, their counts of kept terms, and how many terms are kept."""
    totals = sums.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("t")).groupBy(
        "lang", F.col("t.sources").alias("source")).agg(F.sum("t.totals").alias("total"))
    groups = docs.select(*KEYS).distinct().join(totals, KEYS, "left").select(*KEYS, F.coalesce("total", F.lit(0)).alias("total"))
    own = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("own"))
    terms = sizes.groupBy("lang").agg(F.sum("n").alias("n_terms"))
    return own.join(terms, "lang", "left").select(
        "lang", F.col("own.source").alias("names"), F.col("own.total").alias("totals"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"))


def _ranked(shards: DataFrame) -> DataFrame:
    found = shards.mapInPandas(_compare, "lang string, source string, part string, item string, value bigint").groupBy(
        *KEYS, "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy(*KEYS, "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_documents(spark, data_dir))
