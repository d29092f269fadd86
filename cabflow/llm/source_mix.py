"""Mixing overlapping sources to target sizes.

Documents with the same set of sources form a pattern.  A minimum-cost flow
routes the words of each pattern to the quotas of its sources; a second use of the
same words costs more than the first, a third more than the second, so texts
repeat only where the quotas need it.  The flow runs over patterns, of which
there are few, never over documents.  Each pattern then takes whole passes
over its documents and the rest in a seeded order.  Of the last document only the
words still missing count as taken; the mixed corpus holds it whole.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text import WORD_PATTERN, read_documents
from cabflow.session import shared_dir

WEIGHTS = (5, 2, 1)
TOTAL_SHARE, MAX_USES = 1.5, 2
CELLS = 4096


def share_out(sizes: dict, total: float, weights: dict, cap: float) -> dict:
    """Targets that share ``total`` by weight; what exceeds ``cap`` times a size goes to the others."""
    targets, open_ = {}, set(sizes)
    while open_:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in open_)
        shares = {s: left * weights[s] / weight for s in open_}
        full = {s for s in open_ if shares[s] > cap * sizes[s]}
        targets |= {s: cap * sizes[s] for s in full} if full else shares
        open_ = open_ - full if full else set()
    return targets


def route(patterns: dict[tuple, int], quotas: dict, uses: int = MAX_USES) -> dict[tuple, int]:
    """Words that each pattern gives: as much of the quotas as possible, at the least cost.

    ``patterns`` maps tuples of sources to words.  Successive shortest paths; the
    n-th use of a pattern's words costs n.
    """
    arcs: list[list[int]] = []  # to, capacity, cost; the reverse arc follows
    nodes = {n: i for i, n in enumerate(["from", "to", *(("p", p) for p in patterns), *(("s", s) for s in quotas)])}
    out = defaultdict(list)

    def connect(a, b, capacity: int, cost: int) -> int:
        out[nodes[a]].append(len(arcs))
        out[nodes[b]].append(len(arcs) + 1)
        arcs.extend([[nodes[b], capacity, cost], [nodes[a], 0, -cost]])
        return len(arcs) - 1

    used = {p: [connect("from", ("p", p), words, n + 1) for n in range(uses)] for p, words in patterns.items()}
    for p, words in patterns.items():
        for s in p:
            connect(("p", p), ("s", s), uses * words, 0)
    for s, quota in quotas.items():
        connect(("s", s), "to", quota, 0)
    while True:
        cost, came, todo = {0: 0}, {}, [0]
        while todo:
            nearer = []
            for a in todo:
                for i in out[a]:
                    b, capacity, price = arcs[i]
                    if capacity and cost[a] + price < cost.get(b, float("inf")):
                        cost[b], came[b] = cost[a] + price, i
                        nearer.append(b)
            todo = nearer
        if 1 not in cost:
            return {p: sum(arcs[i][1] for i in own) for p, own in used.items()}
        path, at = [], 1
        while at:
            path.append(came[at])
            at = arcs[came[at] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount


def take_to_quotas(sized: DataFrame, quotas: dict, seed: int = 0, uses: int = MAX_USES, id_col: str = "doc_id") -> DataFrame:
    """``sized`` with ``taken``: the words that the mix takes of each document, repeats counted.

    ``sized`` has ``size`` (words) and ``sources``, an array without repeats whose
    elements may be null.  A null size counts as 0, and nothing is taken of
    documents without sources.  Rows that tie in the seeded order are equal in id and size.
    """
    names = [c for c in sized.columns if c != "taken"]
    size = F.coalesce(F.col("size"), F.lit(0))
    cell = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(CELLS)).cast("int")
    rows = sized.select(*names, F.coalesce(F.array_sort("sources"), F.array().cast("array<string>")).alias("_pattern"),
                        cell.alias("_cell"))
    cells = rows.groupBy("_pattern", "_cell").agg(F.sum(size).alias("words")).checkpoint()
    patterns = {tuple(r[0]): r[1] for r in cells.groupBy("_pattern").agg(F.sum("words")).collect()}
    given = route(patterns, quotas, uses)
    spark = sized.sparkSession
    plan = spark.createDataFrame(
        [(list(p), given[p] // max(1, n), given[p] % max(1, n)) for p, n in patterns.items()],
        "_pattern array<string>, _passes bigint, _rest bigint")
    upto = F.sum("words").over(Window.partitionBy("_pattern").orderBy("_cell"))
    cut = (
        cells.withColumn("_before", upto - F.col("words")).join(plan, "_pattern")
        .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("words")))
        .select("_pattern", F.col("_cell").alias("_cut"), (F.col("_rest") - F.col("_before")).alias("_left"))
    )
    # One row per pattern, as many as the driver has just held.
    plan = plan.join(cut, "_pattern", "left").select("_pattern", "_passes", "_cut", "_left")
    plan = F.broadcast(spark.createDataFrame(plan.collect(), plan.schema))
    placed = rows.join(plan, "_pattern")
    inside = F.col("_cell") == F.col("_cut")
    order = Window.partitionBy("_pattern").orderBy(F.xxhash64(F.lit(seed + 1), id_col), id_col, "size")
    before = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = placed.where(F.coalesce(~inside, F.lit(True))).withColumn(
        "_more", F.when(F.col("_cell") < F.col("_cut"), size).otherwise(F.lit(0)))
    partly = placed.where(inside).withColumn("_more", F.greatest(F.lit(0), F.least(size, F.col("_left") - before)))
    return whole.unionByName(partly).select(*names, (size * F.col("_passes") + F.col("_more")).cast("bigint").alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, size, source, source_size, target, taken`` for all documents.

    Sources in the order of their names, null last, weigh 5, 2 and 1 in turn and
    share one and a half times the words of the corpus, none more than twice its own.
    """
    shared_dir(docs.sparkSession)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("bigint")
    sized = docs.select("doc_id", size.alias("size"), "source", _row_key().alias("row_key")).checkpoint()
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(ordered)}
    targets = share_out(sizes, TOTAL_SHARE * sum(sizes.values()), weights, MAX_USES)
    taken = take_to_quotas(sized.withColumn("sources", F.array("source")), {s: round(t) for s, t in targets.items()})
    known = docs.sparkSession.createDataFrame([(s, sizes[s], float(targets[s])) for s in ordered],
                                              "name string, source_size bigint, target double")
    return taken.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "row_key", "size", "source", "source_size", "target", "taken")


def _row_key():
    """Tells apart rows that share an id but not their text or source."""
    return F.xxhash64("doc_id", "text", "source")


def mixture_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mix_documents(read_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def apply_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus in the columns of ``docs``: a row per use of a document.

    Texts are never cut: a partial use takes the whole document, so a source exceeds
    its target by less than one document.
    """
    taken = mix_documents(docs).groupBy(F.col("doc_id").alias("_id"), "row_key").agg(
        F.max("size").alias("_size"), F.max("taken").alias("_taken")).where("_taken > 0")
    uses = F.expr("sequence(0, int((_taken - 1) div _size))")
    return docs.withColumn("_key", _row_key()).join(
        taken.select("_id", F.col("row_key").alias("_same"), F.explode(uses).alias("_use")),
        (F.col("_key") == F.col("_same")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select(*[docs[c] for c in docs.columns])
