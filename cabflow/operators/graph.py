"""Zone importance in the trip flow graph (PageRank over zone-to-zone trips).

The trips are reduced to weighted zone pairs by one aggregate; the graph is
then bounded by the zone lookup (at most zones squared edges), whatever
the trip volume.  Power iteration runs on Spark: the rank vector (one row
per zone, size-checked) is broadcast into a join with the edges, several
steps are chained per job and the result is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.sizing import broadcast_if_small

DAMPING = 0.85
STEPS_PER_JOB = 8  # planning time grows faster than linearly with chain depth
TOLERANCE = 1e-11


def flow_edges(kept: DataFrame, nodes: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w) between known zones, self-loops included."""
    pairs = (
        kept.groupBy(F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    ids = broadcast_if_small(nodes.select(F.col("location_id").alias("id")))
    return (
        pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )


SINK = -1


def zone_flow_rank(kept: DataFrame, zones: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of every zone; dangling zones spread their rank evenly.

    The dangling mass travels through a virtual sink node: dangling zones
    link to it with weight 1, and it links to every zone with weight 1/N.
    The sink's own value is the dangling mass of the previous step (no
    teleport, no damping), so the iteration has the same fixed point as
    spreading the mass directly.  A step is then one join of the rank
    vector with the static, broadcast edge list (reused by every step of a
    job) and one aggregate; every zone also has a zero-weight self edge so
    it always appears in the result.
    """
    nodes = zones.select(F.col("location_id").alias("id")).distinct().checkpoint()
    n = nodes.count()
    edges = flow_edges(kept, zones).checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight")).checkpoint()
    linked = edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_weight")).alias("p")
    )
    sink = F.lit(SINK).cast("bigint")
    dangling = nodes.join(out_w.select(F.col("src").alias("id")), "id", "left_anti").select(
        F.col("id").alias("src"), sink.alias("dst"), F.lit(1.0).alias("p")
    )
    spread = nodes.select(sink.alias("src"), F.col("id").alias("dst"), F.lit(1.0 / n).alias("p"))
    keep = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    keep_sink = kept.sparkSession.range(1).select(
        sink.alias("src"), sink.alias("dst"), F.lit(0.0).alias("p")
    )
    probs = broadcast_if_small(
        linked.unionByName(dangling).unionByName(spread).unionByName(keep).unionByName(keep_sink)
        .checkpoint(),
        max_rows=5_000_000,
    )
    initial_sink = nodes.join(out_w.select(F.col("src").alias("id")), "id", "left_anti").agg(
        (F.count(F.lit(1)) / F.lit(float(n))).alias("rank")
    ).select(sink.alias("id"), "rank")
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank")).unionByName(initial_sink).checkpoint()
    teleport = (1.0 - damping) / n
    def step(r: DataFrame) -> DataFrame:
        contrib = (
            r.withColumnRenamed("id", "src").join(probs, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        return contrib.select(
            "id",
            F.when(F.col("id") == SINK, F.col("c"))
            .otherwise(F.lit(teleport) + F.lit(damping) * F.col("c")).alias("rank"),
        )

    least, stalled = float("inf"), 0
    while True:
        nxt = ranks
        for _ in range(STEPS_PER_JOB):
            nxt = step(nxt)
        nxt = nxt.checkpoint()
        change = (
            nxt.alias("a").join(ranks.alias("b"), "id")
            .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))).alias("l1"))
            .first()["l1"]
        )
        ranks = nxt
        if change is None or change < tolerance:
            break
        least, stalled = min(least, change), 0 if change < least else stalled + 1
        if stalled == 3:
            raise ArithmeticError(f"the ranks still change by {change} and no longer settle")
    return ranks.where(F.col("id") != SINK).select(F.col("id").alias("location_id"), "rank")
