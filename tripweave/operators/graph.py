"""Weighted PageRank over the zone-to-zone route graph.

The graph has one node per zone id and one weighted edge per directed route,
so its size is bounded by the lookup (at most its square in edges) however
many trips there are; building it is one partially aggregated count.

Ranks are iterated as Spark aggregations.  Each node's out-edges are kept as
one adjacency array (its length bounded by the number of zones).  A step joins
the current ranks to the adjacency once (broadcasting the rank vector, one
row per node, when the node count is within the broadcast bound, so the
adjacency never moves), expands every node into its
contributions to its targets plus one record carrying its own previous rank,
and sums per node: the new rank and the previous one come out of the same
aggregation, so each step reads the previous ranks exactly once and the plan
grows by one step per step.  One small action per step reads the summed change
(for the stopping rule) and the rank held by nodes without out-edges (spread
evenly in the next step); it also materialises the persisted ranks.  Every few
steps the ranks are checkpointed to the session's checkpoint folder, which
cuts the lineage so a lost executor never replays more than a few steps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.operators.enrich import MAX_BROADCAST_ROWS
from tripweave.workspace import checkpoint_root

CHECKPOINT_EVERY = 5


def route_graph(prepared: DataFrame) -> DataFrame:
    """Edges ``src -> dst`` weighted by trips, self loops included."""
    return (prepared.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def _adjacency(edges: DataFrame) -> DataFrame:
    """Per node: its out-edges as ``(dst, p)`` with ``p`` the share of its out-weight; NULL if none."""
    out = (edges.groupBy("src")
           .agg(F.collect_list(F.struct("dst", "w")).alias("_edges"), F.sum("w").alias("_out")))
    targets = F.transform("_edges", lambda e: F.struct(e["dst"].alias("dst"),
                                                       (e["w"] / F.col("_out")).alias("p")))
    nodes = (edges.select(F.col("src").alias("id"))
             .union(edges.select(F.col("dst").alias("id"))).distinct())
    return (nodes.join(out.select(F.col("src").alias("id"), targets.alias("targets")), "id", "left"))


def _step(ranks: DataFrame, adjacency: DataFrame, n: int, damping: float, dangling_mass: float,
          broadcast_ranks: bool) -> DataFrame:
    joined = adjacency.join(F.broadcast(ranks) if broadcast_ranks else ranks, "id")
    own = F.array(F.struct(F.col("id").alias("target"), F.lit(0.0).alias("c"),
                           F.col("rank").alias("prev"), F.col("targets").isNull().alias("dangling")))
    sent = F.transform(F.coalesce(F.col("targets"), F.array().cast("array<struct<dst:bigint,p:double>>")),
                       lambda t: F.struct(t["dst"].alias("target"), (F.col("rank") * t["p"]).alias("c"),
                                          F.lit(None).cast("double").alias("prev"),
                                          F.lit(None).cast("boolean").alias("dangling")))
    records = joined.select(F.inline(F.concat(own, sent)))
    summed = (records.groupBy(F.col("target").alias("id"))
              .agg(F.sum("c").alias("c"), F.max("prev").alias("prev"), F.max("dangling").alias("dangling")))
    rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("c") + F.lit(dangling_mass / n))
    return summed.select("id", "dangling", "prev", rank.alias("rank"))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                      max_iterations: int = 1000, checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Fixed point of weighted PageRank with uniform teleport and uniform spread of dangling rank.

    ``rank(v) = (1 - d) / N + d * (sum_u rank(u) w(u, v) / out(u) + sum_dangling rank / N)``,
    started from ``1 / N`` and iterated until the summed absolute change is
    below ``tolerance``.  Returns ``zone_id`` and ``rank``; ranks sum to 1.
    """
    checkpoint_root(edges.sparkSession)
    adjacency = _adjacency(edges).checkpoint(eager=True)
    n = adjacency.count()
    # The rank vector has one row per node; it is shipped to the tasks holding
    # the adjacency when that count is within the broadcast bound.
    broadcast_ranks = n <= MAX_BROADCAST_ROWS
    if n == 0:
        return adjacency.select(F.col("id").alias("zone_id"), F.lit(0.0).alias("rank"))
    ranks = adjacency.select("id", F.col("targets").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank"))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    previous = None
    for step in range(1, max_iterations + 1):
        new = _step(ranks.select("id", "rank"), adjacency, n, damping, dangling_mass, broadcast_ranks)
        if step % checkpoint_every == 0:
            new = new.checkpoint(eager=True)
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling_mass")).first()
        if previous is not None:
            previous.unpersist()
        previous, ranks = new, new
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["delta"] < tolerance:
            break
    else:
        raise RuntimeError(f"the ranks did not settle within {tolerance} in {max_iterations} steps")
    return ranks.select(F.col("id").alias("zone_id"), "rank")


def zone_flow_pagerank(prepared: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Zone ids ranked by how much trip flow leads into them."""
    return weighted_pagerank(route_graph(prepared), damping, tolerance)
