"""Connected components of a graph held as a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` holds one row per link in its first two columns, in any
    direction, repeats allowed; links with NULL or from a node to itself say
    nothing. Returns ``node`` and ``root`` (a root points to itself); nodes
    without a link are not returned, so an empty table gives an empty table.

    Method: alternating stars. One half-step hangs a node's larger neighbours
    on its smallest one, the other hangs its smaller neighbours there, until
    every node hangs directly on its root. The number of steps grows with the
    logarithm of the longest chain. Every step is written, so the plan stays
    short; hubs are safe because their links meet one row, their minimum, in a
    join that adaptive execution can split.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .filter("u <> v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        edges = saved(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
