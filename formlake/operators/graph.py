"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.sources.staging import stage

#: Edges from which one node's may be too many for one task.
MANY_EDGES = 5_000_000


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another node; the
    component is its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each
    hangs a node's neighbours under its smallest neighbour. The number of
    rounds grows with the logarithm of the longest path, not with its length.
    Minima are combined before the shuffle, so a node with very many edges
    reaches it as one row per task. With very many edges the minima are stored
    before they are joined, so that Spark can split the join of such a node.
    NULL nodes and loops are left out.
    """
    links = stage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "edges")
    seen = None
    minima = (lambda df: stage(df, "minima")) if links.count() > MANY_EDGES else (lambda df: df)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = minima(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stage(large.where("u != v").distinct(), "edges")
        least = minima(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(least.select("u", F.col("m").alias("v")))
        links = stage(small.where("u != v").distinct(), "edges")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
