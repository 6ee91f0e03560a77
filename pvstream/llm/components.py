"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.session import checkpoint_root


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _lowest(both).withColumn("low", F.least("u", "low"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = _lowest(edges)
    moved = edges.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionAll(low.select("u", F.col("low").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``: the smallest id it reaches.

    Alternates large-star and small-star contraction until every component is a
    star around its smallest node, which takes a number of rounds that grows
    with the logarithm of the graph.  Minima are combined before the shuffle, and
    a node with very many edges only meets a join that Spark can split.  Each
    round ends in a checkpoint.  Edges with a null end, loops and repeated edges
    are ignored.
    """
    checkpoint_root(edges.sparkSession)
    now = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if found == state:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
                now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        state = found
        now = _small_star(_large_star(now)).distinct().checkpoint()
