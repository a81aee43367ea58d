"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.sources.tables import checkpoint_folder


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge, as ``(node, component)``; a component is its least node.

    Each round links nodes to the least node that they can see, first past and then through their
    neighbours. This halves the length of chains, so rounds grow with the logarithm of the longest path. The
    loop ends when a round changes nothing. Each round is checkpointed, which cuts its lineage.
    Edges with a null end, edges from a node to itself and repeated edges don't matter.
    """
    checkpoint_folder(edges.sparkSession)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    ).distinct().checkpoint()
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").bitwiseAND(0xFFFFFF))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its least neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    smaller = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
    return smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
