"""Connected components of an undirected graph given as an edge DataFrame.

Each round, every node joins the neighbour that comes first in an order drawn
afresh for the round, and the graph is contracted to the nodes that were
joined. A fresh order shrinks any graph, long chains included, by a constant
factor on average, so the rounds grow with the logarithm of the node count and
each works on less than the one before. Rounds are checkpointed, which cuts
the lineage and survives lost executors. The loop ends when no edge is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.session import checkpoint_dir


def _contract(links: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """One round: ``(node, parent)`` of every node with a link, and the links
    between different parents."""

    def drawn(name: str):
        return F.struct(F.xxhash64(F.lit(turn), F.col(name)).alias("draw"), F.col(name).alias("node"))

    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    parents = (
        both.groupBy(F.col("src").alias("node"))
        .agg(F.min(drawn("dst")).alias("first"))
        .select("node", F.least(drawn("node"), "first")["node"].alias("parent"))
        .checkpoint()
    )
    left = parents.select(F.col("node").alias("src"), F.col("parent").alias("_a"))
    right = parents.select(F.col("node").alias("dst"), F.col("parent").alias("_b"))
    rest = (
        links.join(left, "src")
        .join(right, "dst")
        .where(F.col("_a") != F.col("_b"))
        .select(F.least("_a", "_b").alias("src"), F.greatest("_a", "_b").alias("dst"))
        .distinct()
        .checkpoint()
    )
    return parents, rest


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` to ``(node, component)``, the
    component being its smallest node (in the column's ordering)."""
    checkpoint_dir(nodes.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    rounds = []
    while not links.isEmpty():
        parents, links = _contract(links, len(rounds))
        rounds.append(parents)
    alone = nodes.select("node").distinct()
    if not rounds:
        return alone.withColumn("component", F.col("node"))
    roots = rounds.pop()
    while rounds:
        above = roots.select(F.col("node").alias("parent"), F.col("parent").alias("_root"))
        roots = rounds.pop().join(above, "parent", "left").select("node", F.coalesce("_root", "parent").alias("parent"))
    roots = roots.checkpoint()
    least = roots.groupBy("parent").agg(F.min("node").alias("component"))
    found = roots.join(least, "parent").select("node", "component")
    return alone.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
