"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored


def rooted(parents: DataFrame) -> DataFrame:
    """Points every node of (node, parent) at the end of its chain of parents.

    Each round doubles the distance that a pointer spans, so a chain of n nodes
    takes log n rounds.
    """
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        moved = stored(parents.join(above, "parent").select("node", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved")), "parents")
        parents = moved.select("node", "parent")
        if moved.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of ``edges(a, b)`` with the smallest node it can reach.

    Each round points every node at its smallest neighbour, follows the
    pointers to their ends and replaces both ends of every edge by those.  That
    keeps connectivity, drops edges within a merged group, and at least halves
    the nodes left.  Labels and edges stay distributed; the driver only learns
    whether any are left.  Returns (node, component); nodes without an edge do
    not appear.
    """
    edges = edges.select("a", "b").where("a != b")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent"))
        parents = rooted(stored(smallest, "parents"))
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component"))
        else:
            step = parents.select(F.col("node").alias("component"), "parent")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
            labels = stored(labels, "labels")
        for end in ("a", "b"):
            step = parents.select(F.col("node").alias(end), F.col("parent").alias(f"new_{end}"))
            edges = edges.join(step, end)
        edges = edges.select(F.greatest("new_a", "new_b").alias("a"), F.least("new_a", "new_b").alias("b"))
        edges = stored(edges.where("a != b").distinct(), "edges")
    return labels
