"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.sources.sinks import written


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; nodes of one component share a representative.

    Each round draws a new random order of the nodes, lets every node follow
    the first of itself and its neighbours, and contracts the links to what the
    nodes follow.  That halves the nodes on average, so the rounds grow with
    the logarithm of the links.  A node with very many links costs no more than
    others: minima are combined before the shuffle, and the joins have one row
    per node on one side, so adaptive execution can split the other.
    Self-links are allowed and keep a node in the result; NULL ends are ignored.
    """
    edges = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    followed: list[DataFrame] = []
    while True:
        order = F.struct(F.xxhash64(F.col("b"), F.lit(len(followed))).alias("rank"), F.col("b").alias("node"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both.unionByName(edges.select("a", F.col("a").alias("b"))).unionByName(
            edges.select(F.col("b").alias("a"), "b")
        )
        follow = written(
            both.groupBy(F.col("a").alias("node")).agg(F.min(order).getField("node").alias("component")), "follow"
        )
        followed.append(follow)
        edges = (
            edges.join(follow.select(F.col("node").alias("a"), F.col("component").alias("to_a")), "a")
            .join(follow.select(F.col("node").alias("b"), F.col("component").alias("to_b")), "b")
            .filter("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        edges = written(edges, "links")
        if edges.isEmpty():
            break
    labels = followed.pop()
    while followed:
        later = labels.select(F.col("node").alias("component"), F.col("component").alias("final"))
        labels = (
            followed.pop()
            .join(later, "component", "left")
            .select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels
