"""Connected components of an undirected graph, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.tables import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's least node.

    Every node that isn't the least of its neighbourhood hands its larger, then its
    smaller neighbours to the least one, until only stars are left. That takes about as
    many rounds as the logarithm of the longest path. Nodes and links stay distributed.
    """
    links = settled(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both, F.col("b") > F.col("a"))
        after = settled(_to_least(larger, F.lit(True)))
        # A stable set of links is a set of stars: its rows stay the same.
        if links.count() == after.count() and links.exceptAll(after).isEmpty():
            break
        links = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))


def _to_least(links: DataFrame, moved) -> DataFrame:
    """Links (a, b) whose ``moved`` neighbours b of a hang on the least of a and its neighbours."""
    least = links.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("centre", "least"))
    joined = links.join(least, F.col("a") == F.col("centre"))
    hung = joined.where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("centre").alias("a"), F.col("least").alias("b"))
    return hung.unionByName(own).where("a != b").distinct()
