"""Distributed connected components for edge lists too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoscore.sources.workspace import ScratchSpace


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each node to its component's ``root``, given (node, parent) edges with parent < node.

    The root is the smallest node and has no row of its own. In each iteration, a node takes its
    smallest neighbour as its parent, that edge is shortcut to the grandparent, and all other edges
    are moved to the parents of their endpoints. This is Liu and Tarjan's connect, shortcut and
    alter algorithm: the edge count never grows, and an n-node chain takes about log n iterations.

    Each iteration is materialized to truncate the lineage. This also puts plain table scans on both
    sides of the joins, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    edges_df = scratch.write(edges_df.distinct())
    while True:
        parents_df = scratch.write(
            edges_df.groupBy("node").agg(F.min("parent").alias("root"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("parent", "above"), "parent", "left"
        )
        is_parent_edge = F.col("parent") == F.col("root")
        grandparent = F.coalesce("above", "parent")
        altered_df = joined_df.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.greatest("root", grandparent))
            .alias("node"),
            F.least("root", grandparent).alias("parent"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("moved"),
        )
        no_self_loops_df = altered_df.filter(F.col("node") != F.col("parent"))
        edges_df = scratch.write(
            no_self_loops_df.groupBy("node", "parent").agg(
                F.max("moved").alias("moved")
            )
        )
        if not edges_df.select(F.max("moved")).first()[0]:
            return parents_df
        edges_df = edges_df.drop("moved")
