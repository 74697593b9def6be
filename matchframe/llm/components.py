"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.frames import checkpoint_ids


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id``, the component's minimum id, for every node except that minimum.

    ``pairs_df`` is a two-column edge list; nulls, self-loops and duplicates are ignored. Each iteration hooks every
    node to its minimum neighbour, reassigns its other edges to that neighbour and applies pointer jumping, until all
    components are stars. Only equi-joins are used, so adaptive query execution can split skewed, high-degree nodes.
    """
    node = F.col("doc_id")
    target = F.col("component_id")
    parent = F.col("parent")
    oriented_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("doc_id"),
        F.least(*pairs_df.columns).alias("component_id"),
    )
    edges_df = oriented_df.filter(node != target)
    while True:
        parents_df = checkpoint_ids(
            edges_df.groupBy("doc_id").agg(F.min("component_id").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "doc_id").join(
            parents_df.toDF("component_id", "beyond"), "component_id", "left"
        )
        endpoints = F.when(target == parent, node).otherwise(parent), F.coalesce(
            "beyond", target
        )
        rewired_df = joined_df.select(
            F.greatest(*endpoints).alias("doc_id"),
            F.least(*endpoints).alias("component_id"),
            ((target != parent) | F.isnotnull("beyond")).alias("moved"),
        )
        next_edges_df = checkpoint_ids(
            rewired_df.filter(node != target)
            .groupBy(node, target)
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges_df = next_edges_df.drop("moved")
        if not next_edges_df.filter("moved").count():
            return edges_df
