"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each iteration roughly halves path lengths and never increases the edge count. No step collects a
node's neighbours or an entire component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import salted_join
from holdfast.session import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, identified by its minimum node id.

    ``input_edges`` has two columns of node ids. Edges are treated as undirected, and duplicates
    and self-loops are ignored.
    """
    non_loop_edges = input_edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = non_loop_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialise(edges.distinct())
    while not _has_converged(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    roots = edges.select("low", "low").toDF("node", "component").distinct()
    return edges.toDF("node", "component").unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = salted_join(edges, min_neighbours, "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges, _min_neighbours(edges), "high")
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()
