"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Long paths shrink geometrically, and no step collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.operators.skew import HotKeys, skew_join
from tvmeasure.sources.scratch import stage


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    return skew_join(edges, min_neighbours, hot_keys)


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges), hot_keys)
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("node", "lowest").alias("neighbour"),
        )
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("neighbour") == F.col("lowest")
    source_node = F.when(is_min_neighbour, F.col("node")).otherwise(F.col("neighbour"))
    joined = _with_min_neighbour(edges, hot_keys)
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
        .filter((F.col("degree") > 1) & (F.col("lowest") < F.col("node")))
        .isEmpty()
    )


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``. Root nodes are omitted."""
    edges = stage(
        links.filter(F.col(src) != F.col(dst))
        .select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        hot_keys = HotKeys.find(_symmetrize_edges(edges), "node")
        edges = stage(_small_star(_large_star(edges, hot_keys).distinct(), hot_keys))
    return edges.withColumnRenamed("neighbour", "root")
