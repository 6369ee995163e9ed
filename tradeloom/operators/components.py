"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

"Connected Components in MapReduce and Beyond" shows that the steps never add edges and need O(log^2 n)
iterations at worst. Each is a pre-aggregated minimum and a splittable join, so no task has to hold a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tradeloom.operators.joins import lookup
from tradeloom.scratch import discard, stage_as_parquet


def label_components(nodes: DataFrame, links: DataFrame, node_col: str) -> DataFrame:
    """Add ``component`` to ``nodes``: the minimum node id reachable through shared links, including the node's own.

    ``links`` has the column named by ``node_col`` and ``link``. Nodes sharing a link are connected to their minimum
    node rather than pairwise, so the edge count is linear in the number of nodes sharing a value.
    """
    link_bounds = links.groupBy("link").agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("high")
    )
    shared_links = link_bounds.where(col("low") < col("high")).drop("high")
    edges = lookup(links, shared_links, ["link"], "inner").select(node_col, "low")
    labelled = nodes.join(
        find_connected_components(edges).toDF(node_col, "component"), node_col, "left"
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the two-column edge list ``pairs`` to its ``component``, the minimum node id."""
    edges = pairs.toDF("a", "b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = stage_as_parquet(edges.where(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = stage_as_parquet(_small_star(_large_star(edges)).distinct())
        discard(previous_edges)
    return edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _get_min_neighbours(edges), ["high"], "inner")
    return joined.select(source_node.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.where((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
