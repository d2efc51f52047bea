"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are
never collected: each step is a per-node minimum followed by a join, salted to handle skew from
high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import salted_join
from modelyard.workspace import Save


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, save: Save) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = save(_get_min_neighbours(edges)).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"])
    return save(joined.select("high", F.coalesce("least", "low").alias("low")))


def _small_star(edges: DataFrame, save: Save) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = save(_get_min_neighbours(edges))
    rewired_edges = (
        salted_join(edges, min_neighbours, ["high"])
        .filter("low != least")
        .select("low", "least")
    )
    return save(rewired_edges.union(min_neighbours).toDF("high", "low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("child")
    )
    return nodes.filter("child = 1 AND degree > 1").count() == 0


def connected_components(raw_edges: DataFrame, save: Save) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for every non-root node.

    ``raw_edges`` has two id columns, in either order. Self-loops, duplicates and edges with a null
    endpoint are ignored. ``save`` truncates the lineage after each step, and the result is valid
    only while its tables exist.
    """
    valid_edges = raw_edges.toDF("one", "other").filter("one != other")
    oriented_edges = valid_edges.select(
        F.greatest("one", "other"), F.least("one", "other")
    )
    edges = save(oriented_edges.toDF("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, save), save)
    return edges.toDF("id", "component")


def with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "id",
    output_col: str = "component",
) -> DataFrame:
    """Add the component id for each row's ``node_col``. An isolated node is its own component."""
    joined = salted_join(df, components.toDF(node_col, output_col), [node_col])
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))
