"""Find the connected components of a graph by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size rather than with its diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.operators.skew import with_group_aggregates
from furrow.sources.workspace import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` with its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = stage(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    while not _is_forest_of_stars(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) AS degree"), expr("min(other) AS smallest"))
    )
    return degrees.filter("smallest < node AND degree > 1").isEmpty()


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], smallest=expr("least(node, min(other))")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "smallest AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_smallest_neighbour(edges)
    return edges_with_min.selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()
