"""Compute connected components by alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of passes is logarithmic in the longest path length, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from fleetcensus.operators.skew import with_group_aggregates
from fleetcensus.workspace import checkpoint


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node id in its connected component.

    ``edges`` has two columns of node ids. Root nodes have no row of their own in the result.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    oriented_edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    oriented_edges = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint(_small_star(_large_star(oriented_edges)))
    return oriented_edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter("other > node")
    return (
        neighbours.select("other", least("node", "least"))
        .toDF("node", "other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        _with_min_neighbour(edges)
        .select(source, "least")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = _symmetrize_edges(edges).groupBy("node").agg(count("*"), F.min("other"))
    return (
        degrees.toDF("node", "degree", "least")
        .filter("degree > 1 AND least < node")
        .isEmpty()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], "other", {"least": (F.min, "other")})
