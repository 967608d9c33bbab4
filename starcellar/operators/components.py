"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the longest path, and the edge count never grows. Each step is an
aggregation and a join, so a node's neighbours are never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.operators.joins import skew_join
from starcellar.sources.scratch import checkpoint


def group_linked_nodes(links: DataFrame) -> DataFrame:
    """Group the nodes of (``node``, ``link``) rows that share a link, directly or transitively.

    Returns (``node``, ``root``) for every non-root node, where the root is the group's minimum node. Nodes are
    connected to each link's minimum node rather than pairwise, so a widely shared link adds only one edge per node.
    """
    link_roots = (
        links.groupBy("link")
        .agg(F.min("node").alias("root"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return connected_components(skew_join(links, link_roots, ["link"], "inner"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each node in undirected (``node``, ``root``) pairs to its component's minimum node, omitting the roots."""
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    edges = checkpoint(_distinct_edges(pairs.select(*endpoints)))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges. Edges always point from the larger ``node`` to the smaller ``root``."""
    return edges.filter("node != root").select("node", "root").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = skew_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_join(edges, _min_neighbours(edges), ["node"], "inner")
    return _distinct_edges(
        joined.select(source_node.alias("node"), F.col("least").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node points to a single root, and no root has an outgoing edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("role") == "node").alias("has_root"),
    )
    return degrees.filter("has_root AND edges > 1").isEmpty()
