"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of iterations
is logarithmic in the path length, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.joins import lookup
from kilowatch.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an edge list (``a``, ``b``) to ``root``, the smallest node in its component.

    Roots, including isolated nodes, have no row of their own.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    current_edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges


def _get_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's parent, if it has one."""
    parents = _get_parents(edges).withColumnRenamed("node", "root")
    return lookup(edges, parents, "root", "left").select(
        "node", F.coalesce("parent", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _get_parents(edges), "node")
    child_node = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("root")
    )
    return materialize(
        joined.select(
            child_node.alias("node"), F.col("parent").alias("root")
        ).distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("degree") > 1)).isEmpty()
