"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size, and the edge count never increases.
Each step is an aggregation and a join, so no task has to hold a node's adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.operators.relational import lookup_join
from stakeline.session import materialize_as_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Args:
        links: two-column edge list. Direction, duplicates, self-loops and nulls are ignored.
    """
    oriented_edges = links.select(
        F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias("root")
    )
    edges = materialize_as_parquet(oriented_edges.where("node > root").distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize_as_parquet(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = lookup_join(edges, min_roots, "root", "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, min_roots, "node", "inner")
    return joined.select(
        source.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.bool_or("is_leaf").alias("is_leaf")
    )
    return degrees.where("is_leaf AND n > 1").count() == 0
