"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.scratch import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each `key` with its component's minimum key as `label`.

    The minimum key itself has no row. The large-star and small-star steps of Kiveris et al. (2014)
    alternate until only stars remain. The number of iterations is logarithmic in component size.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("key"), F.least("a", "b").alias("label")
    )
    edges = checkpoint(edges.filter("key <> label").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("key").alias(key_alias)).agg(
        F.min("label").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "label"), "label", "left")
    return joined.select("key", F.coalesce("least", "label").alias("label"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "key"), "key")
    child_node = F.when(F.col("label") == F.col("least"), F.col("key")).otherwise(
        F.col("label")
    )
    return joined.select(
        child_node.alias("key"), F.col("least").alias("label")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("label", "key")).alias("is_key", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(is_key) = 1 AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").count() == 0
