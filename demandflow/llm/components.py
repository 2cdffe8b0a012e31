"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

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

from demandflow.placement import prepare_for_skew_join
from demandflow.session import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return ``(node, root)`` for each non-root node. A root is its component's minimum.

    The edge count never grows, and the number of iterations is polylogarithmic even for a long chain. Each step
    is a partial aggregation or a join that Spark can split, so no task has to hold an entire component or all
    the neighbours of a node.
    """
    directed_edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = checkpoint(directed_edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with the minimum of that endpoint and its neighbours."""
    joined = edges.join(_get_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_get_min_neighbours(edges, "node"), "node")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("degree")
    )
    return degrees.where("is_upper = 1 AND degree > 1").count() == 0
