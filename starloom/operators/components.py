"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of n nodes takes about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, pmod, xxhash64

from starloom.storage.scratch import checkpoint

SALT_BUCKETS = 1024


def find_connected_components(
    links: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group the members that share a `link_col` value, directly or transitively.

    Returns `member_col` and `root`, the smallest member of its component. Roots themselves, and
    therefore isolated members, have no row.
    """
    memberships = links.select(
        col(link_col).alias("node"), col(member_col).alias("neighbour")
    )
    edges = checkpoint(_build_edges(_with_min_neighbour(memberships), "neighbour"))
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF(member_col, "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as `least`. Salting spreads high-degree nodes across tasks."""
    salted = edges.withColumn("salt", pmod(xxhash64("neighbour"), SALT_BUCKETS))
    min_neighbours = (
        salted.groupBy("node", "salt")
        .agg(F.min("neighbour").alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("node")))
    )
    return salted.join(min_neighbours, ["node", "salt"])


def _build_edges(df: DataFrame, source_expr: str) -> DataFrame:
    """Return the distinct edges from `source_expr` to `least` where the source is the larger node."""
    edges = df.selectExpr(f"{source_expr} AS node", "least AS neighbour")
    return edges.filter("node > neighbour").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    bidirectional = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_min_neighbour(bidirectional).filter("neighbour > node")
    return _build_edges(
        larger_neighbours.withColumn("least", least("least", "node")), "neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _build_edges(
        _with_min_neighbour(edges), "IF(neighbour = least, node, neighbour)"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, neighbour, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
