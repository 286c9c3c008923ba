"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither
step increases the edge count, and high-degree nodes are spread across tasks to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    nullif,
)

from tablecraft.operators.joins import with_group_aggregates
from tablecraft.operators.stacking import explode_rows
from tablecraft.scratch import Materializer


def connected_components(pairs: DataFrame, materializer: Materializer) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its ``component``.

    ``pairs`` is an undirected edge list with two id columns. Edges are materialized after each
    large-star/small-star iteration, so losing an executor recomputes at most one iteration.
    """
    id_cols = pairs.columns
    oriented = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("neighbour")
    )
    edges = materializer(oriented.filter("node != neighbour").distinct())
    while not _is_star_forest(edges):
        edges = materializer(_small_star(_large_star(edges)))
    nodes = explode(array("node", "neighbour")).alias("node")
    return edges.select(nodes, col("neighbour").alias("component")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    src, dst = col("node"), col("neighbour")
    return explode_rows(
        edges, [{"node": src, "neighbour": dst}, {"node": dst, "neighbour": src}]
    )


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "neighbour", lowest=F.min("neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    ascending_edges = _with_lowest_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return ascending_edges.select("neighbour", least("lowest", "node")).toDF(
        "node", "neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_src = coalesce(nullif("neighbour", "lowest"), "node")
    new_edges = _with_lowest_neighbour(edges).select(new_src, "lowest")
    return new_edges.toDF("node", "neighbour").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_inner = (count("*") > 1) & bool_or(col("neighbour") < col("node"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .isEmpty()
    )
