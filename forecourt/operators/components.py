"""Connected components of a graph stored as an edge list.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is roughly logarithmic in the component size, even
for long chains, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from forecourt.operators.joins import with_group_aggregates
from forecourt.sources.scratch import materialise, workspace


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component."""
    current_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    current_edges = materialise(
        current_edges.filter(col("node") != col("root")).distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        with workspace(edges.sparkSession) as checkpoint:
            current_edges = checkpoint(_small_star(_large_star(current_edges)), "links")
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    directed_edges = [
        struct(col(centre).alias("centre"), col(neighbour).alias("neighbour"))
        for centre, neighbour in (("node", "root"), ("root", "node"))
    ]
    neighbours = with_group_aggregates(
        edges.select(inline(array(*directed_edges))),
        ["centre"],
        smallest=F.min("neighbour"),
    )
    larger_neighbours = neighbours.filter(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("centre", "smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_aggregates(edges, ["node"], smallest=F.min("root"))
    child_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return smaller_neighbours.select(
        child_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        bool_or(col("role") == "node").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter(col("has_root") & (col("links") > 1)).isEmpty()
