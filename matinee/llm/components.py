"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from matinee.operators.lookup import join_lookup
from matinee.workspace import materialize, materialize_as_parquet


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher node to the lower, dropping self-loops and duplicates."""
    endpoints = greatest("left", "right").alias("node"), least("left", "right").alias(
        "lower"
    )
    return materialize_as_parquet(
        edges.filter(col("left") != col("right")).select(*endpoints).distinct()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``component``, given edges between ``left`` and ``right``.

    A component's id is its smallest node, which is omitted from the output. In each iteration,
    every node takes its smallest neighbour as its parent. The edge to the parent is redirected to
    the grandparent (pointer jumping), which halves long chains, and the node's other edges are
    moved to the parent. The loop converges when no edge changes, leaving one star per component.
    """
    edges = _orient_edges(input_edges)
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("lower").alias("parent")))
        joined = join_lookup(edges, parents, "node", keys_like=edges)
        joined = join_lookup(
            joined, parents.toDF("lower", "beyond"), "lower", keys_like=edges
        )
        is_parent_edge = col("lower") == col("parent")
        if joined.filter(~is_parent_edge | col("beyond").isNotNull()).isEmpty():
            return edges.toDF("node", "component")
        updated_edges = joined.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("left"),
            coalesce("beyond", "lower").alias("right"),
        )
        edges = _orient_edges(updated_edges)
