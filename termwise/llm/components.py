"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
)

from termwise.llm.tables import stored
from termwise.operators.skew import lookup_join


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. These root nodes are omitted.

    The number of iterations is logarithmic in the longest path. Neighbours are aggregated to their minimum
    rather than collected, and high-degree nodes are salted, so a component can be arbitrarily large.
    Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = _build_edges(df, col(src_col), col(dst_col))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return stored(edges.filter("high > low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = lookup_join(
        edges.withColumnRenamed("low", "node"), min_neighbours, ["node"], ["high"]
    )
    return _build_edges(joined, col("high"), coalesce("smallest", "node"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges,
        edges.groupBy("high").agg(F.min("low").alias("smallest")),
        ["high"],
        ["low"],
    )
    return _build_edges(joined, expr("IF(low = smallest, high, low)"), col("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("neighbours")
    )
    return degrees.filter("is_high = 1 AND neighbours > 1").count() == 0
