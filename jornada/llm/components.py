"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada.llm.shared import store


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours in ``edges`` (u, v)."""
    return edges.groupBy("u").agg(F.min("v").alias("low")).select(
        F.col("u").alias("node"), F.least("u", "low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node near it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_nearest(both), F.col("u") == F.col("node")).filter("v > u").select(
        F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    tied = edges.join(_nearest(edges), F.col("u") == F.col("node"))
    return tied.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).filter("u > v")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for edges (``u``, ``v``).

    Large-star and small-star steps in turn, each written to the shared folder,
    until every component is a star around its smallest node; the number of
    steps grows with the logarithm of the graph's size. Nodes whose component
    is themselves, self-edges and edges with nulls are left out.
    """
    edges = store(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .filter("u > v").distinct(), "components")
    while True:
        centres = edges.select(F.col("v").alias("u")).distinct()
        chained = edges.join(centres, "u", "left_semi").limit(1).count()
        if not chained and edges.groupBy("u").count().filter("count > 1").limit(1).count() == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        edges = store(_small_star(_large_star(edges).distinct()).distinct(), "components")
