"""Connected components of a distributed graph: alternating large-star and small-star steps.

Each step only joins and aggregates edges, so neither the graph nor a component
is ever held by one task or the driver.  The number of steps grows with the
logarithm of the graph, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.repeats import staged


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node, to be merged with the edges and never collected on the driver."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node with the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest_neighbours(both).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours with the smallest of them."""
    moved = edges.join(_lowest_neighbours(edges).hint("merge"), "a")
    star = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
    return star.unionByName(moved.where("b = low").select("a", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in the edges ``(a long, b long)``.

    Repeated edges, loops and either direction are allowed; nodes without an edge
    to another node are left out.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current, seen = staged(ordered, "component-edges"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        current = staged(_small_star(_large_star(current)), "component-edges")
