"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node of ``links(a, b)`` can reach: ``(node, root)``.

    Alternates two rewiring steps until nothing changes: every node first
    points its larger neighbours, then its smaller ones, at the smallest
    node it knows. The graph shrinks to stars in a number of steps that grows
    with the logarithm of its size; each step is a small aggregate and a
    join, checkpointed so that a lost executor costs one step at most.
    """
    edges = checkpointed(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = checkpointed(edges.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """A digest that changes whenever the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
