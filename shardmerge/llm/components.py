"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardmerge.llm.frames import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on its least neighbour.

    ``larger`` moves the neighbours above a node; otherwise those below it.
    """
    pairs = edges.union(edges.select("v", "u")) if larger else edges
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = pairs.join(least, "u")
    moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame, most: int | None = None) -> DataFrame:
    """Node and least node of its component, for every node with an edge.

    ``edges`` has long columns ``u`` and ``v``, and ``most`` rows at most. Large and small stars alternate
    until nothing changes; each round is a join and an aggregation, so a node
    with very many neighbours is no burden to one task.
    """
    current = saved(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), most)
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        current = saved(_stars(_stars(current, True), False), state[0])  # stars never have more edges
