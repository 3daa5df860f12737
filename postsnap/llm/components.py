"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsnap.runtime import checkpoint_frame


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that reaches a smaller one.

    ``links`` has two columns of node numbers in any order. Links with a null
    end are ignored.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond"), which need a number of passes that
    grows with the logarithm of the graph, never its diameter. Each pass is
    checkpointed, so a lost executor costs one pass at most.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    links = checkpoint_frame(links.where("node > low").distinct())
    seen = None
    while (state := _state(links)) != seen:
        links, seen = checkpoint_frame(_small_star(_large_star(links))), state
    return links.select("node", F.col("low").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("root"))
    # A link (node, low) offers its larger end to the neighbourhood of `low`.
    upper = links.select(F.col("low").alias("hub"), F.col("node").alias("leaf"))
    moved = upper.join(smallest, upper.hub == smallest.node)
    return moved.select(F.col("leaf").alias("node"), F.col("root").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("low").alias("root"))
    others = links.join(smallest, "node").where("low > root")
    return smallest.select("node", F.col("root").alias("low")).unionAll(others.select("low", "root")).distinct()
