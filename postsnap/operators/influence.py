"""Influence in a weighted graph, where a link from an influential node counts for more.

A node hands its score on over its links, in proportion to their weights; nodes
without links share theirs out among all. The scores are found by repeated
passes over the distributed graph. Each pass is checkpointed, so a lost
executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import checkpoint_frame


def influence(nodes: DataFrame, links: DataFrame, damping: float = 0.85, accuracy: float = 1e-3) -> DataFrame:
    """``node`` and ``score`` for every node; the scores sum to 1.

    ``nodes`` has one column of distinct ids, ``links`` has ``source``,
    ``target`` and a positive ``weight``, one row for each pair of nodes. A
    part ``1 - damping`` of all score is dealt out evenly in every pass.

    No score is off by more than ``accuracy`` times itself: the passes end
    when what is still to come, at most ``damping / (1 - damping)`` times the
    last change of all scores together, is that small beside the lowest score.
    """
    nodes = nodes.select(nodes[0].alias("node"))
    count = nodes.count()
    if not count:
        return nodes.withColumn("score", F.lit(0.0))
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(totals, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share"))
    shares = checkpoint_frame(shares)
    has_links = totals.select(F.col("source").alias("node"), F.lit(True).alias("has_links"))
    scores = nodes.join(has_links, "node", "left").select(
        "node", F.coalesce("has_links", F.lit(False)).alias("has_links"), F.lit(1 / count).alias("score")
    )
    scores = checkpoint_frame(scores)
    idle = scores.where("not has_links").agg(F.sum("score")).first()[0] or 0.0
    while True:
        received = (
            shares.join(scores, shares.source == scores.node)
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("share") * F.col("score")).alias("received"))
        )
        score = F.lit((1 - damping + damping * idle) / count) + damping * F.coalesce("received", F.lit(0.0))
        scores = checkpoint_frame(
            scores.join(received, "node", "left").select("node", "has_links", score.alias("score"), F.col("score").alias("before"))
        )
        state = scores.agg(
            F.sum(F.abs(F.col("score") - F.col("before"))).alias("change"),
            F.min("score").alias("lowest"),
            F.sum(F.when(~F.col("has_links"), F.col("score"))).alias("idle"),
        ).first()
        idle = state.idle or 0.0
        if state.change * damping / (1 - damping) <= accuracy * state.lowest:
            return scores.select("node", "score")


def mention_links(latest: DataFrame, accounts: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: how many posts of one account mention another at least once.

    ``latest`` holds the newest version of each post with ``handles``, the
    lower-case handles it mentions. Handles are those that accounts hold now.
    Posts by authors without an account and mentions of oneself are left out.
    """
    held = accounts.select(F.lower("username").alias("handle"), F.col("author_id").alias("target"))
    counted = (
        latest.select(F.col("author_id").alias("source"), F.explode(F.array_distinct("handles")).alias("handle"))
        .groupBy("source", "handle")
        .agg(F.count("*").alias("weight"))
    )
    known = accounts.select(F.col("author_id").alias("source"))
    return (
        counted.join(held, "handle")
        .where("source <> target")
        .join(known, "source", "left_semi")
        .select("source", "target", "weight")
    )
