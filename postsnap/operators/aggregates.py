"""Per-author and per-day reports over the newest version of each post.

Every report groups with built-in aggregates, which Spark partially
aggregates before the shuffle: a hot author (one holding a large share of
the archive) reaches the final aggregation as one partial row per input
partition, not as all of its posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import hashtags, is_retweet, mentions, nfc_text
from ..schemas import COUNT_COLUMNS


def engagement_totals(latest: DataFrame) -> DataFrame:
    """Posts and summed engagement counts per author (a missing count adds 0)."""
    sums = [
        F.sum(F.coalesce(F.col(c), F.lit(0)).cast("bigint")).alias(alias)
        for c, alias in zip(COUNT_COLUMNS, ["retweets", "likes", "replies", "quotes"])
    ]
    return latest.groupBy("author_id").agg(F.count(F.lit(1)).alias("posts"), *sums)


def top_liked(latest: DataFrame, k: int = 3) -> DataFrame:
    """Each author's ``k`` most-liked posts (ties by numeric id, ascending).

    A ranked window limited to ``k`` rows: Spark keeps at most ``k`` rows per
    author in each partition before the shuffle on author, so a hot author
    sends only ``k`` rows per partition through it.
    """
    likes = F.coalesce(F.col("like_count"), F.lit(0)).cast("bigint")
    w = Window.partitionBy("author_id").orderBy(
        F.desc("_likes"), F.col("id").cast("decimal(38,0)").asc(), F.asc("id")
    )
    ranked = latest.select("author_id", "id", likes.alias("_likes")).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select(
        "author_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("tweet_id"),
        F.col("_likes").alias("like_count"),
    )


def daily_counts(latest: DataFrame) -> DataFrame:
    """Posts per author and UTC creation day."""
    dated = latest.where(F.col("created_at").isNotNull())
    return dated.groupBy("author_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def hourly_counts(latest: DataFrame) -> DataFrame:
    """Posts per author and UTC hour of day (0-23)."""
    dated = latest.where(F.col("created_at").isNotNull())
    return dated.groupBy("author_id", F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def language_shares(latest: DataFrame) -> DataFrame:
    """Posts per language code (null its own group) and their share of all posts.

    The total comes from a window over the (few) per-language rows, after the
    aggregation, so the archive is scanned once.
    """
    per_lang = latest.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    return per_lang.select("lang", "posts", (F.col("posts") / total).cast("double").alias("share"))


def retweet_shares(latest: DataFrame) -> DataFrame:
    """Per author: posts, retweet-style posts and their share."""
    agg = latest.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(is_retweet(F.col("text")).cast("bigint")).alias("retweets"),
    )
    return agg.select("author_id", "posts", "retweets", (F.col("retweets") / F.col("posts")).alias("share"))


def mention_counts(latest: DataFrame) -> DataFrame:
    """Posts per author and mentioned handle (each post counts a handle once)."""
    exploded = latest.select(
        "author_id", "id", F.explode(F.array_distinct(mentions(F.col("text")))).alias("mentioned")
    )
    return exploded.groupBy("author_id", "mentioned").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_daily_counts(latest: DataFrame) -> DataFrame:
    """Posts per UTC day and hashtag; tags compared in NFC form, lower case."""
    dated = latest.where(F.col("created_at").isNotNull() & F.col("text").isNotNull())
    tags = dated.select(
        "id",
        F.to_date("created_at").alias("day"),
        F.explode(F.array_distinct(hashtags(nfc_text(F.col("text"))))).alias("tag"),
    )
    return tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"))


def fetch_lag(posts: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """How long after creation each author's posts reached the archive.

    Per post: its first fetch and the creation time of its newest version;
    per author: posts with a known time, mean and largest lag in hours, and
    the share first fetched ``late_hours`` or more after creation. Two
    aggregations (by post, then by author), both partial-aggregated.
    """
    per_post = posts.groupBy("id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max_by("created_at", "fetched_at").alias("created_at"),
        F.max_by("author_id", "fetched_at").alias("author_id"),
    ).where(F.col("created_at").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("first_fetched_at")) / F.lit(3.6e9)
    return per_post.withColumn("_lag", lag).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("_lag").alias("mean_lag_hours"),
        F.max("_lag").alias("max_lag_hours"),
        F.avg((F.col("_lag") >= F.lit(late_hours)).cast("double")).alias("late_share"),
    )
