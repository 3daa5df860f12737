"""Operators over repeated fetches of the same post.

The archive holds one row per fetch of a post, so a post id can appear many
times with later ``fetched_at`` and grown counts; rows equal in ``id`` and
``fetched_at`` are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import checkpoint_frame
from .filters import created_within

NARROW_COLUMNS = ["id", "fetched_at", "username", "created_at"]


def latest_versions(posts: DataFrame, key: str | list[str] = "id", order: str = "fetched_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` value.

    Planned as a row-number window limited to the first row, which Spark runs
    as a partial per-partition limit before the shuffle on ``key`` and a final
    limit after it, so exact repeats and older versions are dropped map-side.
    Post ids are not skewed (a post has a handful of versions), so the shuffle
    spreads evenly even when one author holds a large share of the rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return posts.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def newest_created_within(archive: DataFrame, as_of, days: int = 7, keep=lambda posts: posts) -> DataFrame:
    """``NARROW_COLUMNS`` of every post whose newest version was created in ``[as_of - days, as_of)``.

    A post's creation time can differ between fetches. So the window and
    ``keep``, a row filter on these columns, first pick candidates in a scan
    that reads only the window. Then posts with a later fetch anywhere in the
    archive are left out, whatever that fetch says. This second scan reads two
    columns, and only rows fetched after the first candidate.
    """
    inside = created_within(archive.select(*NARROW_COLUMNS), as_of, days)
    candidates = checkpoint_frame(latest_versions(keep(inside)))
    first = candidates.agg(F.min("fetched_at")).first()[0]
    if first is None:
        return candidates
    after = F.lit(first.isoformat(" ")).cast("timestamp_ntz")
    later = archive.where(F.col("fetched_at") > after).select("id", F.col("fetched_at").alias("later"))
    chosen = candidates.select("id", F.col("fetched_at").alias("chosen"))
    overtaken = later.join(chosen, "id").where("later > chosen").select("id").distinct()
    return candidates.join(overtaken, "id", "left_anti")


def distinct_rows(posts: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal, text compares exactly."""
    return posts.distinct()


def fetch_growth(posts: DataFrame) -> DataFrame:
    """Likes at the first and the last fetch of every post fetched more than once.

    One aggregation on ``id``: ``min_by`` / ``max_by`` pick the like counts of
    the earliest and latest fetch, partial-aggregated before the shuffle.
    """
    agg = posts.groupBy("id").agg(
        F.countDistinct("fetched_at").alias("fetches"),
        F.min_by("like_count", "fetched_at").alias("first_likes"),
        F.max_by("like_count", "fetched_at").alias("last_likes"),
    )
    return agg.where("fetches >= 2").select(
        "id",
        "fetches",
        F.col("first_likes").cast("bigint").alias("first_likes"),
        F.col("last_likes").cast("bigint").alias("last_likes"),
        (F.col("last_likes").cast("bigint") - F.col("first_likes").cast("bigint")).alias("growth"),
    )
