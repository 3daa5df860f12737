"""Row filters of the snapshot job: by author handle and by recent days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.datetimes import as_of_literal, window_start
from ..functions.handles import ascii_lower


def handle_keys(handles: DataFrame, column: str = "handle") -> DataFrame:
    """Distinct non-null handles folded to ASCII lower case, as join keys."""
    return (
        handles.select(ascii_lower(F.col(column)).alias("_handle_key"))
        .where(F.col("_handle_key").isNotNull())
        .distinct()
    )


def by_handles(
    posts: DataFrame,
    handles: DataFrame,
    column: str = "handle",
    username: str = "username",
) -> DataFrame:
    """Keep posts whose ``username`` equals one of ``handles`` ignoring ASCII case.

    A left-semi join, so a handle requested twice (or in two cases) never
    repeats a post and repeated posts stay repeated. Spark broadcasts the
    handles if they are few, else it splits a hot handle's partition.
    """
    return by_handle_keys(posts, handle_keys(handles, column), username)


def by_handle_keys(posts: DataFrame, keys: DataFrame, username: str = "username") -> DataFrame:
    """``by_handles`` with keys already made by ``handle_keys``."""
    return posts.join(keys, ascii_lower(F.col(username)) == F.col("_handle_key"), "left_semi")


def created_within(
    posts: DataFrame,
    as_of: str | _dt.datetime,
    days: int = 7,
    column: str = "created_at",
) -> DataFrame:
    """Keep posts created in ``[as_of - days, as_of)``; a null time never matches.

    Both bounds are literals, so the predicate reaches the Parquet scan as
    pushed filters (and prunes date partitions of a partitioned archive).
    """
    lo = F.lit(window_start(as_of, days)).cast("timestamp_ntz")
    return posts.where((F.col(column) >= lo) & (F.col(column) < as_of_literal(as_of)))
