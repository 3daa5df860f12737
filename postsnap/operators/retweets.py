"""Retweet-style copies linked to the posts they copy.

A copy reads ``RT @handle: text`` and may be cut short, so its source is a post
of that handle whose text starts with the copy's. Texts are matched by hashes
of their beginnings, in two steps:

1. A copy of length n goes by its first 2**k characters, the longest power of
   two in n. Every post offers its beginnings of all those lengths, a dozen or
   so, and learns the exact lengths of the copies that begin alike.
2. Posts offer their beginnings of just these lengths, which match copies as a
   whole.

Of several sources the last one before the copy counts. To find it, posts and
copies with one text are put in order hour by hour, and the last source of each
hour is carried on, so a text that a busy handle repeats all the time is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.handles import ascii_lower
from ..runtime import checkpoint_frame

COPY_PATTERN = r"(?s)\ART @([A-Za-z0-9_]+): (.+)\z"


def _steps(length: Column) -> Column:
    """The exponent of the longest power of two in ``length``."""
    return F.length(F.bin(length)) - 1


def _begins(text: Column, step: Column) -> Column:
    """A hash of the first ``2 ** step`` characters."""
    return F.xxhash64(F.left(text, F.pow(F.lit(2), step).cast("int")))


def _hour(time: Column) -> Column:
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def retweet_copies(latest: DataFrame) -> DataFrame:
    """``tweet_id``, ``handle`` (lower case), ``rest`` (the copied text) and ``created_at`` of every copy."""
    return latest.select(
        F.col("id").alias("tweet_id"),
        ascii_lower(F.regexp_extract("text", COPY_PATTERN, 1)).alias("handle"),
        F.regexp_extract("text", COPY_PATTERN, 2).alias("rest"),
        "created_at",
    ).where("handle <> ''")


def link_retweets(latest: DataFrame) -> DataFrame:
    """``tweet_id``, ``handle``, ``source_id`` and ``source_author_id`` for every copy in ``latest``.

    ``latest`` holds the newest version of each post. A source was created
    before the copy under the copy's handle, ignoring case. Of several, the
    one created last counts, then the one with the greatest id. Without a
    source, or without a creation time of the copy, both source columns are null.
    """
    latest = checkpoint_frame(latest.select("id", "text", "author_id", "username", "created_at"))
    copies = retweet_copies(latest).withColumn("length", F.length("rest"))
    step = _steps(F.col("length"))
    alike = copies.groupBy("handle", step.alias("step"), _begins(F.col("rest"), step).alias("begins"))
    alike = alike.agg(F.collect_set("length").alias("lengths"))

    posts = latest.where("text <> '' and created_at is not null").withColumn("handle", ascii_lower(F.col("username")))
    posts = posts.join(copies.select("handle").distinct(), "handle", "left_semi")
    offered = posts.select("id", "handle", "text", F.explode(F.sequence(F.lit(0), _steps(F.length("text")))).alias("step"))
    offered = offered.select("id", "handle", "step", _begins(F.col("text"), F.col("step")).alias("begins"))
    wanted = offered.join(alike, ["handle", "step", "begins"]).select("id", F.explode("lengths").alias("length"))

    digest = F.sha2(F.left("text", "length"), 256)
    copies = copies.select("tweet_id", "handle", F.sha2("rest", 256).alias("digest"), "created_at")
    text = ["handle", "digest"]
    sources = (
        posts.join(wanted, "id")
        .where(F.length("text") >= F.col("length"))
        .select("handle", digest.alias("digest"), F.struct("created_at", "id", "author_id").alias("source"))
        .join(copies.select(*text).distinct(), text, "left_semi")
        .withColumn("hour", _hour(F.col("source.created_at")))
    )
    timed = copies.where("created_at is not null").withColumn("hour", _hour(F.col("created_at")))

    # The last source of all earlier hours, for every hour that has a copy.
    so_far = Window.partitionBy(*text).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = sources.select(*text, "hour", "source").unionByName(timed.select(*text, "hour"), allowMissingColumns=True)
    hours = hours.groupBy(*text, "hour").agg(F.max("source").alias("source"))
    earlier = hours.select(*text, "hour", F.max("source").over(so_far).alias("earlier"))

    # The last source within the hour; a copy comes before sources of the same moment.
    within = Window.partitionBy(*text, "hour").orderBy("created_at", F.col("tweet_id").isNull())
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    both = timed.unionByName(sources.withColumn("created_at", F.col("source.created_at")), allowMissingColumns=True)
    placed = both.withColumn("source", F.max("source").over(within)).where("tweet_id is not null")
    found = placed.join(earlier, [*text, "hour"], "left").select("tweet_id", F.coalesce("source", "earlier").alias("source"))
    return copies.join(found, "tweet_id", "left").select(
        "tweet_id", "handle", F.col("source.id").alias("source_id"), F.col("source.author_id").alias("source_author_id")
    )
