"""Jobs over who mentions and copies whom.

Each job is a function of ``(spark, tables_dir)``; the ``*_SQL`` constant
beside a job states the same result in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import mentions
from ..operators.influence import influence, mention_links
from ..operators.retweets import link_retweets
from ..operators.versions import latest_versions
from . import inputs
from .request_jobs import LOWER_SQL


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's influence: mentions count by the influence of the account that makes them."""
    accounts = inputs.table(spark, tables_dir, "accounts").select("author_id", "username")
    latest = latest_versions(inputs.posts(spark, tables_dir).select("id", "fetched_at", "author_id", mentions(F.col("text")).alias("handles")))
    scores = influence(accounts.select("author_id"), mention_links(latest, accounts))
    return scores.select(F.col("node").alias("author_id"), "score")


def retweet_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retweet-style copy with the archived post it copies, to credit the original author."""
    return link_retweets(latest_versions(inputs.posts(spark, tables_dir)))


RETWEET_SOURCES_SQL = f"""
WITH latest AS (
  SELECT *, {LOWER_SQL.format('username')} AS handle FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), copies AS (
  SELECT id, created_at,
         {LOWER_SQL.format("regexp_extract(text, '(?s)^RT @([A-Za-z0-9_]+): (.+)$', 1)")} AS handle,
         regexp_extract(text, '(?s)^RT @([A-Za-z0-9_]+): (.+)$', 2) AS rest
  FROM latest WHERE regexp_matches(text, '(?s)^RT @([A-Za-z0-9_]+): (.+)$')
)
SELECT c.id AS tweet_id, c.handle, s.id AS source_id, s.author_id AS source_author_id
FROM copies c
LEFT JOIN latest s ON s.handle = c.handle AND s.created_at < c.created_at AND starts_with(s.text, c.rest)
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY s.created_at DESC NULLS LAST, s.id DESC) = 1
"""
