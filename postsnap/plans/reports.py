"""Reports over the archive, each reading the newest version of every post.

Each report is a function of ``(spark, tables_dir)``; the ``*_SQL`` constant
beside it states the same result in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import approximate as approx
from ..operators.versions import latest_versions
from . import inputs

# The newest version of each post, as a SQL prefix for the statements below.
LATEST_SQL = """
WITH latest AS (
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
"""


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(inputs.posts(spark, tables_dir))


def engagement_totals_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and total retweets, likes, replies and quotes per author."""
    return agg.engagement_totals(_latest(spark, tables_dir))


ENGAGEMENT_TOTALS_PER_AUTHOR_SQL = LATEST_SQL + """
SELECT author_id, count(*) AS posts,
       CAST(sum(coalesce(retweet_count, 0)) AS BIGINT) AS retweets,
       CAST(sum(coalesce(like_count, 0)) AS BIGINT) AS likes,
       CAST(sum(coalesce(reply_count, 0)) AS BIGINT) AS replies,
       CAST(sum(coalesce(quote_count, 0)) AS BIGINT) AS quotes
FROM latest GROUP BY author_id
"""


def top_posts_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's three most-liked posts."""
    return agg.top_liked(_latest(spark, tables_dir), 3)


TOP_POSTS_PER_AUTHOR_SQL = LATEST_SQL + """
SELECT author_id, CAST(rank AS INTEGER) AS rank, tweet_id, like_count FROM (
  SELECT author_id, id AS tweet_id, CAST(coalesce(like_count, 0) AS BIGINT) AS like_count,
         row_number() OVER (PARTITION BY author_id
                            ORDER BY coalesce(like_count, 0) DESC, CAST(id AS HUGEINT) ASC) AS rank
  FROM latest)
WHERE rank <= 3
"""


def daily_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author and UTC creation day."""
    return agg.daily_counts(_latest(spark, tables_dir))


DAILY_POST_COUNTS_SQL = LATEST_SQL + """
SELECT author_id, CAST(created_at AS DATE) AS day, count(*) AS posts
FROM latest WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author and UTC hour of day."""
    return agg.hourly_counts(_latest(spark, tables_dir))


HOURLY_ACTIVITY_SQL = LATEST_SQL + """
SELECT author_id, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS posts
FROM latest WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of posts per language code."""
    return agg.language_shares(_latest(spark, tables_dir))


LANGUAGE_MIX_SQL = LATEST_SQL + """
SELECT lang, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM latest GROUP BY lang
"""


def retweet_share_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each author's posts that are retweet-style copies."""
    return agg.retweet_shares(_latest(spark, tables_dir))


RETWEET_SHARE_PER_AUTHOR_SQL = LATEST_SQL + """
SELECT author_id, count(*) AS posts,
       CAST(sum(CASE WHEN starts_with(text, 'RT @') THEN 1 ELSE 0 END) AS BIGINT) AS retweets,
       sum(CASE WHEN starts_with(text, 'RT @') THEN 1 ELSE 0 END) / count(*) AS share
FROM latest GROUP BY author_id
"""


def mention_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author and mentioned handle."""
    return agg.mention_counts(_latest(spark, tables_dir))


MENTION_EDGES_SQL = LATEST_SQL + """
SELECT author_id, lower(m) AS mentioned, count(DISTINCT id) AS posts FROM (
  SELECT author_id, id,
         unnest(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1)) AS m
  FROM latest)
GROUP BY 1, 2
"""


def hashtag_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per UTC day and hashtag."""
    return agg.hashtag_daily_counts(_latest(spark, tables_dir))


def approx_distinct_authors_per_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per language code, over every archived row."""
    est = approx.distinct_per_group(inputs.posts(spark, tables_dir), "lang", "author_id")
    return est.withColumnRenamed("estimate", "authors")


def approx_like_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per author."""
    q = approx.quantiles_per_group(_latest(spark, tables_dir), "author_id", "like_count")
    return q.select(
        "author_id",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_authors(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Authors with at least ``min_share`` of the posts, with estimated post counts."""
    hot = approx.heavy_hitters(_latest(spark, tables_dir).select("author_id"), "author_id", min_share)
    return hot.select("author_id", F.col("estimate").cast("bigint").alias("posts"))


def sample_posts_per_lang(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of posts per language, at least one per language."""
    return approx.stratified_sample(_latest(spark, tables_dir), "lang", "id", 0.01, seed)


HASHTAG_COUNTS_DAILY_SQL = LATEST_SQL + """
SELECT day, lower(tag) AS tag, count(DISTINCT id) AS posts FROM (
  SELECT id, CAST(created_at AS DATE) AS day,
         unnest(regexp_extract_all(nfc_normalize(text),
                '(?:^|[^\\pL\\pM\\p{Nd}_])#([\\pL\\pM\\p{Nd}_]+)', 1)) AS tag
  FROM latest WHERE created_at IS NOT NULL AND text IS NOT NULL)
GROUP BY 1, 2
"""


def near_duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different posts whose texts are near copies (Jaccard >= 0.8 on 3-shingles)."""
    from ..operators.similarity import similar_pairs

    return similar_pairs(_latest(spark, tables_dir).select("id", "text"))


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A language code for every post with text, learned from posts that carry one."""
    from ..operators.models import identify_languages

    return identify_languages(_latest(spark, tables_dir)).select("id", "predicted_lang")


def like_count_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted final like count of every post from creation-time features."""
    from ..operators.models import predict_likes

    accounts = inputs.table(spark, tables_dir, "accounts")
    return predict_likes(_latest(spark, tables_dir), accounts).select("id", "predicted_likes")


def archive_fetch_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: how long after creation its posts were first archived."""
    return agg.fetch_lag(inputs.posts(spark, tables_dir))


ARCHIVE_FETCH_LAG_SQL = """
WITH per_post AS (
  SELECT id, min(fetched_at) AS first_fetched_at,
         arg_max_null(created_at, fetched_at) AS created_at,
         arg_max_null(author_id, fetched_at) AS author_id
  FROM posts GROUP BY id
), lag AS (
  SELECT author_id, date_diff('microsecond', created_at, first_fetched_at) / 3.6e9 AS lag
  FROM per_post WHERE created_at IS NOT NULL
)
SELECT author_id, count(*) AS posts, avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours,
       avg(CASE WHEN lag >= 24.0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM lag GROUP BY author_id
"""
