"""Jobs over the post archive alone: projections, versions, formats, layouts.

Each job is a function of ``(spark, tables_dir)`` returning a lazy DataFrame;
the ``*_SQL`` constant beside a job states the same result in SQL over the
input tables, for checking the job against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.datetimes import format_unpadded
from ..operators.filters import by_handles, created_within
from ..operators.projections import to_records, to_sink_rows
from ..operators.versions import distinct_rows, fetch_growth, latest_versions
from ..runtime import new_folder
from ..sources.archive import parse_post_lines, read_posts_by_day, write_posts_by_day
from . import inputs

# Clock used by the archive jobs' default window.
DEFAULT_AS_OF = "2026-11-15 00:00:00"


def json_archive_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the JSON-lines archive that do not parse or hold a wrongly typed value, with file and reason."""
    lines = parse_post_lines(inputs.table(spark, tables_dir, "posts_json"))
    return lines.where(F.col("reason").isNotNull()).select("line_id", "file", "line_no", "reason")


def project_post_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived post as a nine-field record (missing counts become 0)."""
    return to_records(inputs.posts(spark, tables_dir))


PROJECT_POST_RECORD_SQL = """
SELECT id AS tweet_id, text AS tweet_body, author_id,
       coalesce(retweet_count, 0) AS retweet_count, coalesce(like_count, 0) AS like_count,
       coalesce(reply_count, 0) AS reply_count, coalesce(quote_count, 0) AS quote_count,
       created_at, lang
FROM posts
"""


def project_sink_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post record in load format: sink names and the time as unpadded text."""
    return to_sink_rows(to_records(inputs.posts(spark, tables_dir)))


PROJECT_SINK_ROW_SQL = """
SELECT id AS tweet_id, text AS tweet, author_id,
       coalesce(retweet_count, 0) AS retweet_count, coalesce(like_count, 0) AS like_count,
       coalesce(reply_count, 0) AS reply_count, coalesce(quote_count, 0) AS quote_count,
       lang, strftime(created_at, '%Y-%-m-%-d %-H:%-M:%-S') AS created_at
FROM posts
"""


def datetime_format_unpadded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's time printed as load text, e.g. ``2026-9-3 4:5:6``."""
    p = inputs.posts(spark, tables_dir)
    return p.select("id", format_unpadded(F.col("created_at")).alias("created_at"))


DATETIME_FORMAT_UNPADDED_SQL = """
SELECT id, strftime(created_at, '%Y-%-m-%-d %-H:%-M:%-S') AS created_at FROM posts
"""


def filter_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived posts written under any requested handle (whole name, any case)."""
    requests = inputs.table(spark, tables_dir, "handle_requests")
    return by_handles(inputs.posts(spark, tables_dir), requests.select("handle"))


FILTER_AUTHOR_SQL = """
SELECT * FROM posts
WHERE translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (
  SELECT translate(handle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  FROM handle_requests WHERE handle IS NOT NULL)
"""


def filter_recent_days(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Archived posts created in the seven days before ``as_of``."""
    return created_within(inputs.posts(spark, tables_dir), as_of)


FILTER_RECENT_DAYS_SQL = """
SELECT * FROM posts
WHERE created_at >= TIMESTAMP '2026-11-08 00:00:00' AND created_at < TIMESTAMP '2026-11-15 00:00:00'
"""


def latest_post_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest fetch of every post."""
    return latest_versions(inputs.posts(spark, tables_dir))


LATEST_POST_VERSIONS_SQL = """
SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""


def dedupe_exact_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive without exact repeats: every distinct row once."""
    return distinct_rows(inputs.posts(spark, tables_dir))


DEDUPE_EXACT_POSTS_SQL = "SELECT DISTINCT * FROM posts"


def engagement_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes at the first and the last fetch of posts fetched more than once."""
    return fetch_growth(inputs.posts(spark, tables_dir))


ENGAGEMENT_GROWTH_SQL = """
WITH v AS (SELECT DISTINCT id, fetched_at, like_count FROM posts)
SELECT id, count(*) AS fetches,
       CAST(arg_min_null(like_count, fetched_at) AS BIGINT) AS first_likes,
       CAST(arg_max_null(like_count, fetched_at) AS BIGINT) AS last_likes,
       CAST(arg_max_null(like_count, fetched_at) AS BIGINT) - CAST(arg_min_null(like_count, fetched_at) AS BIGINT) AS growth
FROM v GROUP BY id HAVING count(*) >= 2
"""


def archive_posts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive partitioned by UTC creation date and read it all back."""
    folder = new_folder(spark, "archive-by-day")
    write_posts_by_day(inputs.posts(spark, tables_dir), folder)
    return read_posts_by_day(spark, folder)


ARCHIVE_POSTS_BY_DAY_SQL = "SELECT *, CAST(created_at AS DATE) AS created_date FROM posts"
