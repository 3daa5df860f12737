"""Raw search response pages: decode, parse with a declared schema, quarantine.

A page is kept once per ``page_id`` (a page delivered twice is an exact
copy). Its body is decoded as UTF-8 with each maximal ill-formed subpart
replaced by U+FFFD and must then be exactly one JSON object; it is parsed
with the declared page schema, never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.datetimes import iso_to_utc
from ..functions.text import utf8_text
from ..operators.schema_docs import JSON_ONLY, strict_json
from ..schemas import PAGE, PAGE_POST

PAGE_COLUMNS = ["page_id", "run_id", "request_id", "query", "pagination_token", "http_status", "received_at"]


def unique_pages(payloads: DataFrame) -> DataFrame:
    """One row per page_id."""
    return payloads.dropDuplicates(["page_id"])


def decoded_pages(payloads: DataFrame) -> DataFrame:
    """Unique pages with ``page`` (the parsed body, null when it is no JSON object) and its ``elements``.

    ``elements`` are those of the page's ``data``; one that is no JSON object is null.
    """
    pages = unique_pages(payloads).select(*PAGE_COLUMNS, utf8_text(F.col("body")).alias("text"))
    parsed = pages.withColumn("page", strict_json(F.col("text"), PAGE))
    # An element that is no object leaves the whole array null. Such pages are read element by element.
    mixed = F.transform(
        F.try_variant_get(F.try_parse_json("text"), "$.data", "array<variant>"),
        lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), F.from_json(F.to_json(e), PAGE_POST, JSON_ONLY)),
    )
    elements = F.when(F.col("page").isNotNull(), F.coalesce(F.col("page")["data"], mixed, F.array()))
    return parsed.select(*PAGE_COLUMNS, "page", elements.alias("elements"))


def _username(element: Column, users: Column) -> Column:
    same = F.filter(users, lambda u: u["id"] == element["author_id"])
    return F.try_element_at(same, F.lit(1))["username"]


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per data element of readable status-200 pages, with its index."""
    readable = pages.where((F.col("http_status") == 200) & F.col("page").isNotNull())
    users = F.col("page")["includes"]["users"].alias("users")
    return readable.select(*PAGE_COLUMNS, users, F.posexplode("elements").alias("element_index", "element"))


def page_posts(payloads: DataFrame) -> DataFrame:
    """Typed post rows: one per element with an id and a readable ``created_at``."""
    return posts_of_pages(decoded_pages(payloads))


def posts_of_pages(pages: DataFrame) -> DataFrame:
    """``page_posts`` over pages already decoded by ``decoded_pages``."""
    el = F.col("element")
    rows = page_elements(pages).select(
        "page_id",
        "request_id",
        "received_at",
        el["id"].alias("tweet_id"),
        el["text"].alias("text"),
        el["author_id"].alias("author_id"),
        _username(el, F.col("users")).alias("username"),
        el["public_metrics"]["retweet_count"].alias("retweet_count"),
        el["public_metrics"]["like_count"].alias("like_count"),
        el["public_metrics"]["reply_count"].alias("reply_count"),
        el["public_metrics"]["quote_count"].alias("quote_count"),
        el["lang"].alias("lang"),
        iso_to_utc(el["created_at"]).alias("created_at"),
    )
    return rows.where(F.col("tweet_id").isNotNull() & F.col("created_at").isNotNull())


PAGE_ROW_COLUMNS = [
    "page_id", "request_id", "tweet_id", "text", "author_id", "username",
    "retweet_count", "like_count", "reply_count", "quote_count", "lang", "created_at",
]


def page_quarantine(payloads: DataFrame) -> DataFrame:
    """Every page or element that cannot become a post row, with the first reason.

    Page rows (no tweet_id or element_index): 'http_status' for a status other
    than 200, else 'invalid_json'. Element rows of readable pages:
    'missing_id', else 'bad_created_at'.
    """
    return quarantine_of_pages(decoded_pages(payloads))


def quarantine_of_pages(pages: DataFrame) -> DataFrame:
    """``page_quarantine`` over pages already decoded by ``decoded_pages``."""
    page_level = pages.select(
        "page_id",
        F.lit(None).cast("int").alias("element_index"),
        F.lit(None).cast("string").alias("tweet_id"),
        F.when(F.col("http_status") != 200, "http_status")
        .when(F.col("page").isNull(), "invalid_json")
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    el = F.col("element")
    element_level = page_elements(pages).select(
        "page_id",
        F.col("element_index").cast("int").alias("element_index"),
        el["id"].alias("tweet_id"),
        F.when(el["id"].isNull(), "missing_id")
        .when(iso_to_utc(el["created_at"]).isNull(), "bad_created_at")
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    return page_level.unionByName(element_level)
