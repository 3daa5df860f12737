"""Jobs over raw search response pages (the client path).

Each job is a function of ``(spark, tables_dir)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.datetimes import truncate_to_seconds
from ..functions.text import utf8_text
from ..operators.filters import created_within
from ..operators.pages import page_chains
from ..operators.schema_docs import document_struct, parse_document
from ..runtime import checkpoint_frame, new_folder
from ..schemas import COUNT_COLUMNS, SINK
from ..sinks.staging import read_staged, stage
from ..sinks.tables import create_if_needed, replace_rows
from ..sources.archive import add_posts
from ..sources.payloads import PAGE_ROW_COLUMNS, decoded_pages, page_posts, page_quarantine, posts_of_pages, quarantine_of_pages
from . import inputs

_log = logging.getLogger(__name__)


def text_utf8_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw response body decoded as UTF-8, malformed bytes as U+FFFD."""
    pages = inputs.table(spark, tables_dir, "post_payloads")
    return pages.select("page_id", utf8_text(F.col("body")).alias("body_text"))


def read_response_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post element of every readable page as a typed post row.

    All others are written to a new folder under the work root; its path is logged.
    """
    payloads, folder = inputs.table(spark, tables_dir, "post_payloads"), new_folder(spark, "page-quarantine")
    page_quarantine(payloads).write.parquet(folder)
    _log.info("pages and elements without a post written to %s", folder)
    return page_posts(payloads).select(*PAGE_ROW_COLUMNS)


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and elements that cannot become post rows, with their reason."""
    return page_quarantine(inputs.table(spark, tables_dir, "post_payloads"))


def add_pages_to_archive(spark: SparkSession, payloads: DataFrame, archive: str, quarantine: str) -> None:
    """Add the posts on response pages to the post archive at ``archive``, fetched when their page was received.

    Pages and elements that give no post are written to the new folder
    ``quarantine``, with page_id and reason. The same pages can be added again.
    """
    pages = decoded_pages(payloads)
    quarantine_of_pages(pages).write.parquet(quarantine)
    rows = posts_of_pages(pages).withColumns({c: F.col(c).try_cast("int") for c in COUNT_COLUMNS})
    add_posts(spark, archive, rows.withColumnsRenamed({"tweet_id": "id", "received_at": "fetched_at"}))


def _readable(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = decoded_pages(inputs.table(spark, tables_dir, "post_payloads"))
    return pages.where((F.col("http_status") == 200) & F.col("page").isNotNull()).select(
        "request_id", "page_id", "pagination_token", F.col("page")["meta"]["next_token"].alias("next_token")
    )


def page_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable page's place in its fetch's pagination chain."""
    return page_chains(_readable(spark, tables_dir))


def client_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch: pages, throttled and unreadable pages, posts returned, completeness.

    Bodies are decoded and parsed once into a narrow per-page summary
    (checkpointed), from which both the counts and the pagination chains are
    computed.
    """
    pages = decoded_pages(inputs.table(spark, tables_dir, "post_payloads"))
    posts_on_page = F.size(F.filter("elements", lambda e: e["id"].isNotNull()))
    summary = checkpoint_frame(
        pages.select(
            "request_id", "run_id", "page_id", "http_status", "pagination_token",
            F.col("page")["meta"]["next_token"].alias("next_token"),
            F.col("page").isNotNull().alias("readable"),
            posts_on_page.alias("posts_on_page"),
        )
    )
    ok = F.col("http_status") == 200
    per_request = summary.groupBy("request_id").agg(
        F.max("run_id").alias("run_id"),
        F.count(F.when(ok, 1)).alias("pages"),
        F.count(F.when(F.col("http_status") == 429, 1)).alias("throttled"),
        F.count(F.when(ok & ~F.col("readable"), 1)).alias("unreadable"),
        F.sum(F.when(ok & F.col("readable"), F.col("posts_on_page")).otherwise(0)).cast("bigint").alias("posts"),
    )
    readable = summary.where(ok & F.col("readable"))
    complete = page_chains(readable).groupBy("request_id").agg(F.max("complete").alias("complete"))
    return per_request.join(complete, "request_id", "left").select(
        "request_id", "run_id",
        F.col("pages").cast("bigint").alias("pages"),
        F.col("throttled").cast("bigint").alias("throttled"),
        F.col("unreadable").cast("bigint").alias("unreadable"),
        "posts",
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


def newest_copies(rows: DataFrame) -> DataFrame:
    """One row per tweet_id: the copy from the page received last, then larger page_id."""
    w = Window.partitionBy("tweet_id").orderBy(F.desc("received_at"), F.desc("page_id"))
    return rows.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def payload_snapshot_rows(payloads: DataFrame, as_of) -> DataFrame:
    """Sink rows of a run from its response pages: window, newest copy per post."""
    rows = created_within(page_posts(payloads), as_of)
    chosen = newest_copies(rows)
    return chosen.select(
        "tweet_id",
        F.col("text").alias("tweet"),
        "author_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        "lang",
        truncate_to_seconds(F.col("created_at")).alias("created_at"),
    )


def recent_snapshot_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sink table of the run with the most pages from its response pages."""
    payloads = inputs.table(spark, tables_dir, "post_payloads")
    run_id = inputs.busiest_run(payloads)
    requests = inputs.table(spark, tables_dir, "handle_requests")
    as_of = inputs.run_clock(requests, run_id)
    first = requests.where(F.col("run_id") == run_id).select("sink_table", "staging_dir", "schema_id").first()
    namespace, root = inputs.fresh_namespace(spark, "payload-snapshot")
    fields = parse_document(spark, inputs.sink_schema_document(spark, tables_dir, first.schema_id))
    schema = document_struct(fields)
    run_pages = payloads.where(F.col("run_id") == run_id)
    page_quarantine(run_pages).write.parquet(f"{root}/quarantine")
    staging = f"{root}/{first.staging_dir.strip('/')}"
    stage(payload_snapshot_rows(run_pages, as_of).select(*SINK.fieldNames()), staging)
    table = inputs.sink_table_name(first.sink_table, namespace)
    create_if_needed(spark, table, schema, f"{root}/tables/{first.sink_table}")
    replace_rows(spark, table, read_staged(spark, staging, SINK))
    return spark.table(table)
