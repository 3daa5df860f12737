"""Deletion of authors' posts from the archive and all sink tables, with a log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import checkpoint_frame
from ..schemas import SINK
from .table_sets import read_tables, write_tables
from .tables import point_to

ARCHIVE = "archive"
LOG = "store string, author_id string, tweet_id string, rows_deleted bigint"


def purge_authors(
    spark: SparkSession, authors: DataFrame, archive: str, tables: dict[str, str], root: str, log: str
) -> DataFrame:
    """Delete every row by one of ``authors`` (column ``author_id``) from all stores; return the log.

    ``archive`` is the catalog table of archived posts, ``tables`` names the
    catalog table of each sink table. The log has one row per ``store``
    ('archive' or the sink table's name), ``author_id`` and ``tweet_id``, with
    ``rows_deleted``; it is written to the new folder ``log``.

    Only stores with such rows are rewritten, and all of them are written to
    new folders under ``root`` before the first one is switched over. If a
    rewrite fails, every store is as before. If a switch fails, the stores
    switched before it are logged and the others keep their rows; another
    purge then deletes the rest. Rows without an author stay.
    """
    authors = checkpoint_frame(authors.select("author_id").distinct())
    posts, loaded = spark.table(archive), read_tables(spark, tables, SINK)
    stored = posts.select(F.lit(ARCHIVE).alias("store"), "author_id", F.col("id").alias("tweet_id")).unionByName(
        loaded.select(F.col("sink_table").alias("store"), "author_id", "tweet_id")
    )
    found = stored.join(authors, "author_id", "left_semi").groupBy("store", "author_id", "tweet_id")
    found = checkpoint_frame(found.agg(F.count("*").alias("rows_deleted")))
    affected = {r.store for r in found.select("store").distinct().collect()}

    folders = {}
    if sinks := [name for name in tables if name in affected]:
        folders = write_tables(loaded.join(authors, "author_id", "left_anti"), sinks, root)
    if ARCHIVE in affected:
        folders[ARCHIVE] = f"{root}/v-{uuid.uuid4().hex[:12]}"
        posts.join(authors, "author_id", "left_anti").select(*posts.columns).write.parquet(folders[ARCHIVE])

    done: list[tuple[str]] = []
    try:
        for store, folder in folders.items():
            point_to(spark, archive if store == ARCHIVE else tables[store], folder)
            done.append((store,))
    finally:
        purged = found.join(spark.createDataFrame(done, "store string"), "store", "left_semi")
        purged.select("store", "author_id", "tweet_id", "rows_deleted").write.parquet(log)
    return spark.read.schema(LOG).parquet(log)
