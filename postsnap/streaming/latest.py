"""Stream: keep a table of the newest version of every archived post."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..schemas import POST
from .keyed import ensure_store, upsert_newest


def start_latest_versions(
    spark: SparkSession,
    archive_dir: str,
    table: str,
    root: str,
    checkpoint: str,
    max_files_per_batch: int = 16,
    available_now: bool = True,
    block_hours: int = 168,
    buckets: int = 1,
) -> StreamingQuery:
    """Read archive files as they arrive and upsert their newest versions into ``table``.

    Files are read with the declared post schema; progress (which files were
    processed) lives in ``checkpoint``, so a restarted query continues where
    the stopped one ended. Late rows older than the stored version and
    repeated rows change nothing. ``block_hours`` and ``buckets`` size the
    table's partitions (see ``keyed``).
    """
    ensure_store(spark, table, POST, root)
    stream = spark.readStream.schema(POST).option("maxFilesPerTrigger", max_files_per_batch).parquet(archive_dir)

    def apply(batch, batch_id: int) -> None:
        upsert_newest(batch.sparkSession, table, batch, batch_id, root,
                      block_hours=block_hours, buckets=buckets)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
