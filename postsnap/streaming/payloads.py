"""Stream: ingest raw response pages into post rows and a quarantine, exactly once.

Pages are read as they arrive. A page_id seen in an earlier batch is dropped
(streaming deduplication on page_id, its state kept in the checkpoint; a
watermark on ``received_at`` bounds that state when ``dedup_horizon`` is
set). Each micro-batch writes its post rows and quarantine rows into folders
named for the batch id, replacing them if the batch is replayed after a
restart, so every page's rows appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.payloads import PAGE_ROW_COLUMNS, decoded_pages, posts_of_pages, quarantine_of_pages

PAYLOAD = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("pagination_token", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def start_payload_ingest(
    spark: SparkSession,
    pages_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_batch: int = 16,
    dedup_horizon: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; rows go to ``<out_dir>/posts``, rejects to ``<out_dir>/quarantine``."""
    stream = spark.readStream.schema(PAYLOAD).option("maxFilesPerTrigger", max_files_per_batch).parquet(pages_dir)
    if dedup_horizon:
        stream = stream.withWatermark("received_at", dedup_horizon).dropDuplicatesWithinWatermark(["page_id"])
    else:
        stream = stream.dropDuplicates(["page_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the decoded batch; keep it for the two writes.
        pages = decoded_pages(batch).persist()
        try:
            posts_of_pages(pages).select(*PAGE_ROW_COLUMNS).write.mode("overwrite").parquet(
                f"{out_dir}/posts/batch={batch_id}"
            )
            quarantine_of_pages(pages).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            pages.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str, part: str = "posts") -> DataFrame:
    """Rows the ingest has written so far (``posts`` or ``quarantine``)."""
    return spark.read.parquet(f"{out_dir}/{part}").drop("batch")
