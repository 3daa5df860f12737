"""Stream: hourly post counts per author over event time, under a watermark.

Counts are grouped by author and one-hour tumbling windows of
``created_at``. With a watermark of ``lateness`` the query emits each hour
once, when the watermark passes its end (append mode), and drops rows that
arrive later than that; Spark keeps partial counts in its state store, so
the hot author's rows are pre-aggregated per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import POST

# Zone-less UTC times become instants (and back) by their offset from the epoch,
# so windows align to UTC hours whatever the session time zone.
def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _to_utc_ntz(instant):
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def start_hourly_counts(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str,
    checkpoint: str,
    lateness: str = "2 hours",
    max_files_per_batch: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the windowed count; closed hours are appended to ``out_dir`` as Parquet."""
    posts = spark.readStream.schema(POST).option("maxFilesPerTrigger", max_files_per_batch).parquet(archive_dir)
    counts = (
        posts.where(F.col("created_at").isNotNull())
        .withColumn("event_time", F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), F.col("created_at"))))
        .withWatermark("event_time", lateness)
        # A post comes back in later fetches; it counts once.
        .dropDuplicates(["author_id", "id", "event_time"])
        .groupBy("author_id", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(
            "author_id",
            _to_utc_ntz(F.col("w.start")).alias("hour_start"),
            _to_utc_ntz(F.col("w.end")).alias("hour_end"),
            "posts",
        )
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
