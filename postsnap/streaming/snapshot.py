"""Stream: keep one run's recent-post snapshot current as archive files arrive.

Two keyed tables are maintained, both partitioned like ``keyed``:

* ``<table>_versions`` holds, per post id, the newest version's narrow
  columns (id, fetched_at, username, created_at). Neither the window nor the
  author filter is applied here, because a newer fetch may carry another time
  or handle (after a rename) and must then take the post out; keeping only
  four narrow columns keeps this state small.
* ``<table>`` holds the snapshot's sink rows (plus the ``fetched_at`` of
  the version they came from). For each block a batch touches, it is
  rebuilt from its current rows and the batch's rows, keeping exactly the
  posts whose newest version is in the snapshot, from that version.

The newest version of a snapshot post is always either in the current batch
or already in the snapshot, so no other data is read. An older row arriving
late never overwrites a newer one, and a post whose newer version leaves the
snapshot is removed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.handles import is_valid_handle
from ..operators.filters import by_handle_keys, created_within, handle_keys
from ..operators.projections import to_loaded_rows
from ..schemas import POST, SINK, SINK_COLUMNS
from .keyed import ensure_store, id_block, replace_blocks, upsert_newest

VERSION_COLUMNS = ["id", "fetched_at", "username", "created_at"]
VERSIONS = T.StructType([POST[c] for c in VERSION_COLUMNS])
SNAPSHOT_ROW = T.StructType(SINK.fields + [T.StructField("fetched_at", T.TimestampNTZType())])


def start_recent_snapshot(
    spark: SparkSession,
    archive_dir: str,
    handles: DataFrame,
    as_of: str | _dt.datetime,
    table: str,
    root: str,
    checkpoint: str,
    days: int = 7,
    max_files_per_batch: int = 16,
    available_now: bool = True,
    block_hours: int = 168,
    buckets: int = 1,
) -> StreamingQuery:
    """Start the stream; ``table`` receives the snapshot's sink rows keyed by tweet_id.

    ``handles`` is a DataFrame with a ``handle`` column; invalid handles are
    left out. It is joined, never collected.
    Read the snapshot with ``snapshot_rows(spark, table)``.
    """
    valid = handles.where(is_valid_handle(F.col("handle"))).select("handle")
    keys = handle_keys(valid)
    versions = f"{table}_versions"
    ensure_store(spark, versions, VERSIONS, f"{root}/versions")
    ensure_store(spark, table, SNAPSHOT_ROW, f"{root}/snapshot")
    stream = spark.readStream.schema(POST).option("maxFilesPerTrigger", max_files_per_batch).parquet(archive_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        blocks = upsert_newest(s, versions, batch.select(*VERSION_COLUMNS), batch_id, f"{root}/versions",
                               block_hours=block_hours, buckets=buckets)
        if not blocks:
            return
        newest = s.table(versions).where(F.col("block").isin(blocks))
        chosen = by_handle_keys(created_within(newest, as_of, days), keys).select(
            F.col("id").alias("tweet_id"), "fetched_at"
        )
        arriving = to_loaded_rows(created_within(batch, as_of, days), carry=("fetched_at",))
        current = s.table(table).where(F.col("block").isin(blocks)).select(*SNAPSHOT_ROW.fieldNames())
        pool = current.unionByName(arriving.select(*SNAPSHOT_ROW.fieldNames()))
        rows = (
            pool.join(chosen, ["tweet_id", "fetched_at"], "left_semi")
            .dropDuplicates(["tweet_id", "fetched_at"])
            .withColumn("block", id_block(F.col("tweet_id"), block_hours, buckets))
        )
        replace_blocks(s, table, rows, blocks, batch_id, f"{root}/snapshot")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def snapshot_rows(spark: SparkSession, table: str) -> DataFrame:
    """The snapshot's nine sink columns."""
    return spark.table(table).select(*SINK_COLUMNS)
