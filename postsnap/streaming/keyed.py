"""A keyed table of newest post versions, upserted one micro-batch at a time.

The table is a catalog table partitioned by ``block``: a span of creation
time encoded in a post's time-ordered id (its top bits count milliseconds),
optionally split into hash buckets of the id, so a post always lands in the
same partition and a batch of new fetches touches only a few recent blocks.
The default span (a week, one bucket) suits small archives; a large archive
wants hour spans and several buckets so a touched block stays small. Upserting a batch merges it with the current rows
of just the touched blocks (newest ``fetched_at`` wins), writes those blocks
to a new folder named for the batch, and then points each touched partition
at its new folder. Each partition switch is a single catalog update; a
replayed batch merges the same rows again, which changes nothing, so a
restart from the streaming checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.versions import latest_versions
from ..runtime import spread_by

# A merge deals each block to so many tasks at most.
_PARTS = 16
# Bits below a time-ordered id's millisecond timestamp.
_ID_TIME_SHIFT = 22
_MS_PER_HOUR = 3_600_000


def id_block(id_col: Column, block_hours: int = 168, buckets: int = 1) -> Column:
    """Partition block of a post id: its creation-time span and hash bucket.

    A non-numeric id goes to block -1.
    """
    n = id_col.try_cast("bigint")
    span = F.floor(F.shiftright(n, _ID_TIME_SHIFT) / F.lit(block_hours * _MS_PER_HOUR))
    bucket = F.pmod(F.xxhash64(id_col), F.lit(buckets))
    return F.coalesce(span * F.lit(buckets) + bucket, F.lit(-1)).cast("bigint")


def _switch_partitions(spark: SparkSession, table: str, folder: str, blocks: list[int]) -> None:
    """Point each block's partition at ``folder/block=<b>`` (adding new ones at once)."""
    existing = {
        int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    new = [b for b in blocks if b not in existing]
    if new:
        specs = " ".join(f"PARTITION (block = {b}) LOCATION '{folder}/block={b}'" for b in new)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    for b in blocks:
        if b in existing:
            spark.sql(f"ALTER TABLE {table} PARTITION (block = {b}) SET LOCATION '{folder}/block={b}'")
    spark.sql(f"REFRESH TABLE {table}")


def ensure_store(spark: SparkSession, table: str, schema: T.StructType, root: str) -> None:
    """Create the keyed table (partitioned by ``block``) if it does not exist."""
    if spark.catalog.tableExists(table):
        return
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.rsplit('.', 1)[0]}`")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({cols}, block bigint) USING parquet "
        f"PARTITIONED BY (block) LOCATION '{root}/base'"
    )


def merge_newest(current: DataFrame, incoming: DataFrame, key: str = "id", order: str = "fetched_at") -> DataFrame:
    """The newest row of each key, sorted by ``block`` for the write.

    Rows are dealt by block and part, so that those of a key meet and are also in place
    for the write: one shuffle does both.
    """
    rows = current.unionByName(incoming).withColumn("_part", F.pmod(F.xxhash64(key), F.lit(_PARTS)))
    return latest_versions(rows.repartition("block", "_part"), ["block", "_part", key], order).drop("_part")


def upsert_newest(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    batch_id: int,
    root: str,
    key: str = "id",
    order: str = "fetched_at",
    block_hours: int = 168,
    buckets: int = 1,
) -> list[int]:
    """Merge ``rows`` into ``table`` keeping the newest row per key; return touched blocks."""
    cols = [f.name for f in spark.table(table).schema.fields if f.name != "block"]
    incoming = rows.select(*cols).withColumn("block", id_block(F.col(key), block_hours, buckets))
    blocks = [r.block for r in incoming.select("block").distinct().collect()]
    if not blocks:
        return []
    current = spark.table(table).where(F.col("block").isin(blocks))
    merged = merge_newest(current, incoming, key, order)
    folder = f"{root}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
    merged.write.partitionBy("block").parquet(folder)
    _switch_partitions(spark, table, folder, blocks)
    return blocks


def replace_blocks(
    spark: SparkSession, table: str, rows: DataFrame, blocks: list[int], batch_id: int, root: str
) -> None:
    """Replace the given blocks of ``table`` with ``rows`` (which hold a ``block`` column)."""
    if not blocks:
        return
    folder = f"{root}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
    cols = [f.name for f in spark.table(table).schema.fields]
    out = rows.select(*cols)
    written = sorted(r.block for r in out.select("block").distinct().collect())
    emptied = [b for b in blocks if b not in written]
    if emptied:
        # A touched block left with no rows loses its partition.
        specs = ", ".join(f"PARTITION (block = {b})" for b in emptied)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    if written:
        spread_by(out, ["block"]).write.partitionBy("block").parquet(folder)
        _switch_partitions(spark, table, folder, written)
    else:
        spark.sql(f"REFRESH TABLE {table}")
