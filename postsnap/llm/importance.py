"""Selection of documents that read like a target collection, by importance resampling.

Two generative models of hashed n-grams, one of the target texts and one of
all raw texts, give every document the ratio of its probabilities. Sampling
without replacement in proportion to that ratio takes the documents with the
largest sum of log ratio and Gumbel noise (Gumbel top-k). The noise comes from
a hash of the id, so a repeated run draws the same sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsnap.llm.batches import limit_batches
from postsnap.runtime import checkpoint_frame

BUCKETS = 1 << 14
BLOCK = 1 << 18


def _ngrams(text: str | None) -> np.ndarray:
    """Counts of a text's hashed words and word pairs."""
    counts, words = np.zeros(BUCKETS, np.int64), (text or "").lower().encode("utf-8", "surrogatepass").split()
    for start in range(0, len(words), BLOCK):
        part = words[start : start + BLOCK + 1]
        hashes = np.fromiter(map(crc32, part), np.uint32, len(part))
        pairs = (hashes[:-1] * np.uint32(0x85EBCA6B) + hashes[1:]) * np.uint32(0x9E3779B1)
        for found in (hashes[:BLOCK], pairs):
            counts += np.bincount(found >> np.uint32(18), minlength=BUCKETS)
    return counts


def _totals(texts: DataFrame) -> np.ndarray:
    """Counts of all n-grams of a one-column table; tasks send sums, never texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += _ngrams(text.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    sums = np.zeros(BUCKETS)
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sums[r.bucket] = r.n
    return sums


def resample(
    docs: DataFrame, target: DataFrame, share: float, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``kept`` for every row of ``docs``.

    ``target`` has one column of texts. ``share`` of all rows that have words
    is kept, rounded to whole rows. The weight is the log ratio per n-gram
    summed over the document; null and blank texts have weight 0 and are never
    kept. Repeated rows have equal weights and noise, and are numbered apart.
    """
    limit_batches(docs.sparkSession)
    log = [np.log((n + 1) / (n + 1).sum()) for n in (_totals(target), _totals(docs.select(text_column)))]
    ratio = log[0] - log[1]

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        counts = (_ngrams(t.as_py()) for t in texts)
        return pa.array([float(c @ ratio) if c.any() else None for c in counts], pa.float64())

    uniform = (F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(id_column).alias("doc_id"), weight(text_column).alias("log_weight"), uniform.alias("u"))
    # Kept, because sorting reads the keys twice.
    keyed = checkpoint_frame(rows.withColumn("key", F.col("log_weight") - F.log(-F.log("u"))).drop("u"))
    ranged = keyed.repartitionByRange(F.desc_nulls_last("key"), "doc_id").withColumn("part", F.spark_partition_id())
    ranged = checkpoint_frame(ranged)

    # Partitions hold descending ranges of keys: some are kept whole, one in part.
    sizes = dict(ranged.groupBy("part").agg(F.count("key")).collect())
    left, last = round(share * sum(sizes.values())), -1
    for last in sorted(sizes):
        if sizes[last] > left:
            break
        left -= sizes[last]
    else:
        last += 1
    order = Window.partitionBy("part").orderBy(F.desc_nulls_last("key"), "doc_id")
    cut = ranged.where(F.col("part") == last).withColumn("place", F.row_number().over(order))
    chosen = ranged.where(F.col("part") != last).withColumn("kept", F.col("key").isNotNull() & (F.col("part") < last))
    chosen = chosen.unionByName(cut.withColumn("kept", F.col("key").isNotNull() & (F.col("place") <= left)).drop("place"))
    return chosen.select("doc_id", F.coalesce("log_weight", F.lit(0.0)).alias("log_weight"), "kept")
