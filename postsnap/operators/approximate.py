"""Approximate reports: sketches that stay small however large the archive.

* distinct authors per language: HyperLogLog sketches (``hll_sketch_agg``),
  merged across partitions; exact while a sketch is still in its list or set
  mode (small counts), about 1.6% relative error at ``lg_k = 12``.
* like quantiles per author: Greenwald-Khanna summaries (``percentile_approx``)
  with a rank error of at most n / accuracy.
* top authors: mergeable Misra-Gries summaries of ``k`` counters per
  partition; a count is underestimated by at most N / k.
* stratified sample: a seeded hash decides each post independently, and the
  post with the smallest hash of each language is always kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import checkpoint_frame


def distinct_per_group(df: DataFrame, group: str, value: str, lg_k: int = 12) -> DataFrame:
    """Estimated number of distinct ``value`` per ``group`` (null its own group)."""
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("bigint").alias("estimate")
    )


def quantiles_per_group(
    df: DataFrame, group: str, value: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group``; each is a value of the group."""
    q = F.percentile_approx(F.col(value), list(qs), accuracy)
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(q.alias("_q"))


_SUMMARY = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("count", T.LongType()), T.StructField("total", T.LongType())]
)


def _misra_gries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for pdf in batches:
            keys = pdf["key"]
            total += len(keys)
            for key, n in keys.value_counts(dropna=False).items():
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from all, keep positives.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: n - cut for key, n in counters.items() if n > cut}
        keys = [None if (isinstance(x, float) and pd.isna(x)) else x for x in counters]
        yield pd.DataFrame(
            {"key": keys + [None], "count": list(counters.values()) + [0], "total": [0] * len(keys) + [total]}
        )

    return run


def heavy_hitters(df: DataFrame, key: str, min_share: float, k: int = 2000) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with estimated counts.

    Each partition streams its rows through a Misra-Gries summary of ``k``
    counters (memory bounded by ``k``, not by the partition). Summing the
    summaries by key gives estimates at most N / k below the true counts, so
    listing keys whose estimate reaches ``(min_share - 1/k) * N`` lists every
    key at ``min_share`` and none below ``min_share - 1/k``. Only the small
    summaries (at most ``k`` rows per partition) are shuffled; they are
    checkpointed once so the total N and the estimates come from one pass.
    """
    summaries = df.select(F.col(key).cast("string").alias("key")).mapInPandas(_misra_gries(k), _SUMMARY)
    summaries = checkpoint_frame(summaries)
    n = summaries.agg(F.sum("total")).first()[0] or 0
    merged = summaries.where(F.col("total") == 0).groupBy("key").agg(F.sum("count").alias("estimate"))
    threshold = (min_share - 1.0 / k) * n
    return merged.where(F.col("estimate") >= F.lit(threshold)).withColumnRenamed("key", key)


def stratified_sample(
    df: DataFrame, stratum: str, key: str, fraction: float, seed: int
) -> DataFrame:
    """A reproducible sample: each row kept with probability ``fraction`` in its stratum.

    The decision is a seeded hash of ``key``, so it depends on neither the
    partitioning nor the order of rows. The row with the smallest hash of
    each stratum is always kept, so no stratum (null included) is empty.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    scale = 1_000_000
    u = F.pmod(h, F.lit(scale))
    cols = df.columns
    hashed = df.withColumn("_h", h)
    chosen = hashed.where(u < F.lit(int(round(fraction * scale)))).select(*cols)
    firsts = hashed.groupBy(stratum).agg(F.min_by(F.struct(*cols), "_h").alias("_r")).select("_r.*")
    return chosen.unionByName(firsts).dropDuplicates([key])
