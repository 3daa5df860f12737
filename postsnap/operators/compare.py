"""Multiset comparison of two tables of the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows on which two tables differ, as a multiset difference both ways.

    A row appearing m times on the left and n times on the right yields
    |m - n| copies tagged ``side`` 'left' (m > n) or 'right' (n > m). Nulls
    compare equal. Both inputs go through one aggregation keyed by all
    columns (partial-aggregated before the shuffle) instead of two
    ``exceptAll`` passes.
    """
    cols = left.columns
    signed = left.select(*cols, F.lit(1).alias("_n")).unionByName(
        right.select(*cols, F.lit(-1).alias("_n"))
    )
    diff = signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return diff.select(
        *cols,
        F.when(F.col("_n") > 0, "left").otherwise("right").alias("side"),
        F.explode(F.array_repeat(F.lit(1), F.abs(F.col("_n")).cast("int"))).alias("_copy"),
    ).drop("_copy")
