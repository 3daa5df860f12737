"""Exact duplicates found by sorting contents.

Rows are range-partitioned by their text's leading characters and digest, with
splitters that Spark samples; every partition is sorted externally, so equal
texts become neighbours and are compared in full. All of it runs on built-in
Spark functions.

A text shared by a large part of all rows would make one sorted run too long
for a task. Such texts are few (fewer than ``HOT_TEXTS`` can each hold more
than one in ``HOT_TEXTS`` of the rows), so a map-side aggregation by SHA-256
settles them first, and their rows are spread over the range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOT_TEXTS = 1000
LEADING_CHARS = 32


def mark_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per input row, telling which row of its group of equal texts stays.

    Returns ``row`` (a struct of all input columns, whatever their names),
    ``text_sha256``, ``keep_id`` (the id that stays), ``group_size`` and
    ``kept``. ``keep`` is "smallest" or "largest" and refers to the ids.

    A null text equals an empty one. A null id stays only when all ids of its
    group are null. Of repeated rows with the id that stays, exactly one is
    kept. An empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    extreme = F.min if keep == "smallest" else F.max
    row_id, text = F.col(f"row.`{id_column}`"), F.coalesce(F.col(f"row.`{text_column}`"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).withColumn("text_sha256", F.sha2(text, 256))

    hot = (
        rows.groupBy("text_sha256")
        .agg(F.count("*").alias("hot_size"), extreme(row_id).alias("hot_keep"))
        .where(F.col("hot_size") * HOT_TEXTS > docs.count())
    )
    rows = rows.join(F.broadcast(hot), "text_sha256", "left")

    # Rows with one id share a slice, so that only one of them is kept.
    slice_ = F.when(F.col("hot_size").isNotNull(), F.pmod(F.xxhash64(row_id), F.lit(HOT_TEXTS)))
    rows = rows.withColumns({"lead": F.substring(text, 1, LEADING_CHARS), "slice": F.coalesce(slice_, F.lit(0))})
    run = Window.partitionBy("lead", "text_sha256", "slice", text)
    order = row_id.asc_nulls_last() if keep == "smallest" else row_id.desc_nulls_last()
    return (
        rows.repartitionByRange("lead", "text_sha256", "slice")
        .withColumns(
            {
                "place": F.row_number().over(run.orderBy(order)),
                "keep_id": F.coalesce("hot_keep", extreme(row_id).over(run)),
                "group_size": F.coalesce("hot_size", F.count("*").over(run)),
            }
        )
        .select(
            "row",
            "text_sha256",
            "keep_id",
            "group_size",
            ((F.col("place") == 1) & row_id.eqNullSafe(F.col("keep_id"))).alias("kept"),
        )
    )


def drop_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest"
) -> DataFrame:
    """The input rows without those whose text another row that stays has."""
    return mark_duplicates(docs, id_column, text_column, keep).where("kept").select("row.*")
