"""How many texts a Python worker holds at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_ROWS = 1000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to ``BATCH_ROWS``; a smaller setting stays.

    Spark's default of 10,000 rows suits numbers. Whole documents in such
    batches would take hundreds of megabytes in every worker.
    """
    rows = int(spark.conf.get(SETTING))
    if not 0 < rows <= BATCH_ROWS:
        spark.conf.set(SETTING, BATCH_ROWS)
