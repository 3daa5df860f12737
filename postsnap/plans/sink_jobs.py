"""Jobs about the sink: schema documents.

Each job is a function of ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.schema_docs import validate_documents
from . import inputs


def validate_schema_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schema document: the first check it fails (or null) and whether it fits the sink."""
    return validate_documents(inputs.table(spark, tables_dir, "sink_schemas"))
