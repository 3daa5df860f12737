"""Reading the input tables of a deployment from one folder of Parquet files.

Each table is ``<tables_dir>/<name>.parquet``. Posts are read with the
declared post schema; the other tables keep the schema stored in their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import new_folder
from ..sources.archive import read_posts


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_posts(spark, table_path(tables_dir, "posts"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def busiest_run(requests: DataFrame) -> int:
    """The run with the most request rows (smaller run_id on a tie)."""
    row = (
        requests.groupBy("run_id")
        .count()
        .orderBy(F.desc("count"), F.asc("run_id"))
        .select("run_id")
        .first()
    )
    return int(row.run_id)


def run_clock(requests: DataFrame, run_id: int):
    """The ``as_of`` clock of one run (the same for all its rows)."""
    return requests.where(F.col("run_id") == run_id).select(F.max("as_of").alias("a")).first().a


def sink_schema_document(spark: SparkSession, tables_dir: str, schema_id: int = 1) -> str:
    row = table(spark, tables_dir, "sink_schemas").where(F.col("schema_id") == schema_id).first()
    return row.document


def sink_table_name(sink_table: str, namespace: str) -> str:
    """A catalog identifier for a sink table name such as ``wh.recent.posts_4``."""
    safe = "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in sink_table)
    return f"{namespace}.{safe}"


def fresh_namespace(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new catalog database and data folder for one invocation's tables."""
    name = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex[:10]}"
    root = new_folder(spark, purpose)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{root}/_db'")
    return name, root
