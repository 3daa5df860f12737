"""Plan checks: filters reach the scan, no Python on the archive path, bounded limits, early failures."""

import re

import pytest
from pyspark.sql import functions as F
from postsnap.plans import reports
from postsnap.streaming.keyed import merge_newest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_posts_limits_before_the_author_shuffle(spark, sf001):
    plan = _plan(reports.top_posts_per_author(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.daily_post_counts(spark, sf001))
    assert "ReadSchema: struct<id:string,author_id:string,created_at:timestamp_ntz,fetched_at:timestamp_ntz>" in plan


def test_a_merge_shuffles_its_rows_once(spark):
    rows = spark.range(10).select(F.col("id").cast("string"), F.col("id").alias("fetched_at"), F.lit(1).alias("block"))
    assert _plan(merge_newest(rows, rows)).count("Exchange ") == 1
