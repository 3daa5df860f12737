"""Operators on small rows built here, including nulls, repeats and boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postsnap.operators.compare import compare_records
from postsnap.operators.filters import by_handles, created_within
from postsnap.operators.schema_docs import (
    SchemaDocumentError,
    apply_schema,
    parse_document,
    validate_documents,
)
from postsnap.operators.versions import latest_versions
from postsnap.schemas import POST, SINK_COLUMNS

AS_OF = "2024-01-12 00:00:00"
T0 = dt.datetime(2024, 1, 12)


def post(pid, user="user_7", created=T0 - dt.timedelta(days=1), fetched=T0, likes=1, text="hi"):
    return (pid, text, "7", user, 0, likes, 0, 0, created, "en", fetched)


def test_window_bounds(spark):
    rows = [
        post("1", created=T0 - dt.timedelta(days=7)),
        post("2", created=T0 - dt.timedelta(days=7, microseconds=1)),
        post("3", created=T0),
        post("4", created=None),
        post("5", created=T0 - dt.timedelta(microseconds=1)),
    ]
    df = spark.createDataFrame(rows, POST)
    assert sorted(r.id for r in created_within(df, AS_OF).collect()) == ["1", "5"]


def test_author_match_whole_name_any_case(spark):
    rows = [post("1", "User_7"), post("2", "user_70"), post("3", None), post("4", "user_7"), post("4", "user_7")]
    handles = spark.createDataFrame([("user_7",), ("USER_7",), (None,)], "handle string")
    got = sorted(r.id for r in by_handles(spark.createDataFrame(rows, POST), handles).collect())
    assert got == ["1", "4", "4"]


def test_latest_versions_newer_null_wins(spark):
    rows = [post("1", likes=1, fetched=T0), post("1", likes=None, fetched=T0 + dt.timedelta(hours=1)),
            post("1", likes=None, fetched=T0 + dt.timedelta(hours=1)), post("2", likes=5)]
    out = latest_versions(spark.createDataFrame(rows, POST)).collect()
    assert sorted((r.id, r.like_count) for r in out) == [("1", None), ("2", 5)]
    again = latest_versions(latest_versions(spark.createDataFrame(rows, POST)))
    assert again.count() == 2


def test_compare_records_multiset_laws(spark):
    cols = "a string, b string"
    left = spark.createDataFrame([("x", None), ("x", None), ("y", "1"), (None, "a")], cols)
    right = spark.createDataFrame([("x", None), ("y", "2"), ("a", None)], cols)
    got = sorted(compare_records(left, right).collect(), key=repr)
    want = sorted(
        [("x", None, "left"), ("y", "1", "left"), (None, "a", "left"), ("y", "2", "right"), ("a", None, "right")],
        key=repr,
    )
    assert [tuple(r) for r in got] == [tuple(w) for w in want]
    assert compare_records(left, left).count() == 0
    swapped = {tuple(r)[:2] + ({"left": "right", "right": "left"}[r.side],) for r in compare_records(right, left).collect()}
    assert swapped == {tuple(w) for w in want}


DOC = (
    '{"fields": [' + ", ".join(
        f'{{"name": "{n}", "type": "{t}", "mode": "NULLABLE"}}'
        for n, t in [("tweet_id", "STRING"), ("tweet", "STRING"), ("author_id", "STRING"),
                     ("retweet_count", "INTEGER"), ("like_count", "INTEGER"), ("reply_count", "INTEGER"),
                     ("quote_count", "INTEGER"), ("lang", "STRING"), ("created_at", "DATETIME")]
    ) + "]}"
)


def test_apply_schema_by_name_and_strict(spark):
    fields = parse_document(spark, DOC)
    rows = spark.createDataFrame(
        [("2021-5-3 4:5:6", "en", "0", "1", "2", "3", "7", "t", "1")],
        "created_at string, lang string, quote_count string, reply_count string, like_count string, "
        "retweet_count string, author_id string, tweet string, tweet_id string",
    )
    out = apply_schema(rows, fields)
    assert out.columns == SINK_COLUMNS
    r = out.first()
    assert r.like_count == 2 and r.created_at == dt.datetime(2021, 5, 3, 4, 5, 6)
    bad = rows.withColumn("like_count", F.lit("n/a"))
    with pytest.raises(Exception):
        apply_schema(bad, fields).collect()
    with pytest.raises(SchemaDocumentError):
        apply_schema(rows.withColumn("extra", F.lit(1)), fields)
    missing = apply_schema(rows.drop("lang"), fields).first()
    assert missing.lang is None


@pytest.mark.parametrize(
    "doc,reason",
    [
        ('{"fields": [{"name": "a", "type": "GEOGRAPHY"}]}', "unknown_type"),
        ('{"fields": [{"name": "a", "type": "STRING", "mode": "REPEATED"}]}', "unknown_mode"),
        ('{"fields": [{"name": "a", "type": "STRING"}, {"name": "A", "type": "STRING"}]}', "duplicate_field"),
        ('{"fields": [{"name": "a", "type": "STRING"', "bad_json"),
        ('{"fields": [{"name": "a", "type": "STRING"}]} x', "bad_json"),
        ('[1, 2]', "bad_json"),
        ('{"fields": [{"name": 1, "type": "STRING"}]}', "bad_json"),
        ('{"fields": [{"name": "a"}]}', "bad_json"),
    ],
)
def test_document_checks(spark, doc, reason):
    df = spark.createDataFrame([(1, doc)], "schema_id long, document string")
    r = validate_documents(df).first()
    assert r.reason == reason and r.fits is False
    with pytest.raises(SchemaDocumentError):
        parse_document(spark, doc)


def test_document_fits(spark):
    lower = DOC.lower().replace('"nullable"', '"NULLABLE"')
    extra = DOC.replace("]}", ', {"name": "source", "type": "STRING"}]}')
    required_extra = DOC.replace("]}", ', {"name": "source", "type": "STRING", "mode": "REQUIRED"}]}')
    short = DOC.replace(', {"name": "lang", "type": "STRING", "mode": "NULLABLE"}', "")
    ts = DOC.replace('"DATETIME"', '"TIMESTAMP"')
    df = spark.createDataFrame(
        [(1, DOC), (2, lower), (3, extra), (4, required_extra), (5, short), (6, ts)],
        "schema_id long, document string",
    )
    got = {r.schema_id: (r.reason, r.fits) for r in validate_documents(df).collect()}
    assert got == {1: (None, True), 2: (None, True), 3: (None, True), 4: (None, False),
                   5: (None, False), 6: ("unknown_type", False)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_values_raise_in_either_ansi_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        fields = parse_document(spark, DOC)
        for col, bad in (("like_count", "n/a"), ("like_count", "1.5"), ("created_at", "2021-2-30 0:0:0")):
            rows = spark.createDataFrame([("1", bad)], f"tweet_id string, {col} string")
            with pytest.raises(Exception):
                apply_schema(rows, fields).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
