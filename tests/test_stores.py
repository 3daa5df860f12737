"""Stores of many tables, purges, appended archives and strict archive lines."""

import datetime as dt
import json
import re
import uuid
from collections import Counter

import pytest

from postsnap.plans import archive_jobs, payload_jobs
from postsnap.runtime import new_folder
from postsnap.schemas import COUNT_COLUMNS, POST, POST_COLUMNS, SINK, SINK_COLUMNS
from postsnap.sources.archive import add_posts, parse_post_lines, read_posts
from .test_sources import py_time, python_pages

T0 = dt.datetime(2026, 11, 1, 12, 0, 0, 5)


def sink_row(i, author="1", table="a"):
    return (str(i), "x", author, 1, 2, 3, 4, "en", T0.replace(microsecond=0), table)


def sink_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SINK.fields) + ", sink_table string")


def rows_of(frame):
    return Counter(map(tuple, frame.select("sink_table", *SINK_COLUMNS).collect()))


@pytest.fixture
def namespace(spark):
    name = f"stores_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def sizes(spark, archive, tables):
    return {"archive": spark.table(archive).count(), **{name: spark.table(t).count() for name, t in tables.items()}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_are_added_to_the_archive_once(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    archive = new_folder(spark, "archive")
    posts = read_posts(spark, f"{tables}/posts.parquet")
    posts.write.parquet(archive)
    pages = spark.read.parquet(f"{tables}/post_payloads.parquet")
    new = set()
    for page in python_pages(tables):
        if page["http_status"] != 200 or page["page"] is None:
            continue
        users = {u.get("id"): u.get("username") for u in (page["page"].get("includes") or {}).get("users") or []}
        for post in page["page"].get("data") or []:
            created, counts = py_time(post.get("created_at")), post.get("public_metrics") or {}
            if post.get("id") is not None and created:
                row = {**post, "created_at": created, "fetched_at": page["received_at"], "username": users.get(post.get("author_id"))}
                row |= {c: counts.get(c) for c in COUNT_COLUMNS}
                new.add(tuple(row.get(c) for c in POST_COLUMNS))
    expected = Counter(map(tuple, posts.collect()))
    expected.update(new - set(expected))
    for attempt in ("first", "second"):
        payload_jobs.add_pages_to_archive(spark, pages, archive, f"{archive}-{attempt}")
        assert Counter(map(tuple, read_posts(spark, archive).collect())) == expected
    quarantined = spark.read.parquet(f"{archive}-first")
    assert quarantined.count() == payload_jobs.quarantine_bad_payloads(spark, tables).count()


def test_equal_rows_are_added_once_with_nulls_equal(spark):
    archive = new_folder(spark, "archive")
    row = ("1", None, "7", None, None, 1, 1, 1, T0, None, T0)
    spark.createDataFrame([row, row], POST).write.parquet(archive)
    changed = [("1", "", *row[2:]), ("1", "", *row[2:]), row, ("2", *row[1:])]
    add_posts(spark, archive, spark.createDataFrame(changed, POST))
    found = Counter(map(tuple, read_posts(spark, archive).collect()))
    assert found == Counter([row, row, changed[0], changed[3]])


def reason_by_python(line):
    """Why a line is no archived post, or None."""

    def refuse(constant):
        raise ValueError(constant)

    try:
        post = json.loads(line, parse_constant=refuse)
    except ValueError:
        return "invalid_json"
    if not isinstance(post, dict):
        return "invalid_json"
    for name, value in post.items():
        if value is None or name not in POST_COLUMNS:
            continue
        if name in COUNT_COLUMNS:
            fits = type(value) is int and -(2**31) <= value < 2**31
        else:
            fits = isinstance(value, str)
            if fits and name.endswith("_at"):
                shape = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
                fits = re.fullmatch(shape, value, re.ASCII) is not None and py_time(value) is not None
        if not fits:
            return "wrong_type"
    return None


# Lines made up for the test.
LINES = [
    '{"id": "1", "like_count": 5}', ' {"id": null, "other": [1, {"a": 2}]}\r', "{}", "", " ", "null", "[]", '"id"', "{'id': '1'}",
    '{"id": "1"},', '{"id": "1"}]', '{"id": "1"}],[{"id": "2"}', '{"id": "1"} {"id": "2"}', '{"id": "1"', '{"id": NaN}',
    '{"id": 1}', '{"id": true}', '{"text": {"a": 1, "a": 2}}', '{"text": ["x"]}', '{"text": "{}"}', '{"text": "\\ud83d\\ude00\\n"}',
    '{"like_count": "5"}', '{"like_count": 5.0}', '{"like_count": 5e0}', '{"like_count": -2147483648}', '{"like_count": 2147483648}',
    '{"like_count": 99999999999999999999}', '{"like_count": 007}', '{"like_count": false}', '{"created_at": 2026}',
    *('{"created_at": "%s"}' % t for t in (
        "2026", "2026-11-01", "2026-11-01T10:00", "2026-11-01T10:00:00", "2026-11-01 10:00:00.5Z", "2026-02-30T10:00:00",
        "2026-11-01T24:00:00", "2026-11-01T10:00:00+02:00", "2026-11-01T10:00:00+0200", "2026-11-01T10:00:00 ", "yesterday", "",
    )),
]


def test_archive_lines_are_judged_like_python(spark):
    frame = spark.createDataFrame([(line,) for line in LINES], "line string")
    found = {r.line: r for r in parse_post_lines(frame).collect()}
    assert {line: r.reason for line, r in found.items()} == {line: reason_by_python(line) for line in LINES}
    assert found['{"created_at": "2026-11-01T10:00:00+02:00"}'].created_at == dt.datetime(2026, 11, 1, 8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_archive_quarantine_lists_every_bad_line(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines = spark.read.parquet(f"{tables}/posts_json.parquet").collect()
    expected = sorted((r.line_id, r.file, r.line_no, reason_by_python(r.line)) for r in lines if reason_by_python(r.line))
    assert sorted(map(tuple, archive_jobs.json_archive_quarantine(spark, tables).collect())) == expected
