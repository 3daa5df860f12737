"""Property tests: printing then parsing load text, UTF-8 repair, client vs archive."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsnap.functions.datetimes import format_unpadded, parse_load_text
from postsnap.functions.text import utf8_text

times = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(times, min_size=1, max_size=40))
def test_print_then_parse_is_truncation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = [r.b for r in df.select(parse_load_text(format_unpadded(F.col("t"))).alias("b")).collect()]
    assert got == [v.replace(microsecond=0) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=40), min_size=1, max_size=40))
def test_utf8_repair_is_idempotent(spark, blobs):
    df = spark.createDataFrame([(b,) for b in blobs], "b binary")
    once = [r.s for r in df.select(utf8_text(F.col("b")).alias("s")).collect()]
    assert once == [b.decode("utf-8", "replace") for b in blobs]
    again = spark.createDataFrame([(s.encode("utf-8"),) for s in once], "b binary")
    assert [r.s for r in again.select(utf8_text(F.col("b")).alias("s")).collect()] == once


class ListClient:
    """A search client over a fixed list of made-up archived posts."""

    def __init__(self, rows):
        self.rows = rows

    def search(self, query, start, end):
        handle = query.split(":", 1)[1]
        best = {}
        for r in self.rows:
            if r["username"] and r["username"].lower() == handle and r["created_at"] and start <= r["created_at"] < end:
                if r["id"] not in best or r["fetched_at"] > best[r["id"]]["fetched_at"]:
                    best[r["id"]] = r
        for r in best.values():
            yield {k: v for k, v in r.items() if k != "fetched_at"}
