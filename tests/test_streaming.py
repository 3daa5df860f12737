"""Streaming jobs fed with small files built here, stopped and restarted."""

import datetime as dt


from postsnap.operators.versions import latest_versions
from postsnap.runtime import new_folder
from postsnap.schemas import POST
from postsnap.streaming.latest import start_latest_versions
from postsnap.streaming.snapshot import snapshot_rows, start_recent_snapshot
from postsnap.streaming.windowed import start_hourly_counts

T0 = dt.datetime(2024, 1, 11)
ID0 = 1745000000000000000


def rows(pid, fetched, likes, user="user_7", created=T0):
    return (str(pid), "hi", "7", user, 0, likes, 0, 0, created, "en", fetched)


def batches():
    def f(h):
        return T0 + dt.timedelta(hours=h)

    return [
        [rows(ID0 + 1, f(1), 1), rows(ID0 + 2, f(1), 1), rows(ID0 + 3, f(3), 9), rows(ID0 + 5, f(1), 1)],
        [rows(ID0 + 1, f(2), 2), rows(ID0 + 1, f(2), 2), rows(ID0 + 3, f(2), 5)],  # repeat, late older
        # Posts 2 and 5 leave.
        [rows(ID0 + 2, f(4), 3, user="someone_else"), rows(ID0 + 4, f(4), 1), rows(ID0 + 5, f(4), 1, created=f(-24 * 30))],
    ]


def _feed(spark, feed, i, data):
    spark.createDataFrame(data, POST).coalesce(1).write.parquet(f"{feed}/file-{i:03d}")


def test_latest_versions_stream_restart(spark):
    work = new_folder(spark, "stream-test")
    table = f"st_{abs(hash(work)) % 10**8}.latest"
    feed = f"{work}/feed"
    all_rows = []
    for i, b in enumerate(batches()):
        _feed(spark, feed, i, b)
        all_rows += b
        start_latest_versions(spark, f"{feed}/*", table, f"{work}/store", f"{work}/cp", 1,
                              block_hours=1, buckets=3).awaitTermination()
    got = sorted(tuple(r) for r in spark.table(table).drop("block").collect())
    want = sorted(tuple(r) for r in latest_versions(spark.createDataFrame(all_rows, POST)).collect())
    assert got == want


def test_snapshot_stream_removes_leavers(spark):
    work = new_folder(spark, "stream-test")
    table = f"ss_{abs(hash(work)) % 10**8}.snap"
    feed = f"{work}/feed"
    handles = spark.createDataFrame([("User_7",), ("bad handle",), (None,)], "handle string")
    for i, b in enumerate(batches()):
        _feed(spark, feed, i, b)
        start_recent_snapshot(spark, f"{feed}/*", handles, "2024-01-12 00:00:00", table, work,
                              f"{work}/cp", max_files_per_batch=1).awaitTermination()
    got = {r.tweet_id: r.like_count for r in snapshot_rows(spark, table).collect()}
    assert got == {str(ID0 + 1): 2, str(ID0 + 3): 9, str(ID0 + 4): 1}


def test_hourly_counts_drop_late_rows(spark):
    work = new_folder(spark, "stream-test")
    feed = f"{work}/feed"

    def h(x):
        return T0 + dt.timedelta(hours=x)

    _feed(spark, feed, 0, [rows(ID0 + i, h(5), 1, created=h(0) + dt.timedelta(minutes=i)) for i in (0, 1, 2, 2)])
    _feed(spark, feed, 1, [rows(ID0 + 10, h(9), 1, created=h(8)), rows(ID0 + 10, h(10), 2, created=h(8))])
    _feed(spark, feed, 2, [rows(ID0 + 12, h(20), 1, created=h(19))])
    out = f"{work}/out"
    start_hourly_counts(spark, f"{feed}/*", out, f"{work}/cp", "2 hours", 1).awaitTermination()
    # A row for an hour that was already emitted arrives after a restart.
    _feed(spark, feed, 3, [rows(ID0 + 11, h(21), 1, created=h(0) + dt.timedelta(minutes=30))])
    start_hourly_counts(spark, f"{feed}/*", out, f"{work}/cp", "2 hours", 1).awaitTermination()
    got = sorted((r.hour_start, r.posts) for r in spark.read.parquet(out).collect())
    assert got == [(h(0), 3), (h(8), 1)]
