"""Sources: response pages against a plain-Python reading, the client path, archives."""

import datetime as dt
import json
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from postsnap.plans import payload_jobs
from postsnap.runtime import new_folder
from postsnap.schemas import POST
from postsnap.sources.archive import (
    json_post_quarantine,
    read_json_posts,
    read_posts_by_day,
    write_json_posts,
    write_posts_by_day,
)

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}(?::?\d{2})?)?$")


def py_time(text):
    """ISO-8601 text to a naive UTC datetime, or None (plain Python reading)."""
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    clock = m.group(2)
    frac = ""
    if "." in clock:
        clock, frac = clock.split(".")
    if clock.count(":") == 1:
        clock += ":00"
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)} {clock}")
    except ValueError:
        return None
    if frac:
        t = t.replace(microsecond=int(frac[:6].ljust(6, "0")))
    zone = m.group(3)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        t -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
    return t


@pytest.fixture(params=["sf0.01", "odd"])
def pages_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def python_pages(tables):
    rows = duckdb.sql(f"SELECT DISTINCT * FROM '{tables}/post_payloads.parquet'").fetchall()
    cols = ["page_id", "run_id", "request_id", "query", "pagination_token", "http_status", "received_at", "body"]
    out = []
    for r in rows:
        d = dict(zip(cols, r))
        text = bytes(d["body"]).decode("utf-8", "replace")
        try:
            page = json.loads(text)
        except ValueError:
            page = None
        d["page"] = page if isinstance(page, dict) else None
        out.append(d)
    return out


def test_read_response_pages_and_quarantine(spark, pages_dir):
    pages = python_pages(pages_dir)
    want_rows, want_q = [], []
    for p in pages:
        if p["http_status"] != 200:
            want_q.append((p["page_id"], None, None, "http_status"))
            continue
        if p["page"] is None:
            want_q.append((p["page_id"], None, None, "invalid_json"))
            continue
        users = {u.get("id"): u.get("username") for u in (p["page"].get("includes") or {}).get("users") or []}
        for i, el in enumerate(p["page"].get("data") or []):
            if el.get("id") is None:
                want_q.append((p["page_id"], i, None, "missing_id"))
                continue
            t = py_time(el.get("created_at"))
            if t is None:
                want_q.append((p["page_id"], i, el["id"], "bad_created_at"))
                continue
            pm = el.get("public_metrics") or {}
            want_rows.append((p["page_id"], p["request_id"], el["id"], el.get("text"), el.get("author_id"),
                              users.get(el.get("author_id")), pm.get("retweet_count"), pm.get("like_count"),
                              pm.get("reply_count"), pm.get("quote_count"), el.get("lang"), t))
    got = [tuple(r) for r in payload_jobs.read_response_pages(spark, pages_dir).collect()]
    assert sorted(got, key=repr) == sorted(want_rows, key=repr)
    got_q = [tuple(r) for r in payload_jobs.quarantine_bad_payloads(spark, pages_dir).collect()]
    assert sorted(got_q, key=repr) == sorted(want_q, key=repr)


def python_chains(pages):
    by_req = {}
    for p in pages:
        if p["http_status"] == 200 and p["page"] is not None:
            by_req.setdefault(p["request_id"], []).append(p)
    out = {}
    for rid, ps in by_req.items():
        ps.sort(key=lambda p: p["page_id"])
        pos, cur, step, complete = {}, None, 1, False
        firsts = [p for p in ps if p["pagination_token"] is None]
        cur = firsts[0] if firsts else None
        while cur is not None and cur["page_id"] not in pos:
            pos[cur["page_id"]] = step
            tok = (cur["page"].get("meta") or {}).get("next_token")
            if tok is None:
                complete = True
                break
            nxt = [p for p in ps if p["pagination_token"] == tok and p["page_id"] not in pos]
            cur = nxt[0] if nxt else None
            step += 1
        for p in ps:
            out[p["page_id"]] = (rid, p["page_id"], pos.get(p["page_id"]), complete)
    return out


def test_page_chain_order_and_fetch_audit(spark, pages_dir):
    pages = python_pages(pages_dir)
    want = python_chains(pages)
    got = {r.page_id: tuple(r) for r in payload_jobs.page_chain_order(spark, pages_dir).collect()}
    assert got == want
    audit = {r.request_id: r for r in payload_jobs.client_fetch_audit(spark, pages_dir).collect()}
    for rid in {p["request_id"] for p in pages}:
        mine = [p for p in pages if p["request_id"] == rid]
        ok = [p for p in mine if p["http_status"] == 200]
        r = audit[rid]
        assert r.pages == len(ok)
        assert r.throttled == sum(p["http_status"] == 429 for p in mine)
        assert r.unreadable == sum(p["page"] is None for p in ok)
        assert r.posts == sum(sum(1 for e in (p["page"].get("data") or []) if e.get("id") is not None)
                              for p in ok if p["page"] is not None)
        chain = [v for v in want.values() if v[0] == rid]
        assert r.complete == (bool(chain) and chain[0][3])


class RecordingClient:
    """An in-process search client over a fixed list of made-up posts."""

    created = 0

    def __init__(self, posts):
        self.posts = posts
        self.closed = False

    def search(self, query, start, end):
        handle = query.split(":", 1)[1]
        for p in self.posts:
            if p["username"].lower() == handle and start <= p["created_at"] < end:
                yield p


def test_json_archive_round_trip(spark, sf001):
    posts = spark.read.schema(POST).parquet(f"{sf001}/posts.parquet")
    folder = new_folder(spark, "json")
    write_json_posts(posts, folder)
    back = read_json_posts(spark, folder)
    assert json_post_quarantine(spark, folder).count() == 0
    assert back.exceptAll(posts).count() == 0 and posts.exceptAll(back).count() == 0
    # Made-up broken lines for the quarantine.
    bad = new_folder(spark, "json-bad")
    spark.createDataFrame([('{"id": "1", "like_count": "many"}',), ("{not json",),
                           ('{"id": "2", "created_at": "yesterday"}',)], "value string").write.text(bad)
    reasons = sorted(r.reason for r in json_post_quarantine(spark, bad).collect())
    assert reasons == ["invalid_json", "wrong_type", "wrong_type"]
    assert read_json_posts(spark, bad).count() == 0


def test_partitioned_archive_rewrite_replaces_only_written_dates(spark, sf001):
    posts = spark.read.schema(POST).parquet(f"{sf001}/posts.parquet")
    folder = new_folder(spark, "by-day")
    write_posts_by_day(posts, folder)
    day = posts.where(F.to_date("created_at") == F.lit("2026-10-01").cast("date"))
    write_posts_by_day(day.limit(3), folder, replace_dates=True)
    back = read_posts_by_day(spark, folder)
    assert back.where("created_date = DATE'2026-10-01'").count() == 3
    assert back.where("created_date <> DATE'2026-10-01' OR created_date IS NULL").count() == posts.count() - day.count()
    plan = back.where("created_date = DATE'2026-10-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_snapshot_from_payloads_matches_python(spark, pages_dir):
    pages = python_pages(pages_dir)
    runs = {}
    for p in duckdb.sql(f"SELECT run_id FROM '{pages_dir}/post_payloads.parquet'").fetchall():
        runs[p[0]] = runs.get(p[0], 0) + 1
    run_id = sorted(runs, key=lambda r: (-runs[r], r))[0]
    as_of = duckdb.sql(f"SELECT max(as_of) FROM '{pages_dir}/handle_requests.parquet' WHERE run_id = {run_id}").fetchall()[0][0]
    best = {}
    for p in pages:
        if p["run_id"] != run_id or p["http_status"] != 200 or p["page"] is None:
            continue
        for el in p["page"].get("data") or []:
            t = py_time(el.get("created_at"))
            if el.get("id") is None or t is None or not (as_of - dt.timedelta(days=7) <= t < as_of):
                continue
            key = (p["received_at"], p["page_id"])
            if el["id"] not in best or key > best[el["id"]][0]:
                pm = el.get("public_metrics") or {}
                best[el["id"]] = (key, (el["id"], el.get("text"), el.get("author_id"),
                                        pm.get("retweet_count") or 0, pm.get("like_count") or 0,
                                        pm.get("reply_count") or 0, pm.get("quote_count") or 0,
                                        el.get("lang"), t.replace(microsecond=0)))
    want = sorted((v for _, v in best.values()), key=repr)
    got = sorted((tuple(r) for r in payload_jobs.recent_snapshot_from_payloads(spark, pages_dir).collect()), key=repr)
    assert got == want and len(got) > 0


def test_streamed_pages_equal_batch_parse(spark, sf001):
    from postsnap.streaming.payloads import read_ingested, start_payload_ingest

    work = new_folder(spark, "ingest-test")
    feed = f"{work}/feed"
    payloads = spark.read.parquet(f"{sf001}/post_payloads.parquet")
    # Deliver every page twice, in two batches, to check the page_id dedup.
    payloads.coalesce(1).write.parquet(f"{feed}/a")
    start_payload_ingest(spark, f"{feed}/*", f"{work}/out", f"{work}/cp", 1).awaitTermination()
    payloads.coalesce(1).write.parquet(f"{feed}/b")
    start_payload_ingest(spark, f"{feed}/*", f"{work}/out", f"{work}/cp", 1).awaitTermination()
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(read_ingested(spark, f"{work}/out")) == rows(payload_jobs.read_response_pages(spark, sf001))
    assert rows(read_ingested(spark, f"{work}/out", "quarantine")) == rows(
        payload_jobs.quarantine_bad_payloads(spark, sf001)
    )


class MarkingClient(RecordingClient):
    """Records each construction as a file, to count clients per task."""

    def __init__(self, posts, marks):
        super().__init__(posts)
        import uuid as _uuid

        open(os.path.join(marks, _uuid.uuid4().hex), "w").close()


def test_body_decoding_matches_python(spark, pages_dir):
    want = sorted(
        (pid, bytes(body).decode("utf-8", "replace"))
        for pid, body in duckdb.sql(f"SELECT page_id, body FROM '{pages_dir}/post_payloads.parquet'").fetchall()
    )
    got = sorted(tuple(r) for r in payload_jobs.text_utf8_normalize(spark, pages_dir).collect())
    assert got == want


def python_document_check(document):
    """The document checks in plain Python, first failure wins."""
    try:
        doc = json.loads(document)
    except ValueError:
        return "bad_json", False
    fields = doc.get("fields") if isinstance(doc, dict) else None
    if not isinstance(fields, list) or not all(
        isinstance(f, dict) and isinstance(f.get("name"), str) and isinstance(f.get("type"), str) for f in fields
    ):
        return "bad_json", False
    names = [f["name"].lower() for f in fields]
    if len(set(names)) < len(names):
        return "duplicate_field", False
    if any(f["type"].upper() not in ("STRING", "INTEGER", "DATETIME") for f in fields):
        return "unknown_type", False
    if any(f.get("mode") is not None and f["mode"].upper() not in ("NULLABLE", "REQUIRED") for f in fields):
        return "unknown_mode", False
    sink = {"tweet_id": "STRING", "tweet": "STRING", "author_id": "STRING", "retweet_count": "INTEGER",
            "like_count": "INTEGER", "reply_count": "INTEGER", "quote_count": "INTEGER", "lang": "STRING",
            "created_at": "DATETIME"}
    by_name = {f["name"].lower(): f for f in fields}
    fits = all(n in by_name and by_name[n]["type"].upper() == t for n, t in sink.items()) and all(
        f["name"].lower() in sink or (f.get("mode") or "NULLABLE").upper() == "NULLABLE" for f in fields
    )
    return None, fits


def test_schema_documents_match_python(spark, sf001):
    from postsnap.plans.sink_jobs import validate_schema_documents

    docs = duckdb.sql(f"SELECT schema_id, document FROM '{sf001}/sink_schemas.parquet'").fetchall()
    want = {sid: python_document_check(doc) for sid, doc in docs}
    got = {r.schema_id: (r.reason, r.fits) for r in validate_schema_documents(spark, sf001).collect()}
    assert got == want


def test_good_posts_beside_a_broken_element_are_kept(spark):
    # Bodies made up for the test.
    from postsnap.sources.payloads import page_posts, page_quarantine

    time = "2024-01-11T00:00:00.000Z"
    bodies = [
        f'{{"data":[5,{{"id":"2","created_at":"{time}"}},"x",null,{{"id":"3","created_at":"{time}\\n"}}]}}',
        "{'data':[]}",
        f'{{"data":[{{"id":"4","created_at":"2024-01-11T00:00:00+99:99"}},{{"id":"5","created_at":"{time}"}}]}}',
        # Text that reads like an element is none.
        json.dumps({"data": [json.dumps({"id": "6", "created_at": time}), {"id": "7", "created_at": time}]}),
        '{"data":[]}]',
        '{"data":[]},{"data":[]}',
    ]
    rows = [(i, 1, 1, "q", None, 200, None, bytearray(b.encode())) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(
        rows,
        "page_id long, run_id long, request_id long, query string, pagination_token string, http_status int, "
        "received_at timestamp_ntz, body binary",
    )
    assert sorted(r.tweet_id for r in page_posts(pages).collect()) == ["2", "5", "7"]
    bad = {(r.page_id, r.element_index, r.reason) for r in page_quarantine(pages).collect()}
    assert bad == {
        (0, 0, "missing_id"), (0, 2, "missing_id"), (0, 3, "missing_id"), (0, 4, "bad_created_at"),
        (1, None, "invalid_json"), (2, 0, "bad_created_at"), (3, 0, "missing_id"),
        (4, None, "invalid_json"), (5, None, "invalid_json"),
    }


def test_a_page_that_lost_its_place_is_never_taken_up(spark):
    from postsnap.operators.pages import page_chains

    # Pages 2 and 3 both follow token a, and page 2 leads back to it.
    rows = [(1, 1, None, "a"), (1, 2, "a", "a"), (1, 3, "a", None)]
    pages = spark.createDataFrame(rows, "request_id long, page_id long, pagination_token string, next_token string")
    found = [(r.page_id, r.position, r.complete) for r in page_chains(pages).orderBy("page_id").collect()]
    assert found == [(1, 1, False), (2, 2, False), (3, None, False)]
