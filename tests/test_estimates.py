"""Sketch-based reports stay within their stated error of the exact answers."""

import math
import os

import duckdb
import pytest

from postsnap.plans import reports

LATEST = "(SELECT * FROM '{p}' QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_distinct_authors_per_lang(spark, tables):
    exact = dict(duckdb.sql(
        f"SELECT lang, count(DISTINCT author_id) FROM '{tables}/posts.parquet' GROUP BY lang").fetchall())
    got = {r.lang: r.authors for r in reports.approx_distinct_authors_per_lang(spark, tables).collect()}
    assert set(got) == set(exact)
    for lang, n in exact.items():
        if n < 100:
            assert got[lang] == n
        else:
            assert abs(got[lang] - n) <= 0.05 * n


def test_like_quantiles_ranks(spark, tables):
    rows = duckdb.sql(f"SELECT author_id, list(like_count ORDER BY like_count) FROM {LATEST.format(p=tables + '/posts.parquet')} "
                      "WHERE like_count IS NOT NULL GROUP BY 1").fetchall()
    exact = dict(rows)
    got = {r.author_id: r for r in reports.approx_like_quantiles(spark, tables).collect()}
    assert set(got) == set(exact)
    for a, values in exact.items():
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        r = got[a]
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert v in values[lo - 1:hi]


def test_top_authors_bounds(spark, tables):
    counts = dict(duckdb.sql(f"SELECT author_id, count(*) FROM {LATEST.format(p=tables + '/posts.parquet')} GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.author_id: r.posts for r in reports.approx_top_authors(spark, tables).collect()}
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.005 * n:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * n
    assert "1194462260331" in got


def test_sample_per_lang(spark, tables):
    sizes = dict(duckdb.sql(f"SELECT lang, count(*) FROM {LATEST.format(p=tables + '/posts.parquet')} GROUP BY 1").fetchall())
    s1 = reports.sample_posts_per_lang(spark, tables, seed=7)
    rows = s1.collect()
    assert len({r.id for r in rows}) == len(rows)
    per = {}
    for r in rows:
        per[r.lang] = per.get(r.lang, 0) + 1
    assert set(per) == set(sizes)
    for lang, n in sizes.items():
        assert abs(per[lang] - (1 + n / 100)) <= 4 * math.sqrt(n / 100) + 1
    again = reports.sample_posts_per_lang(spark, tables, seed=7)
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in rows)
