"""Influence against an exact solution, and copies against a search over all posts."""

import datetime as dt
import random
import re

import numpy as np
import pytest

from postsnap.operators.influence import influence
from postsnap.operators.retweets import link_retweets
from postsnap.plans import inputs, network_jobs

T0 = dt.datetime(2026, 11, 1)
POST = "id string, text string, author_id string, username string, created_at timestamp_ntz"


def exact_scores(names, links, damping=0.85):
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    weights = np.zeros((n, n))
    for source, target, weight in links:
        weights[at[target], at[source]] += weight
    totals = weights.sum(axis=0)
    passed = np.where(totals > 0, weights / np.where(totals > 0, totals, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))


@pytest.mark.parametrize("kind", ["random", "ring", "no links"])
def test_influence_is_close_to_the_exact_solution(spark, kind):
    rnd, names = random.Random(1), [f"n{i}" for i in range(60)]
    links = {
        "random": {(a, b): rnd.randint(1, 9) for a in names[:40] for b in rnd.sample(names, 4) + names[:1] if a != b},
        "ring": {(a, b): 1 for a, b in zip(names, names[1:] + names[:1])} | {("n0", "n30"): 5},
        "no links": {},
    }[kind]
    rows = [(a, b, w) for (a, b), w in links.items()]
    nodes = spark.createDataFrame([(n,) for n in names], "id string")
    found = dict(map(tuple, influence(nodes, spark.createDataFrame(rows, "source string, target string, weight long")).collect()))
    exact = exact_scores(names, rows)
    assert np.allclose([found[n] for n in names], exact, rtol=1e-3, atol=0)
    assert abs(sum(found.values()) - 1) < 1e-9


def test_no_nodes(spark):
    nodes = spark.createDataFrame([], "id string")
    assert influence(nodes, spark.createDataFrame([], "source string, target string, weight long")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_author_influence_of_the_mention_network(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    accounts = {r.username.lower(): r.author_id for r in inputs.table(spark, tables, "accounts").collect()}
    newest = {}
    for p in inputs.posts(spark, tables).collect():
        if p.id not in newest or p.fetched_at > newest[p.id].fetched_at:
            newest[p.id] = p
    weights = {}
    for p in newest.values():
        handles = {h.lower() for h in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", p.text or "")}
        for target in {accounts[h] for h in handles if h in accounts} - {p.author_id}:
            if p.author_id in accounts.values():
                weights[p.author_id, target] = weights.get((p.author_id, target), 0) + 1
    names = sorted(accounts.values())
    exact = exact_scores(names, [(a, b, w) for (a, b), w in weights.items()])
    found = dict(map(tuple, network_jobs.author_influence(spark, tables).collect()))
    assert len(found) == len(names) and np.allclose([found[n] for n in names], exact, rtol=1e-3, atol=0)


def sources_by_search(posts):
    found = []
    for i, text, _, _, created in posts:
        copy = re.fullmatch(r"RT @([A-Za-z0-9_]+): (.+)", text or "", re.S)
        if not copy:
            continue
        handle, rest = copy[1].lower(), copy[2]
        sources = [
            (p[4], p[0], p[2]) for p in posts
            if created and p[4] and p[4] < created and (p[3] or "").lower() == handle and (p[1] or "").startswith(rest)
        ]
        best = max(sources, default=(None, None, None))
        found.append((i, handle, best[1], best[2]))
    return sorted(found)


def test_copies_are_linked_to_their_sources(spark):
    # Posts made up for the test: repeats, cut copies, copies of copies, odd times and texts.
    rnd = random.Random(2)
    texts = ["a", "ab", "abc", "Good day\nto all", "Good day", "Good news everyone", "été 😀😀", "été 😀", "x" * 300, "x" * 256, "", None]
    rows = []
    for i in range(1200):
        text = rnd.choice(texts)
        if text and rnd.random() < 0.5:
            text = f"RT @{rnd.choice(['Ann', 'ann', 'bo_b', 'nobody'])}: {text[: rnd.randint(1, len(text))]}"
        created = None if rnd.random() < 0.05 else T0 + dt.timedelta(minutes=20 * rnd.randint(0, 200))
        rows.append((str(i), text, str(i % 7), rnd.choice(["Ann", "ANN", "bo_b", None]), created))
    rows += [("r1", "RT @ann: ", "1", "Ann", T0), ("r2", " RT @ann: a", "1", "Ann", T0), ("r3", "RT @ann:a", "1", "Ann", T0)]
    found = sorted(map(tuple, link_retweets(spark.createDataFrame(rows, POST)).collect()))
    assert found == sources_by_search(rows)
    assert link_retweets(spark.createDataFrame([], POST)).count() == 0
