"""Exact copies, near copies, passages and components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from postsnap.llm import exact_dedup, simhash, substring_dedup
from postsnap.llm.components import connected_components


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("hot_texts", [1, 1000])
def test_one_row_of_equal_texts_stays(docs, odd_rows, keep, hot_texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_TEXTS", hot_texts)
    marked = exact_dedup.mark_duplicates(docs, keep=keep).select("row.doc_id", "row.text", "keep_id", "group_size", "kept").collect()
    assert len(marked) == len(odd_rows)
    groups = {}
    for doc_id, text, _ in odd_rows:
        groups.setdefault(text or "", []).append(doc_id)
    choose = min if keep == "smallest" else max
    for text, ids in groups.items():
        mine = [r for r in marked if (r.text or "") == text]
        best = choose((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in mine} == {(best, len(ids))}
        assert [r.doc_id for r in mine if r.kept] == [best]


def test_dropping_duplicates_returns_the_input_columns(docs, no_docs, odd_rows):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({text or "" for _, text, _ in odd_rows})
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


def components_by_search(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_random_graphs(spark):
    rnd = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)] + [(5, 5)]
    links += [(rnd.randrange(300, 400), rnd.randrange(300, 400)) for _ in range(60)]
    rows = connected_components(spark.createDataFrame([*links, (None, 7)], "a long, b long")).collect()
    expected = components_by_search(links, {n for link in links for n in link})
    assert dict(rows) == {n: low for n, low in expected.items() if n != low}


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_within_two_bits_always_share_a_key():
    rnd = np.random.default_rng(5)
    one = rnd.integers(0, 1 << 64, 2000, dtype=np.uint64)
    other = one ^ np.uint64(1) << rnd.integers(0, 64, 2000, dtype=np.uint64) ^ np.uint64(1) << rnd.integers(0, 64, 2000, dtype=np.uint64)
    keys = []
    for prints in (one, other):
        sets = [set() for _ in prints]
        for owner, key in zip(*simhash.codeword_keys(prints), strict=True):
            sets[owner].add(key)
        keys.append(sets)
    assert all(a & b for a, b in zip(*keys, strict=True))


def test_near_duplicates_match_all_pairs(spark, docs, no_docs):
    # Made up: groups of texts that differ in a word or two.
    rnd = random.Random(1)
    bases = [[f"w{rnd.randrange(400)}" for _ in range(300)] for _ in range(8)]
    texts = []
    for base in bases:
        for _ in range(8):
            words = list(base)
            words[rnd.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = list(enumerate([*texts, None, "", "ONE two", "one TWO"]))
    found = simhash.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: reference_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found} == prints
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert links
    assert {r.doc_id: r.component_id for r in found} == components_by_search(links, prints)
    assert simhash.group_near_duplicates(docs).count() == docs.count()
    assert simhash.group_near_duplicates(no_docs).count() == 0


def passages_by_brute_force(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        if i is not None:
            for at in range(len(w) - window + 1):
                key = tuple(w[at : at + window])
                first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for at in range(len(w) - window + 1) if i is not None else ():
            if first[tuple(w[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(w), len(gone), [x for at, x in enumerate(w) if at not in gone]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [3, 12, 50])
def test_repeated_passages_match_brute_force(spark, window):
    # Made up: texts over a small vocabulary, so that windows of all lengths repeat.
    rnd = random.Random(window)
    pool = [" ".join(rnd.choice("abcdefgh") for _ in range(80)) for _ in range(5)]
    rows = [(i, "  ".join(rnd.choice([*pool, "x y", "z\n"]) for _ in range(4))) for i in range(40)]
    rows += [(7, rows[7][1]), (None, pool[0]), (90, None), (91, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = substring_dedup.remove_repeated_passages(frame, window=window).select("row.doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(((r[0], r[1], r[2], (r[3] or "").split()) for r in got), key=repr) == passages_by_brute_force(rows, window)


def test_texts_that_lose_nothing_are_returned_as_they_are(docs, no_docs):
    rows = substring_dedup.remove_repeated_passages(docs).select("row.doc_id", "row.text", "kept_text", "n_removed").collect()
    assert {r.doc_id for r in rows if r.n_removed} == {8, 10}
    assert all(r.kept_text == r.text for r in rows if not r.n_removed)
    assert next(r.kept_text for r in rows if r.doc_id == 8) == "other tail\tend"
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0
