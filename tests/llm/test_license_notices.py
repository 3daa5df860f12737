"""License names and notices against plain Python."""

import math
import re

import pytest

from postsnap.llm import license_notices, queries

MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
NOTICES = [("mit", MIT), ("nc", "Licensed under CC BY-NC 4.0"), ("gpl", "under the GNU General Public License, version 3")]

# Texts made up for the test.
TEXTS = [
    "Released under the MIT License. The mit\nlicense, again: MIT  LICENSE",
    "cc by cc by-nc CC BYTE mit-license! apache/license",
    "permit license, summit license, MIT licensee",
    "word " * 5000 + MIT.replace("hereby ", "").upper() + " tail" * 3000,
    "Permission is granted to any person, and a copy of this costs nothing.",
    "charge of free granted hereby, is permission: any person to software this obtaining a copy",
    "Licensed under CC BY-NC 4.0.",
    "licensed under cc by 4.0",
    "été MIT License x",
    "mit license " * 50,
]


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def notices_by_search(words):
    found = set()
    for label, notice in NOTICES:
        template = words_of(notice)
        width, different = 1 << (len(template) - 1).bit_length(), set(template)
        for start in range(0, max(1, len(words)), width):
            share = len(different & set(words[start : start + 2 * width])) / len(different)
            if share >= 0.8:
                found.add((label, start, 2 * width, share))
    return found


def test_names_and_notices_match_a_search(spark, docs, odd_rows, no_docs):
    frame = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, TEXTS[0]), (0, TEXTS[3])], "doc_id long, text string")
    rows = [*frame.collect(), *[(i, text) for i, text, _ in odd_rows]]
    both = frame.unionByName(docs.select("doc_id", "text"))
    found = license_notices.find_license_notices(both, NOTICES, containment=0.8).collect()
    expected = []
    for doc_id, text in rows:
        words = words_of(text)
        places = [
            (i, phrase) for i in range(len(words)) for phrase in license_notices.PHRASES
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        notices = sorted(notices_by_search(words))
        expected.append((doc_id, len(words), [p for _, p in places], min(starts, default=None), max(starts, default=None), notices))
    got = [(*r[:5], sorted(map(tuple, r.notices))) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert any(e[5] for e in expected) and license_notices.find_license_notices(no_docs).count() == 0
    assert license_notices.find_license_notices(docs).count() == len(odd_rows)


def test_a_notice_on_any_block_edge_is_found(spark):
    rows = [(i, "x " * i + MIT + " y" * 40) for i in range(70)]
    found = license_notices.find_license_notices(spark.createDataFrame(rows, "doc_id long, text string"), NOTICES, containment=1.0)
    assert found.where("notices[0].label = 'mit'").count() == 70


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_columns(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r for r in queries.license_notices_of_documents(spark, f"{data_root}/{folder}").collect()}
    assert len(found) == len({r.doc_id for r in rows})
    for doc_id, text in rows:
        words, r = f" {' '.join(words_of(text))} ", found[doc_id]
        labels = {label for phrase, label in license_notices.PHRASES.items() if f" {phrase} " in words}
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(","))
        assert r.n_words == len(words.split()) and (r.n_base > 0) == bool(labels) and 0 <= r.score <= 1
    assert math.isclose(max(r.score for r in found.values()), 1)
