"""Models on held-out rows, neighbours against brute force, and queries against SQL."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsnap.llm import importance, language_id, language_model, neighbours, queries

# Made-up languages: each draws on its own small set of syllables.
SYLLABLES = {"aa": ["ba", "do", "ki", "the"], "bb": ["ru", "é", "sa", "lo"], "cc": ["mi", "nu", "the", "po"]}


def made_up_text(rnd, lang, words=30):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark, docs, no_docs):
    rnd = random.Random(0)
    rows = [(i, made_up_text(rnd, lang), lang) for i, lang in enumerate(rnd.choices("aa bb cc".split(), k=300))]
    frame = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language_id.train(frame.where("id < 150"), per_language=40)
    found = frame.where("id >= 150").select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in found]) > 0.97
    assert all(0 <= r.p.score <= 1 for r in found)
    odd = docs.select("text", language_id.predict(docs["text"], model).alias("p")).collect()
    assert all((r.p.lang == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)
    untrained = language_id.train(no_docs.select("id", "text", "lang"))
    assert docs.select(language_id.predict(docs["text"], untrained)["lang"]).distinct().collect() == [("und",)]


def test_model_beats_word_frequencies_on_held_out_texts(spark, docs, no_docs):
    rnd = random.Random(1)
    texts = [made_up_text(rnd, rnd.choice("aa bb cc".split()), 200) for _ in range(400)]
    frame = spark.createDataFrame([(i, t, i % 4 > 0) for i, t in enumerate(texts)], "doc_id long, text string, is_training boolean")
    sums = language_model.score_documents(frame).where("doc_id % 4 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]
    scored = language_model.score_documents(docs.withColumn("is_training", F.lit(True))).collect()
    assert len(scored) == docs.count() and all(np.isfinite(r.score) for r in scored)
    assert all(r.n_known == r.n_tokens for r in scored)
    untrained = language_model.score_documents(docs.withColumn("is_training", F.lit(False))).collect()
    assert {r.n_known for r in untrained} == {0}
    assert language_model.score_documents(no_docs.withColumn("is_training", F.lit(True))).count() == 0


@pytest.mark.parametrize("known_words", [5, 200_000])
def test_frequency_scores_equal_a_plain_count(spark, docs, odd_rows, monkeypatch, known_words):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known_words)
    split = [[*("".join(c.lower() if c.isascii() else c for c in text or "").encode().split()), b""] for _, text, _ in odd_rows]
    learnt = [words for (i, _, _), words in zip(odd_rows, split, strict=True) if i is not None and i % 2]
    counts = Counter(w for words in learnt for w in words)
    total = sum(counts.values())
    norm = math.log10(total + 0.1 * (len(counts) + 1))
    expected = [
        (len(words), sum(w in counts for w in words), total, sum(math.log10(counts[w] + 0.1) - norm for w in words)) for words in split
    ]
    scored = language_model.score_documents(docs.withColumn("is_training", F.col("doc_id") % 2 == 1))
    got = [tuple(r) for r in scored.select("n_tokens", "n_known", "train_tokens", "base_score").collect()]
    assert np.allclose(sorted(got), sorted(expected), rtol=1e-9)


def test_probabilities_of_all_symbols_sum_to_one():
    near, far, total = language_model.LogBilinear(np.arange(language_model.SIZE, dtype=float)).tables()
    for last, before in ((0, 0), (3, 1000), (1064, 7)):
        assert np.isclose((10.0 ** (near[last] + far[before] - total[last, before])).sum(), 1, atol=1e-3)


def test_neighbours_reach_the_recall(spark):
    rnd = np.random.default_rng(2)
    points = rnd.normal(size=(3000, 8)) * rnd.uniform(0.5, 2, (3000, 1))
    points[100:160] = points[100]  # equal vectors tie
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [None] + [1.0] * 7), (5060, [float("nan")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    assert len(found) == 150 * 10
    hits = 0
    for q in range(0, 3000, 20):
        mine = [r for r in found if r.query_id == q]
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        scores = (points * points[q]).sum(axis=1)
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]], rtol=1e-14)
        order = [i for i in np.lexsort([np.arange(3000), -scores]) if i != q][:10]
        hits += len(set(order) & {r.vec_id for r in mine})
    assert hits / len(found) >= 0.9
    assert neighbours.nearest_neighbours(frame.where("vec_id >= 5000"), F.lit(True)).count() == 0
    few = neighbours.nearest_neighbours(frame.where("vec_id < 3"), F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id) for r in few) == [(a, b) for a in range(3) for b in range(3) if a != b]


def test_every_query_gets_all_its_neighbours(spark):
    points = np.random.default_rng(3).normal(size=(3000, 8))
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    # So low a recall needs one leaf, and many leaves hold fewer than 20 vectors.
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=20, recall=0.01)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {20}
    assert found.count() == 150 * 20


def test_resampling_prefers_texts_like_the_target(spark, docs, no_docs):
    rnd = random.Random(4)
    rows = [(i, made_up_text(rnd, "aa" if i % 2 else "bb")) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    target = frame.where("doc_id < 100 and doc_id % 2 = 1").select("text")
    kept = [r.doc_id for r in importance.resample(frame, target, 0.5).where("kept").collect()]
    assert len(kept) == 200 and np.mean([i % 2 for i in kept]) > 0.95
    for share, count in ((0.0, 0), (1.0, 11)):  # three texts of the odd rows have no words
        marked = importance.resample(docs, target, share)
        assert marked.count() == docs.count() and marked.where("kept").count() == count
    assert importance.resample(no_docs, target, 0.5).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_duplicates_match_sql(spark, data_root, folder):
    duckdb = pytest.importorskip("duckdb")
    if not (Path(data_root) / folder).exists():
        pytest.skip("no such tables")
    tables = f"{data_root}/{folder}"
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS SELECT * FROM '{tables}/documents.parquet'")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, queries.exact_duplicates(spark, tables).collect())) == sorted(expected)
