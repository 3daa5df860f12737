"""Held-out quality of the two learned models and near-duplicate recall."""

import collections
import math
import unicodedata
from hashlib import sha256
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from postsnap.operators.models import LANGUAGES, _gram_buckets, held_out, identify_languages, like_features, predict_likes
from postsnap.operators.similarity import similar_pairs
from postsnap.operators.versions import latest_versions
from postsnap.plans import inputs, reports


def test_language_identification_accuracy(spark, sf001):
    latest = latest_versions(inputs.posts(spark, sf001))
    scored = identify_languages(latest)
    test = scored.where(held_out() & F.col("lang").isin(*LANGUAGES))
    acc = test.agg(F.avg((F.col("lang") == F.col("predicted_lang")).cast("double"))).first()[0]
    assert acc >= 0.9
    out = reports.language_identification(spark, sf001)
    assert out.where(~F.col("predicted_lang").isin(*LANGUAGES)).count() == 0
    texted = latest.where(F.col("text").isNotNull() & (F.col("text") != "")).count()
    assert out.count() == texted


def test_character_runs_get_the_buckets_of_hashing_tf(spark):
    texts = ["añ🎉日x", "", "b", "日本語", "🎉🎉🎉🎉"]
    runs = [[" ".join(t[i:i + n]) for n in (1, 2, 3) for i in range(len(t) - n + 1)] for t in texts]
    tf = HashingTF(inputCol="runs", outputCol="found", numFeatures=1 << 16)
    rows = tf.transform(spark.createDataFrame([(r,) for r in runs], "runs array<string>")).collect()
    found, owners = _gram_buckets(pd.Series(texts), 1 << 16)
    for i, row in enumerate(rows):
        assert collections.Counter(found[owners == i].tolist()) == dict(zip(row.found.indices.tolist(), row.found.values))


def test_language_identification_makes_no_string_of_each_run(spark):
    # Made up for the test.
    posts = spark.createDataFrame([("1", "the cat and the dog", "en"), ("2", "el gato y el perro", "es"), ("3", "the dog", None)],
                                  "id string, text string, lang string")
    scored = identify_languages(posts)
    assert "split(" not in scored._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.predicted_lang for r in scored.collect()} == {"1": "en", "2": "es", "3": "en"}


def test_like_prediction_beats_median(spark, sf001):
    latest = latest_versions(inputs.posts(spark, sf001))
    scored = predict_likes(latest, inputs.table(spark, sf001, "accounts"))
    train = latest.where(F.col("like_count").isNotNull() & ~held_out())
    median = train.select(F.percentile(F.log1p("like_count"), 0.5)).first()[0]
    test = scored.where(held_out() & F.col("like_count").isNotNull())
    model_err, base_err = test.agg(
        F.avg(F.abs(F.log1p("predicted_likes") - F.log1p("like_count"))),
        F.avg(F.abs(F.lit(median) - F.log1p("like_count"))),
    ).first()
    assert model_err <= 0.95 * base_err
    assert scored.where(F.col("predicted_likes") < 0).count() == 0


def test_near_duplicates_against_exhaustive_search(spark, sf001):
    rows = duckdb.sql(f"SELECT id, text FROM '{sf001}/posts.parquet' "
                      "QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1").fetchall()
    sets = {}
    for i, t in rows:
        if t is None:
            continue
        w = unicodedata.normalize("NFC", t).lower().split()
        if len(w) >= 3:
            sets[i] = frozenset(tuple(w[j:j + 3]) for j in range(len(w) - 2))
    index = collections.defaultdict(set)
    for i, s in sets.items():
        for x in s:
            index[x].add(i)
    truth = {}
    for i, s in sets.items():
        shared = collections.Counter(j for x in s for j in index[x] if j != i)
        for j, inter in shared.items():
            if int(i) < int(j) and inter / len(s | sets[j]) >= 0.8:
                truth[(i, j)] = inter / len(s | sets[j])
    got = {(r.a_id, r.b_id): r.jaccard for r in reports.near_duplicate_posts(spark, sf001).collect()}
    assert all(k in truth and math.isclose(v, truth[k]) for k, v in got.items())
    assert sum(k in got for k in truth) >= 0.95 * len(truth)


def test_search_for_near_duplicates_keeps_little_besides_the_texts(spark):
    # Random words made up for the test, so that files cannot shrink them much.
    rows = [(str(i), " ".join(sha256(f"{i} {j}".encode()).hexdigest()[:10] for j in range(2000))) for i in range(40)]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def stored():
        return sum(p.stat().st_size for p in folder.rglob("part-*"))

    before = stored()
    assert similar_pairs(spark.createDataFrame(rows, "id string, text string")).count() == 0
    assert stored() - before < 2 * sum(len(text) for _, text in rows)


def test_texts_stay_out_of_the_join_with_accounts(spark, sf001):
    posts, accounts = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("posts", "accounts"))
    plan = like_features(posts, accounts)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    assert "text_length#" in plan.output().toString() and "text#" not in plan.output().toString()
