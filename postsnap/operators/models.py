"""Models learned from the archive: language and like count.

Both models train on the newest version of each post and hold out the
labelled posts whose numeric id ends in 0; those are never used for fitting
and serve to measure quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_retweet, mentions

# Language codes the language model learns and predicts.
LANGUAGES = ["en", "es", "ja", "pt", "fr", "de"]
# Bounds a task's memory when texts are long.
TEXTS_AT_ONCE = 500


def held_out(id_col: str = "id"):
    """True for posts kept out of training: numeric id ending in 0."""
    return F.col(id_col).endswith("0")


def _murmur3(words: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """The 32-bit MurmurHash3 (seed 42) of short byte strings, given as little-endian words padded with zeros."""
    h = np.full(len(sizes), 42, np.uint32)
    for i, word in enumerate(words):
        k = word * np.uint32(0xCC9E2D51)
        h ^= (k << np.uint32(15) | k >> np.uint32(17)) * np.uint32(0x1B873593)
        mixed = (h << np.uint32(13) | h >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64)
        h = np.where(sizes >= 4 * i + 4, mixed, h)
    h ^= sizes.astype(np.uint32)
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return h ^ h >> np.uint32(16)


def _gram_buckets(texts: pd.Series, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every run of 1 to 3 characters, and the number of the text it is in.

    A run is hashed as its characters in UTF-8 with spaces in between.
    """
    data = np.frombuffer("".join(texts).encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint64)
    starts = np.flatnonzero(data & np.uint64(0xC0) != 0x80)
    lengths = np.diff(starts, append=len(data))
    padded = np.append(data, np.zeros(3, np.uint64))
    chars = np.zeros(len(starts), np.uint64)
    for i in range(4):
        chars |= np.where(lengths > i, padded[np.minimum(starts + i, len(data))] << np.uint64(8 * i), np.uint64(0))
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    low, high, sizes = chars, np.zeros(len(chars), np.uint64), lengths
    found, owners = [], []
    for n in range(min(3, len(chars))):
        if n:  # a space and the next character, at the end of what is there
            more, at = chars[n:] << np.uint64(8) | np.uint64(32), sizes[:-1].astype(np.uint64) * np.uint64(8)
            inside, rest = at < 64, np.uint64(64) - np.minimum(at, np.uint64(63))
            low = low[:-1] | np.where(inside, more << np.minimum(at, np.uint64(63)), np.uint64(0))
            high = high[:-1] | np.where(inside, more >> np.minimum(rest, np.uint64(63)), more << (np.maximum(at, np.uint64(64)) - np.uint64(64)))
            sizes = sizes[:-1] + lengths[n:] + 1
        words = [half >> np.uint64(shift) for half in (low, high) for shift in (0, 32)]
        whole = owner[: len(low)] == owner[n:]
        hashed = _murmur3([word.astype(np.uint32) for word in words], sizes)
        found.append(hashed[whole].view(np.int32).astype(np.int64) % buckets)
        owners.append(owner[: len(low)][whole])
    return np.concatenate([*found, np.zeros(0, np.int64)]), np.concatenate([*owners, np.zeros(0, np.int64)])


def _gram_counts(train: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the texts of each of ``LANGUAGES``, summed up by task first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(LANGUAGES) * buckets, np.int64)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start : start + TEXTS_AT_ONCE]
                found, owners = _gram_buckets(part["text"], buckets)
                total += np.bincount(part["label"].to_numpy()[owners] * buckets + found, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    rows = train.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(LANGUAGES) * buckets)
    counts[rows["cell"].to_numpy(np.int64)] = rows["n"]
    return counts.reshape(len(LANGUAGES), buckets)


def identify_languages(latest: DataFrame, num_features: int = 1 << 16, smoothing: float = 0.1) -> DataFrame:
    """Predict a language code for every post with text.

    Multinomial naive Bayes on hashed runs of one, two and three characters,
    fitted on the labelled, not held-out posts: tasks count the runs of each
    language, and at most ``num_features`` sums a language reach the driver.
    """
    texted = latest.where(F.col("text").isNotNull() & (F.col("text") != "")).select("id", F.lower("text").alias("text"), "lang")
    label = F.array_position(F.array(*map(F.lit, LANGUAGES)), F.col("lang")) - 1
    train = texted.where(F.col("lang").isin(*LANGUAGES) & ~held_out())
    labelled = train.select("text", label.alias("label"))
    posts = labelled.groupBy("label").count().collect()
    prior = np.full(len(LANGUAGES), -np.inf)
    for row in posts:
        prior[row["label"]] = np.log(row["count"] + smoothing)
    counts = _gram_counts(labelled, num_features) + smoothing
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))

    @F.pandas_udf("string")
    def classify(texts: pd.Series) -> pd.Series:
        names = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.iloc[start : start + TEXTS_AT_ONCE].fillna("")
            found, owners = _gram_buckets(part, num_features)
            scores = [np.bincount(owners, own[found], len(part)) for own in weights]
            names.extend(LANGUAGES[i] for i in (np.array(scores) + prior[:, None]).argmax(axis=0))
        return pd.Series(names, dtype=object)

    return texted.select("id", classify("text").alias("predicted_lang"), "lang")


def like_features(latest: DataFrame, accounts: DataFrame) -> DataFrame:
    """Features known at creation time: the author's account, text, lang and time."""
    acc = accounts.select(
        "author_id",
        F.col("followers_count"),
        F.col("verified").cast("double").alias("verified"),
        F.col("protected").cast("double").alias("protected"),
        F.col("created_at").alias("account_created_at"),
        (F.length(F.coalesce("description", F.lit(""))) > 0).cast("double").alias("has_description"),
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    # Texts stay out of the join, where a busy author's posts can meet in one task.
    posts = latest.select(
        "id", "author_id", "like_count", "created_at", "lang",
        F.length(text).cast("double").alias("text_length"),
        is_retweet(F.col("text")).cast("double").alias("is_retweet"),
        F.size(mentions(text)).cast("double").alias("mentions"),
        text.contains("http").cast("double").alias("has_link"),
        text.contains("#").cast("double").alias("has_hashtag"),
    )
    joined = posts.join(acc, "author_id", "left")
    return joined.select(
        "id",
        "like_count",
        F.log1p(F.coalesce(F.col("followers_count").cast("double"), F.lit(0.0))).alias("log_followers"),
        F.col("followers_count").isNull().cast("double").alias("no_followers"),
        F.coalesce("verified", F.lit(0.0)).alias("verified"),
        F.coalesce("protected", F.lit(0.0)).alias("protected"),
        F.coalesce("has_description", F.lit(0.0)).alias("has_description"),
        F.coalesce(
            F.datediff(F.to_date("created_at"), F.to_date("account_created_at")).cast("double"), F.lit(-1.0)
        ).alias("account_age_days"),
        "text_length", "is_retweet", "mentions", "has_link", "has_hashtag",
        F.coalesce(F.hour("created_at"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("created_at"), F.lit(-1)).cast("double").alias("weekday"),
        F.coalesce(F.col("lang"), F.lit("null")).alias("lang_code"),
    )


NUMERIC_FEATURES = [
    "log_followers", "no_followers", "verified", "protected", "has_description", "account_age_days",
    "text_length", "is_retweet", "mentions", "has_link", "has_hashtag", "hour", "weekday",
]


def predict_likes(latest: DataFrame, accounts: DataFrame, trees: int = 30, depth: int = 8) -> DataFrame:
    """Predicted final like count (>= 0) for every post.

    A random forest on ln(1 + likes), fitted on labelled posts that are not
    held out; the prediction is mapped back with exp(x) - 1. All trees grow
    together, one distributed pass per level, so the fit costs ``depth``
    passes over the data whatever the number of trees.
    """
    feats = like_features(latest, accounts).withColumn(
        "label", F.log1p(F.col("like_count").cast("double"))
    )
    lang_index = StringIndexer(inputCol="lang_code", outputCol="lang_index", handleInvalid="keep")
    lang_hot = OneHotEncoder(inputCols=["lang_index"], outputCols=["lang_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=NUMERIC_FEATURES + ["lang_vec"], outputCol="features")
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, subsamplingRate=0.8, seed=7, featuresCol="features"
    )
    train = feats.where(F.col("like_count").isNotNull() & ~held_out())
    model = Pipeline(stages=[lang_index, lang_hot, assemble, forest]).fit(train)
    scored = model.transform(feats)
    return scored.select(
        "id",
        F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("predicted_likes"),
        "like_count",
    )
