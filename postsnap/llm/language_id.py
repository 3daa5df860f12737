"""Language identification with a string kernel.

Two texts are similar when they have the same byte n-grams, however often: the
blended-spectrum presence kernel is the cosine between their sets of n-grams
of one to ``LONGEST`` bytes. Landmark texts give every text a short vector of
kernel values (Nyström approximation), on which one ridge regression for each
language tells it from the rest.

Training reads a bounded sample of labelled texts. Since the scores are linear
in a text's n-gram set, they reduce to one matrix of n-grams by languages,
and batches of texts are scored by a matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsnap.llm.batches import limit_batches

LONGEST = 3
GRAM_BITS = 15
BLOCK = 1 << 20
BATCH = 64
UNDETERMINED = "und"


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # n-grams by languages


def _grams(text: str) -> np.ndarray:
    """Which hashed n-grams a text has."""
    found = np.zeros(1 << GRAM_BITS, bool)
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, len(data), BLOCK):
        part = data[start : start + BLOCK + LONGEST - 1].astype(np.uint32)
        code = np.zeros(len(part), np.uint32)
        for n in range(min(LONGEST, len(part))):
            code = code[: len(part) - n] * np.uint32(257) + part[n:] + np.uint32(1)
            found[code * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)] = True
    return found


def _unit_rows(bits: np.ndarray) -> np.ndarray:
    rows = bits.astype(np.float32)
    return rows / np.sqrt(np.maximum(1, rows.sum(axis=1, keepdims=True)))


def fit(grams: np.ndarray, languages: list[str], landmarks: int = 256, ridge: float = 1e-2) -> Model:
    """Fit on the n-gram sets (rows of booleans) of labelled texts in random order."""
    known = sorted(set(languages))
    if not known:
        return Model([], np.zeros((grams.shape[1], 0), np.float32))
    marks = _unit_rows(grams[:landmarks])
    kernel = np.concatenate([_unit_rows(grams[i : i + BATCH]) @ marks.T for i in range(0, len(grams), BATCH)]).astype(float)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values[-1]
    project = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ project
    targets = (np.array(languages)[:, None] == np.array(known)).astype(float)
    # Every language counts the same, whatever its share of the sample.
    weight = (1 / targets.sum(axis=0))[targets.argmax(axis=1)][:, None]
    gram = features.T @ (weight * features) + ridge * np.eye(features.shape[1]) / features.shape[1]
    solution = np.linalg.solve(gram, features.T @ (weight * targets))
    return Model(known, (marks.T @ (project @ solution)).astype(np.float32))


def train(labelled: DataFrame, per_language: int = 400) -> Model:
    """Fit on at most ``per_language`` texts of every language, chosen by a hash of their ids.

    ``labelled`` has the columns ``id``, ``text`` and ``lang``; rows where one
    of them is null are left out.
    """
    limit_batches(labelled.sparkSession)
    labelled = labelled.select("id", "text", "lang").dropna()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ranked = labelled.select("id", "lang", F.row_number().over(order).alias("rank"))
    chosen = ranked.where(F.col("rank") <= per_language).select("id").distinct()

    @F.pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits(_grams(t)).tobytes())

    rows = labelled.join(F.broadcast(chosen), "id").select("id", "lang", grams("text").alias("grams")).collect()
    rows.sort(key=lambda r: (crc32(r.grams), r.lang))  # mixes the languages, alike in every run
    packed = np.frombuffer(b"".join(r.grams for r in rows), np.uint8).reshape(len(rows), (1 << GRAM_BITS) // 8)
    return fit(np.unpackbits(packed, axis=1).astype(bool), [r.lang for r in rows])


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; null for a null text."""
    return text.rlike(r"\p{L}")


def predict(text: Column, model: Model) -> Column:
    """``lang`` and ``score`` (0 to 1) of a whole text, as a struct.

    Null texts, texts without a letter, and all texts if the model knows no
    language, are ``und`` with score 0.
    """

    @F.pandas_udf("struct<lang: string, score: double>")
    def classify(texts: pd.Series) -> pd.DataFrame:
        scores = [np.zeros((0, len(model.languages)))]
        for start in range(0, len(texts), BATCH):
            batch = texts.iloc[start : start + BATCH]
            scores.append(_unit_rows(np.stack([_grams(t or "") for t in batch])) @ model.weights)
        scores = np.concatenate(scores)
        names = np.array(model.languages, object)[scores.argmax(axis=1)]
        return pd.DataFrame({"lang": names, "score": scores.max(axis=1).clip(0, 1).astype(float)})

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(has_letter(text), classify(text)).otherwise(none)
