"""Document scores under a log-bilinear language model.

The model predicts a word from the two before it: each of them adds a vector,
and the scores of all outputs are inner products with their sum. Its symbols
are the most frequent words, the end of a text, and classes of all other words
by their last two bytes; within a class a word has its smoothed share of the
class's counts, so every word, seen or not, has a probability.

Training is noise-contrastive. Every task runs through its own part of the
corpus from common starting values, and the parameters are averaged with the
number of words as weight, so all training text counts. Since a score is a sum
of one part for each context word, two matrix products give the normalising
constants of all contexts, and scoring a word is a look-up.

Counts of all words stay in Spark. Tasks know the most frequent ones, at most
``KNOWN_WORDS``; the rest are joined to the documents that have them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsnap.llm.batches import limit_batches
from postsnap.runtime import checkpoint_frame

KNOWN_WORDS = 200_000
MODEL_WORDS = 1000
CLASSES = 64
DIMENSIONS = 24
NOISE = 64
BATCH = 8192
RATE = 0.1
SMOOTHING = 0.1
END = ""  # no word is empty


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts (one column); A-Z are lower-cased, and each text has one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0):
                found.update(_words(text.as_py()))
            found[b""] = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
            )

    return texts.mapInArrow(count, "word string, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """Words and counts above the lowest count that at most ``most`` words reach, most frequent first.

    The limit comes from a histogram in steps of about 4 %, so no task sends words that aren't used.
    """
    step = F.floor(16 * F.log2("n"))
    histogram = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # under 1100 rows
    reached = np.cumsum([r["count"] for r in histogram])
    steps = [r.step for r, words in zip(histogram, reached, strict=True) if words <= most]
    rows = counts.where(step >= steps[-1]).collect() if steps else []
    return sorted(((r.word, r.n) for r in rows), key=lambda r: (-r[1], r[0]))


class Symbols:
    """Which symbol every word is, and what tasks know of the frequent ones."""

    def __init__(self, known: list[tuple[str, int]], class_mass: np.ndarray):
        self.index = {word.encode(): i for i, (word, _) in enumerate(known)}
        self.log_count = np.log10(np.array([n for _, n in known], float) + SMOOTHING)
        self.symbol = np.array([self._class(w) if i >= MODEL_WORDS else i for i, w in enumerate(self.index)], np.int32)
        self.end = self.index[b""]
        self.symbol[self.end] = min(self.end, MODEL_WORDS)
        self.log_mass = np.log10(class_mass)

    @staticmethod
    def _class(word: bytes) -> int:
        return MODEL_WORDS + 1 + crc32(word[-2:]) % CLASSES

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The symbols of a text's words and end, their positions among the known words (or -1), and the others."""
        words = _words(text)
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int32, len(words))
        at = np.append(at, np.int32(self.end))
        symbols = self.symbol[at]
        rare = np.flatnonzero(at < 0)
        others = [words[i] for i in rare]
        symbols[rare] = [self._class(w) for w in others]
        return symbols, at, others


SIZE = MODEL_WORDS + 1 + CLASSES  # words, a place for the end if it is not among them, classes


class LogBilinear:
    """``near`` and ``far`` hold a vector for the last word and the one before, ``out`` for the predicted."""

    def __init__(self, counts: np.ndarray):
        random = np.random.default_rng(0)
        self.near, self.far, self.out = (random.normal(0, 0.1, (len(counts), DIMENSIONS)) for _ in range(3))
        self.noise = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
        self.bias = np.log(self.noise)

    def parameters(self) -> list[np.ndarray]:
        return [self.near, self.far, self.out, self.bias[:, None]]

    def learn(self, far: np.ndarray, near: np.ndarray, word: np.ndarray, random: np.random.Generator) -> None:
        """One step of noise-contrastive estimation; all words of a batch share their noise."""
        n, noise = len(word), random.choice(len(self.noise), NOISE, p=self.noise)
        context = self.near[near] + self.far[far]
        log_noise = np.log(NOISE * self.noise)
        true = (context * self.out[word]).sum(axis=1) + self.bias[word] - log_noise[word]
        false = context @ self.out[noise].T + self.bias[noise] - log_noise[noise]
        up, down = 1 / (1 + np.exp(true)), -1 / (1 + np.exp(-false))
        to_context = up[:, None] * self.out[word] + down @ self.out[noise]
        to_word = up[:, None] * context
        gradients = [_sums(near, to_context), _sums(far, to_context), _sums(word, to_word), _sums(word, up[:, None])]
        np.add.at(gradients[2], noise, down.T @ context)
        np.add.at(gradients[3], noise, down.sum(axis=0)[:, None])
        for value, squares, gradient in zip(self.parameters(), self.squares, gradients, strict=True):
            squares += (gradient / n) ** 2
            value += RATE * gradient / n / np.sqrt(squares + 1e-12)

    def train(self, texts: Iterator[np.ndarray], end: int) -> int:
        """Learn from whole texts, given as symbols; returns how many there were."""
        self.squares = [np.zeros_like(p) for p in self.parameters()]
        random, total, waiting, size = np.random.default_rng(1), 0, [], 0
        for symbols in texts:
            waiting += [np.array([end, end]), symbols]
            size += len(symbols)
            if size >= 16 * BATCH:
                total += self._pass(np.concatenate(waiting), random)
                waiting, size = [], 0
        return total + (self._pass(np.concatenate(waiting), random) if waiting else 0)

    def _pass(self, stream: np.ndarray, random: np.random.Generator) -> int:
        for at in np.array_split(random.permutation(np.arange(2, len(stream))), -(-len(stream) // BATCH)):
            self.learn(stream[at - 2], stream[at - 1], stream[at], random)
        return len(stream)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 scores by last word, by the word before, and the normalising constant of both."""
        near, far = self.near @ self.out.T + self.bias, self.far @ self.out.T
        total = np.log10(np.exp(near) @ np.exp(far).T)
        return (near / np.log(10)).astype(np.float32), (far / np.log(10)).astype(np.float32), total.astype(np.float32)


def _sums(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(rows, column, SIZE) for column in values.T], axis=1)


def _fit(texts: DataFrame, symbols: Symbols, counts: np.ndarray) -> LogBilinear:
    """Train in every task, then average."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(symbols)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value, LogBilinear(counts)
        streams = (known.of(text.as_py())[0] for batch in batches for text in batch.column(0))
        n = model.train(streams, int(known.symbol[known.end]))
        values = np.concatenate([p.ravel() for p in model.parameters()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(values))), pa.array(values * n), pa.array(np.full(len(values), n))], ["at", "value", "n"]
        )

    sums = texts.mapInArrow(learn, "at long, value double, n long").groupBy("at").agg(F.sum("value"), F.sum("n"))
    at, value, n = (c.to_numpy() for c in sums.toArrow().columns)
    model, mean = LogBilinear(counts), np.zeros(len(at))
    mean[at] = value / np.maximum(1, n)
    for parameter in model.parameters() if len(at) and n.max() else ():
        parameter[:] = mean[: parameter.size].reshape(parameter.shape)
        mean = mean[parameter.size :]
    return model


def score_documents(
    docs: DataFrame, is_training: str = "is_training", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Log10 probabilities of whole texts under the model and under word frequencies.

    ``is_training`` names a boolean column; the model and all counts are learnt from the rows where it
    is true. Returns the id as ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (by frequency alone) and ``score``. A null text is empty
    and has only its end. Repeated rows are scored each.
    """
    limit_batches(docs.sparkSession)
    training = docs.where(F.col(is_training)).select(text_column)
    counts = checkpoint_frame(count_words(training))
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = _most_frequent(counts, KNOWN_WORDS)
    if END not in dict(known):
        ends = counts.where(F.col("word") == END).first()
        known.append((END, ends.n if ends else 0))

    class_of = F.crc32(F.substring(F.encode("word", "UTF-8"), -2, 2)) % CLASSES
    modelled = [w for w, _ in known[:MODEL_WORDS]] + [END]
    others = counts.where(~F.col("word").isin(modelled)).groupBy(class_of.alias("class"))
    mass, class_counts = np.full(CLASSES, SMOOTHING), np.zeros(CLASSES)  # one unseen word in each class
    for r in others.agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        mass[r["class"]] += r.n + SMOOTHING * r.types
        class_counts[r["class"]] = r.n
    symbols = Symbols(known, mass)
    model_counts = np.concatenate([np.zeros(MODEL_WORDS + 1), class_counts])
    for (_, n), symbol in zip(known[:MODEL_WORDS], symbols.symbol, strict=False):
        model_counts[symbol] = n
    model_counts[symbols.symbol[symbols.end]] = known[symbols.end][1]
    model = _fit(training, symbols, model_counts)
    shared = docs.sparkSession.sparkContext.broadcast((symbols, model.tables()))

    @F.arrow_udf("struct<n_tokens: long, model: double, counted: double, others: array<string>>")
    def score(texts: pa.Array) -> pa.Array:
        known, (near, far, constant) = shared.value
        first_class, end = MODEL_WORDS + 1, known.symbol[known.end]
        rows = []
        for text in texts:
            s, at, others = known.of(text.as_py())
            last, before = np.concatenate([[end], s[:-1]]), np.concatenate([[end, end], s[:-2]])[: len(s)]
            logs = near[last, s].astype(float) + far[before, s] - constant[last, before]
            counted = np.where(at >= 0, known.log_count[at], 0)
            in_class = s >= first_class
            share = counted[in_class].sum() - known.log_mass[s[in_class] - first_class].sum()
            rows.append((len(s), logs.sum() + share, counted.sum(), others))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = (pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        arrays[3] = arrays[3].cast(pa.list_(pa.string()))
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "model", "counted", "others"])

    scored = checkpoint_frame(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), score(text_column).alias("s"))
    )
    # The words that tasks don't know are rare, so no key of this join is large.
    rare = scored.select("row", F.explode("s.others").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare"), F.count(F.when(F.col("n").isNull(), 1)).alias("unseen")
    )
    rare_sum = F.coalesce("rare", F.lit(0.0))
    norm = float(np.log10(total + SMOOTHING * (types + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "s.n_tokens",
        (F.col("s.n_tokens") - F.coalesce("unseen", F.lit(0)) - (0 if known[symbols.end][1] else 1)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("s.counted") + rare_sum - F.col("s.n_tokens") * norm).alias("base_score"),
        (F.col("s.model") + rare_sum).alias("score"),
    )
