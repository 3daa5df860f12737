"""Phrases whose words occur together far more often than their parts do alone.

Counting every phrase as text would shuffle many times the corpus. So tasks
give every n-gram a Rabin-Karp fingerprint, read off prefix sums of a
polynomial over the words, and Spark adds up fingerprints. Each keeps a
pointer to one document that has the phrase; only phrases that turn out to be
frequent are read back from there.

Longer phrases are counted second, and only where all their word pairs are
frequent, because no phrase is more frequent than its parts. What tasks must
know about earlier results comes to them as a bit table of fixed size. Its
false positives cost some work but change no result, since exact counts and
joins have the last word.

A second, independent hash shows when phrases share a fingerprint. Those few
are counted again by their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsnap.llm.batches import limit_batches
from postsnap.llm.substring_dedup import BASE, _mix, _power, _rolling, _sums_before
from postsnap.runtime import checkpoint_frame

UNKNOWN = "und"  # language of documents without one
LEVELS = [(0, 1, 2), (3, 4)]  # sizes of phrases that are counted together; 0 stands for all words
LONGEST = LEVELS[-1][-1]

BLOCK_BYTES = 1 << 20  # text hashed at a time, unless a single piece is longer
HELD_GRAMS = 1 << 20  # n-grams a task adds up before it hands them on
TABLE_BITS = 27

# Bytes of words, of white space within a piece, and between pieces.
WORD, BLANK, BREAK = range(3)
KINDS = np.full(256, WORD, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
BREAKS = re.compile(rb"[.,;:!?\x0A-\x0D]")
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

# A place is a second hash of the phrase, then 32 bits that point to its document.
COUNTS = "gram long, n long, low long, high long"
PHRASES = "gram long, level int, pointer long, lang string, phrase string"


class _Block:
    """Some texts' words, with the number of the text and of the piece that each is in."""

    def __init__(self, data: bytes, text_ends: np.ndarray, seeds: np.ndarray, bits: int):
        self.data = LOWER[np.frombuffer(data, np.uint8)]
        kinds = KINDS[self.data]
        outside = np.concatenate([[True], kinds != WORD, [True]])
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        self.begin, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(kinds == BREAK)[self.begin]
        self.text = np.searchsorted(text_ends, self.begin, side="right")
        self.seed = seeds[self.text]
        values = BYTE_VALUES[self.data]
        self.sums = _sums_before(_rolling(values, self.begin, self.end), np.arange(len(self.begin) + 1))
        self.scale = _power(pow(BASE, -1, 1 << 64), np.arange(len(self.begin)))
        plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        self.plain = plain[self.end] - plain[self.begin]
        self.shift = np.uint64(64 - bits)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``size`` words, and their fingerprints; of size 0, one for every word."""
        at = np.arange(max(0, len(self.begin) - max(size, 1) + 1))
        if size > 1:
            at = at[self.piece[at] == self.piece[at + size - 1]]
        rolled = (self.sums[at + size] - self.sums[at]) * self.scale[at]
        return at, _mix(rolled + self.seed[at] * np.uint64(2 * size + 1)) >> self.shift

    def second(self, at: np.ndarray, size: int) -> np.ndarray:
        """A hash that shares nothing with the fingerprint: byte sums of the words, weighted by place."""
        total = self.seed[at].copy()
        for i in range(size):
            total += self.plain[at + i] * np.uint64(2 * i + 3)
        return (_mix(total) >> np.uint64(33)).astype(np.int64)

    def phrase(self, at: int, size: int) -> str:
        words = (self.data[self.begin[i] : self.end[i]].tobytes() for i in range(at, at + size))
        return b" ".join(words).decode("utf-8", "surrogatepass")


def _seed(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big")


def _blocks(batch: pa.RecordBatch, bits: int) -> Iterator[_Block]:
    """The words of a batch of (pointer, lang, text), in blocks that end where a piece ends."""
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
    seeds = np.array([_seed(lang) for lang in batch.column("lang").to_pylist()], np.uint64)
    data, ends, start = b"\n".join(texts), np.cumsum([len(t) + 1 for t in texts]), 0
    while start < len(data):
        found = BREAKS.search(data, start + BLOCK_BYTES)
        stop = found.end() if found else len(data)
        yield _Block(data[start:stop], ends - start, seeds, bits)
        start = stop


def _table(values: DataFrame) -> Broadcast:
    """A bit table of ``TABLE_BITS`` that marks the leading bits of the values in a one-column frame."""
    place = F.shiftrightunsigned(values[0], 64 - TABLE_BITS)
    bits = values.select(place.alias("place")).selectExpr("place div 64 AS word", "shiftleft(1L, int(place % 64)) AS bit")
    marked = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[marked["word"].to_numpy()] = marked["bits"].to_numpy()
    return values.sparkSession.sparkContext.broadcast(table.view(np.uint8))


def _marked(table: Broadcast, values: np.ndarray) -> np.ndarray:
    place = values >> np.uint64(64 - TABLE_BITS)
    return (table.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _added(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Equal fingerprints of (fingerprint, count, place) added up."""
    gram, n, place = (np.concatenate(columns) for columns in zip(*parts, strict=True))
    order = np.argsort(gram)
    gram, place = gram[order], place[order]
    first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])[: len(gram)])
    if len(first):
        n = np.add.reduceat(n[order], first)
        columns = [gram[first].view(np.int64), n, np.minimum.reduceat(place, first), np.maximum.reduceat(place, first)]
        for start in range(0, len(first), 1 << 17):
            part = [pa.array(c[start : start + (1 << 17)]) for c in columns]
            yield pa.RecordBatch.from_arrays(part, ["gram", "n", "low", "high"])


def _candidates(
    batch: pa.RecordBatch, bits: int, sizes: tuple[int, ...], parts: Broadcast | None
) -> Iterator[tuple[_Block, int, np.ndarray, np.ndarray, np.ndarray]]:
    """All phrases of the given sizes: their block and size, and arrays of first words, fingerprints and counts.

    With ``parts``, phrases are left out if any part that is one word shorter than the smallest size is not marked.
    """
    for block in _blocks(batch, bits):
        if parts is not None:
            frequent = np.zeros(len(block.begin) + LONGEST, bool)
            at, grams = block.grams(sizes[0] - 1)
            frequent[at[_marked(parts, grams)]] = True
        for size in sizes:
            at, grams = block.grams(size)
            if parts is not None:
                keep = np.logical_and.reduce([frequent[at + i] for i in range(size - sizes[0] + 2)])
                at, grams = at[keep], grams[keep]
            n = np.ones(len(at), np.int64)
            if size == 0:  # all words of a text at once
                _, first, n = np.unique(block.text, return_index=True, return_counts=True)
                at, grams = at[first], grams[first]
            yield block, size, at, grams, n


def _count(texts: DataFrame, bits: int, sizes: tuple[int, ...], parts: Broadcast | None) -> DataFrame:
    """Fingerprints of all phrases of the given sizes with their counts; ``parts`` as for ``_candidates``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            pointers = batch.column("pointer").to_numpy()
            for block, size, at, grams, n in _candidates(batch, bits, sizes, parts):
                held.append((grams, n, block.second(at, size) << 32 | pointers[block.text[at]]))
                if sum(len(part[0]) for part in held) >= HELD_GRAMS:
                    yield from _added(held)
                    held = []
        if held:
            yield from _added(held)

    sums = [F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")]
    return texts.mapInArrow(run, COUNTS).groupBy("gram").agg(*sums)


def _high(pointers: np.ndarray) -> np.ndarray:
    """Pointers moved to the half of a number that bit tables go by."""
    return pointers.astype(np.uint64) << np.uint64(32)


def _phrases(texts: DataFrame, bits: int, table: Broadcast, by_pointer: bool) -> DataFrame:
    """The text of every place of a marked phrase.

    With ``by_pointer`` both documents and their phrases must be marked, else only phrases.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if by_pointer:
                batch = batch.filter(pa.array(_marked(table, _high(batch.column("pointer").to_numpy()))))
            pointers, langs = batch.column("pointer").to_numpy(), batch.column("lang").to_pylist()
            for block in _blocks(batch, bits):
                rows = []
                for level, size in ((level, size) for level, sizes in enumerate(LEVELS) for size in sizes):
                    at, grams = block.grams(size)
                    pointed = grams ^ _high(pointers[block.text[at]]) if by_pointer else grams
                    chosen = np.flatnonzero(_marked(table, pointed))
                    at, grams = at[chosen], grams[chosen]
                    if by_pointer:  # one place in each text is enough
                        _, once = np.unique(np.stack([grams, block.text[at].astype(np.uint64)]), axis=1, return_index=True)
                        at, grams = at[once], grams[once]
                    for i, gram in zip(at.tolist(), grams.view(np.int64).tolist(), strict=True):
                        text = block.text[i]
                        rows.append((gram, level, int(pointers[text]), langs[text], block.phrase(i, size)))
                if rows:
                    columns = zip(*rows, strict=True)
                    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string()]
                    arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, ["gram", "level", "pointer", "lang", "phrase"])

    return texts.mapInArrow(run, PHRASES)


def frequent_phrases(
    docs: DataFrame,
    least: int = 30,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    fingerprint_bits: int = 64,
) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for every phrase of 1 to 4 words that a language has ``least`` times.

    The empty phrase stands for all words of the language. Texts end pieces at
    ``.,;:!?`` and line ends; phrases lie within one piece. Words end at
    blanks and tabs and are compared with A-Z in lower case. Null texts are
    empty and null languages ``und``. Null or repeated ids are fine. An empty
    table gives no rows. Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    lang, text = F.coalesce(docs[lang_column], F.lit(UNKNOWN)), docs[text_column]
    # Pointers differ between copies, so no document is pointed to by all.
    pointer = F.xxhash64(docs[id_column], lang, text).bitwiseAND(F.lit(0xFFFFFFFF))
    texts = docs.select(pointer.alias("pointer"), lang.alias("lang"), text.alias("text"))

    counted, frequent = [], None
    for level, sizes in enumerate(LEVELS):
        found = checkpoint_frame(_count(texts, fingerprint_bits, sizes, frequent).where(F.col("n") >= least))
        frequent = _table(found.select("gram"))
        counted.append(found.withColumns({"level": F.lit(level), "pointer": F.col("low").bitwiseAND(F.lit(0xFFFFFFFF))}))
    counted = reduce(DataFrame.unionAll, counted)

    is_one = F.shiftright("low", 32) == F.shiftright("high", 32)
    sound, shared = counted.where(is_one), counted.where(~is_one).select("gram", "level")
    high = F.shiftleft("pointer", 32)
    table = _table(sound.select(F.col("gram").bitwiseXOR(high)).union(sound.select(high)))
    key = ["gram", "level", "pointer"]
    named = _phrases(texts, fingerprint_bits, table, by_pointer=True).dropDuplicates(key)
    found = sound.join(named, key).select("lang", "phrase", "n")
    if not shared.isEmpty():
        again = _phrases(texts, fingerprint_bits, _table(shared), by_pointer=False).join(shared, ["gram", "level"], "left_semi")
        again = again.groupBy("lang", "phrase").agg(F.count("*").alias("n"))
        found = found.unionAll(again.where(F.col("n") >= least))
    return found


def _listed(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame,
    least: int = 30,
    covered: int = 80,
    top: int | None = 2000,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Each language's phrases of 2 to 4 words that hold together best.

    A phrase cut in two has the score ``2000000 * a / (l + r)``, rounded down,
    of its count and those of its parts; its weakest cut counts. Phrases that
    a longer one accounts for, with ``covered`` percent of their places or
    more, are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score`` of the first
    ``top``, or of all if that is None. Ties go to the more frequent phrase,
    then to the one that sorts first. See ``frequent_phrases`` for odd input.
    """
    counts = checkpoint_frame(frequent_phrases(docs, least, id_column, text_column, lang_column))
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    phrases = phrases.where("size(words) > 1")

    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.withColumns(
        {"left": _listed(F.col("words"), 1, F.col("k")), "right": _listed(F.col("words"), F.col("k") + 1, F.size("words"))}
    )
    for side, n in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    # Decimals, because products may exceed 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(38, 0)) * a DIV (CAST(l AS DECIMAL(38, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest)

    size, words = F.size("words"), F.col("words")
    spans = [(start, length) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    inside = F.array(*[F.when((size > n) & (size >= start + n - 1), _listed(words, start, n)) for start, n in spans])
    longer = phrases.where("size(words) > 2").select("lang", "a", F.explode(inside).alias("phrase")).where("phrase IS NOT NULL")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    accounted = F.expr(f"CAST(100 AS DECIMAL(38, 0)) * within >= CAST({covered} AS DECIMAL(38, 0)) * a")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(accounted, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
