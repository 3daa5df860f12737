"""Removal of passages that an earlier document already has.

A passage is any run of ``window`` words. Every window gets a Rabin-Karp hash;
Spark counts the hashes over all documents and finds the smallest document id
of each. A document loses the words of all windows that start in a document
with a smaller id, merged into the longest possible intervals.

Most windows occur once, and shuffling all of them would cost several times
the text. So the first count is over anchors: a window's anchor is the smallest
hash among its runs of ``ANCHOR_WORDS`` words. Equal windows have equal
anchors, and neighbouring windows mostly share theirs, which leaves about one
in twenty to count. Only windows whose anchor occurs in several documents can
repeat, and their own hashes are counted next.

After either count a document is told only what it holds as the first or only
one; whatever else it has must occur elsewhere. So counts go back to documents
as one bounded list each, and no group of equal windows is ever expanded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsnap.llm.batches import limit_batches

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
SLICE_BYTES = 1 << 22  # text hashed at a time, unless a single text is longer
BLOCK = 1 << 16
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@cache
def _powers(base: int, count: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (count - 1)`` modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    blocks = _powers(pow(base, BLOCK, 1 << 64), 1 << max(1, int(exponents.max(initial=0) // BLOCK).bit_length()))
    return _powers(base, BLOCK)[exponents % BLOCK] * blocks[exponents // BLOCK]


def _sums_before(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values[i] * BASE ** i`` over all i below each position in ``at`` (ascending)."""
    out, total = np.zeros(len(at), np.uint64), np.zeros(1, np.uint64)
    for start in range(0, len(values), BLOCK):
        part = values[start : start + BLOCK]
        scale = np.uint64(pow(BASE, start, 1 << 64))
        sums = np.concatenate([total, total + np.cumsum(part * _powers(BASE, BLOCK)[: len(part)]) * scale])
        lo, hi = np.searchsorted(at, [start, start + len(part)], side="right")
        out[lo:hi] = sums[at[lo:hi] - start]
        total = sums[-1:]
    return out


def _rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]``; both bounds ascend."""
    sums = _sums_before(values, ends) - _sums_before(values, starts)
    return _mix(sums * _power(pow(BASE, -1, 1 << 64), starts))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class _Windows:
    """All windows of some texts: ``text`` (position of the text), ``start`` (its first word), ``hash``, ``anchor``."""

    def __init__(self, texts: pa.Array, size: int):
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
        self.data = b"\n".join(encoded)
        data = np.frombuffer(self.data, np.uint8)
        blank = np.concatenate([[True], WHITE_SPACE[data], [True]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        self.word_start, self.word_end = edges[::2], edges[1::2]
        text_end = np.cumsum([len(t) + 1 for t in encoded])
        self.first = np.concatenate([[0], np.searchsorted(self.word_start, text_end)])
        self.n_words = np.diff(self.first)

        counts = np.maximum(self.n_words - size + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.start = np.arange(len(self.text)) + np.repeat(self.first[:-1] - np.cumsum(counts) + counts, counts)
        self.hash = self.anchor = np.zeros(0, np.uint64)
        if len(self.text):
            bytes_ = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
            words = _rolling(bytes_[data], self.word_start, self.word_end)
            self.hash = _rolling(words, self.start, self.start + size)
            short = min(ANCHOR_WORDS, size)
            at = np.arange(len(words) - short + 1)
            self.anchor = _window_minimum(_rolling(words, at, at + short), size - short + 1)[self.start]

    def anchor_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """First windows of the runs that share an anchor, and each window's run."""
        new = np.ones(len(self.text), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (self.text[1:] != self.text[:-1])
        return np.flatnonzero(new), np.cumsum(new) - 1

    def candidates(self, single: pa.Array) -> np.ndarray:
        """Windows whose anchor is not in their text's list ``single``."""
        heads, run = self.anchor_runs()
        alone = _listed(self.text[heads], self.anchor[heads], single)
        return np.flatnonzero(~alone[run]) if len(run) else run

    def without(self, text: int, removed: np.ndarray) -> str:
        """A text without the words marked in ``removed``; what stays keeps its own spacing."""
        begin, end = self.first[text : text + 2]
        marks = np.concatenate([[True], removed[begin:end], [True]])
        runs = begin + np.flatnonzero(marks[1:] != marks[:-1]).reshape(-1, 2)
        kept = (self.data[self.word_start[a] : self.word_end[b - 1]] for a, b in runs)
        return b" ".join(kept).decode("utf-8", "surrogatepass")


def _listed(text: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its text."""
    mark = np.uint64(BASE)
    held = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(lists)), sizes).astype(np.uint64)
    return np.isin(values + text.astype(np.uint64) * mark, held + owner * mark)


def _lists(text: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Ranges of rows that hold about ``SLICE_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    return (slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if a < b)


def _joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """One row per input row: ``row`` (a struct of all input columns), ``kept_text``, ``n_words``, ``n_removed``.

    Words end at ASCII white space and are compared unchanged. A text that
    loses nothing is returned as it is, null included. Rows with a null id
    lose nothing and take nothing from others; of rows with equal ids neither
    takes from the other. Texts shorter than ``window`` words stay whole. An
    empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    hashes = pa.list_(pa.int64())
    result = pa.struct({"kept_text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()})

    @F.arrow_udf("array<long>")
    def anchors(texts: pa.Array) -> pa.Array:
        parts = []
        for rows in _slices(texts):
            windows = _Windows(texts[rows], window)
            heads, _ = windows.anchor_runs()
            parts.append(_lists(windows.text[heads], windows.anchor[heads], rows.stop - rows.start))
        return _joined(parts, hashes)

    @F.arrow_udf("array<long>")
    def candidates(texts: pa.Array, single: pa.Array) -> pa.Array:
        parts = []
        for rows in _slices(texts):
            windows = _Windows(texts[rows], window)
            at = windows.candidates(single[rows])
            parts.append(_lists(windows.text[at], windows.hash[at], rows.stop - rows.start))
        return _joined(parts, hashes)

    @F.arrow_udf("struct<kept_text: string, n_words: long, n_removed: long>")
    def clean(texts: pa.Array, named: pa.Array, single: pa.Array, first: pa.Array) -> pa.Array:
        parts = []
        for rows in _slices(texts):
            windows, part = _Windows(texts[rows], window), texts[rows]
            at = windows.candidates(single[rows])
            at = at[~_listed(windows.text[at], windows.hash[at], first[rows])]
            at = at[named[rows].to_numpy(zero_copy_only=False)[windows.text[at]]]
            edges = np.zeros(windows.first[-1] + 1, np.int64)
            np.add.at(edges, windows.start[at], 1)
            np.add.at(edges, windows.start[at] + window, -1)
            removed = np.cumsum(edges) > 0
            n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[windows.first])
            if n_removed.any():
                kept = part.to_pylist()
                for i in np.flatnonzero(n_removed):
                    kept[i] = windows.without(i, removed)
                part = pa.array(kept, pa.string())
            fields = [part, pa.array(windows.n_words), pa.array(n_removed)]
            parts.append(pa.StructArray.from_arrays(fields, fields=list(result)))
        return _joined(parts, result)

    # Else a filter on what stays would clean every text a second time.
    clean = clean.asNondeterministic()

    text = docs[text_column]
    single = (
        docs.select(docs[id_column].alias("id"), F.explode(anchors(text)).alias("anchor"))
        .groupBy("anchor")
        .agg(F.min("id").alias("single_id"), F.max("id").alias("last"))
        .where("single_id = last")
        .groupBy("single_id")
        .agg(F.collect_list("anchor").alias("single"))
    )
    # Building the hash tables on the lists spares a sort of the texts, and
    # both uses of `told` read one shuffle of them.
    told = docs.join(single.hint("shuffle_hash"), docs[id_column] == single.single_id, "left")
    first = (
        told.select(docs[id_column].alias("id"), F.explode(candidates(text, single.single)).alias("hash"))
        .groupBy("hash")
        .agg(F.min("id").alias("first_id"))
        .where("first_id IS NOT NULL")
        .groupBy("first_id")
        .agg(F.collect_list("hash").alias("first"))
    )
    told = told.join(first.hint("shuffle_hash"), docs[id_column] == first.first_id, "left")
    cleaned = clean(text, docs[id_column].isNotNull(), single.single, first["first"])
    return told.select(F.struct(docs["*"]).alias("row"), cleaned.alias("cleaned")).select("row", "cleaned.*")
