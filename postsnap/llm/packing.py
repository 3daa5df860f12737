"""Best-fit packing of token sequences into training sequences of fixed length.

The plan depends only on how many pieces there are of each length, a histogram
with at most ``capacity`` entries:

1. Patterns are combinations of two or three lengths that fill a sequence
   exactly. Non-negative least squares fits how often to use each pattern, so
   that together they use up the histogram.
2. Counts are rounded and limited to the pieces there are.
3. The residual pieces are packed by first-fit decreasing, a whole group of
   equal sequences at a time.

Spark numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsnap.llm.batches import limit_batches
from postsnap.llm.token_ids import token_ids
from postsnap.runtime import checkpoint_frame

PARTNERS = 12  # three-piece patterns tried for each length
FIT_STEPS = 300
SLICES = 32  # parts in which pieces of one length are numbered


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's ids and one ``end_id``, cut where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).
    A null or empty text is a piece that holds only ``end_id``.
    """
    limit_batches(docs.sparkSession)
    width = 4 * capacity
    ended = docs.select(
        F.col(id_column).alias("doc_id"),
        F.concat(token_ids(F.col(text_column), tokenizer), F.lit(end_id.to_bytes(4, "little"))).alias("all"),
    )
    cuts = F.sequence(F.lit(0), F.floor((F.octet_length("all") - 1) / width).cast("int"))
    parts = F.transform(cuts, lambda i: F.substring(F.col("all"), i * width + 1, F.lit(width)))
    return ended.select("doc_id", F.posexplode(parts).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.floor(F.octet_length("ids") / 4).alias("length"),
        "ids",
    )


def _patterns(counts: np.ndarray) -> np.ndarray:
    """Pairs and triples of existing lengths that fill a sequence; pairs have 0 as third length."""
    capacity = len(counts) - 1
    first = np.arange(1, capacity)
    share = np.linspace(0, 1, PARTNERS)
    second = np.rint(first[:, None] + share * ((capacity - first[:, None]) // 2 - first[:, None])).astype(int)
    triples = np.stack([np.broadcast_to(first[:, None], second.shape), second, capacity - first[:, None] - second], -1)
    pairs = np.stack([first, capacity - first, np.zeros_like(first)], -1)
    found = np.unique(np.sort(np.concatenate([pairs, triples.reshape(-1, 3)]), axis=1), axis=0)
    found = found[(found >= 0).all(axis=1) & (found[:, 1] > 0)]
    exists = counts > 0
    exists[0] = True
    return found[exists[found].all(axis=1)]


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats x >= 0 that minimise |Ax - counts|², by accelerated projected gradients."""
    target = counts.astype(float)
    target[0] = 0
    used = np.bincount(patterns[patterns > 0], minlength=len(counts))
    step = 1 / (3 * max(1, used.max()))  # column sums times row sums bound the norm of AᵀA
    x = ahead = np.zeros(len(patterns))
    for i in range(FIT_STEPS):
        fitted = np.bincount(patterns.ravel(), np.repeat(ahead, 3), len(counts))
        fitted[0] = 0
        previous, x = x, np.maximum(0, ahead - step * (fitted - target)[patterns].sum(axis=1))
        ahead = x + i / (i + 3) * (x - previous)
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many such sequences to make.

    ``counts[n]`` is the number of pieces of length n; the last entry is that
    of the capacity. The plan uses every piece exactly once.
    """
    left = counts.astype(np.int64).copy()
    capacity = len(left) - 1
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = _patterns(left)
    repeats = np.rint(_fit(patterns, left)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = Counter(int(n) for n in patterns[k] if n)
        times = min(int(repeats[k]), *(int(left[n]) // m for n, m in lengths.items()))
        if times:
            plan.append((tuple(lengths.elements()), times))
            for n, m in lengths.items():
                left[n] -= m * times

    lengths = [int(n) for n in np.flatnonzero(left)]
    while lengths:
        room, chosen = capacity, Counter()
        at = len(lengths) - 1
        while at >= 0:
            n = lengths[at]
            fits = min(room // n, int(left[n]))
            if fits:
                chosen[n] = fits
                room -= fits * n
            at = min(at, bisect_right(lengths, room)) - 1
        times = min(int(left[n]) // m for n, m in chosen.items())
        plan.append((tuple(chosen.elements()), times))
        for n, m in chosen.items():
            left[n] -= m * times
        lengths = [n for n in lengths if left[n]]
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For runs of equally long pieces: length and first number (one sorted key), first sequence, offset."""
    slots, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            slots.append((n, times, sequence, offset))
            offset += n
        sequence += times
    length, times, sequence, offset = np.array(slots, np.int64).reshape(-1, 4).T
    order = np.argsort(length, kind="stable")
    length, times, sequence, offset = length[order], times[order], sequence[order], offset[order]
    before = np.cumsum(times) - times
    number = before - before[np.searchsorted(length, length)]
    return length << 44 | number, sequence, offset


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the piece's place in that sequence, without gaps) to every piece.

    ``pieces`` needs a column ``length`` with whole numbers from 1 to
    ``capacity``; other values, nulls included, raise ValueError. Repeated
    rows are packed as often as they come. Columns that already have the
    added names are replaced. The input is computed once and checkpointed.
    """
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    slice_ = F.pmod(F.xxhash64(*others), F.lit(SLICES)).cast("int")
    rows = checkpoint_frame(pieces.select(F.struct(*others).alias("row"), slice_.alias("slice")))
    # At most capacity * SLICES rows reach the driver.
    sizes = rows.groupBy(F.col("row.length").alias("length"), "slice").count().collect()
    if any(s.length is None or not 1 <= s.length <= capacity for s in sizes):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = np.zeros((capacity + 1, SLICES), np.int64)
    for s in sizes:
        counts[s.length, s.slice] = s["count"]
    numbered_before = np.cumsum(counts, axis=1) - counts
    keys, sequences, offsets = _places(plan_sequences(counts.sum(axis=1)))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, part: pa.Array, rank: pa.Array) -> pa.Array:
        n = length.to_numpy().astype(np.int64)
        number = numbered_before[n, part.to_numpy()] + rank.to_numpy() - 1
        slot = np.searchsorted(keys, n << 44 | number, side="right") - 1
        sequence = sequences[slot] + number - (keys[slot] & ((1 << 44) - 1))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offsets[slot])], ["sequence_id", "offset"])

    same = Window.partitionBy("row.length", "slice").orderBy("row")
    ranked = rows.withColumn("rank", F.row_number().over(same))
    placed = ranked.select("row", place(F.col("row.length"), "slice", "rank").alias("place"))
    return placed.select("row.*", "place.*")
