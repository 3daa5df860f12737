"""Token-id files compressed with a grammar (Re-Pair).

A file holds blocks of about ``BLOCK_TOKENS`` ids in ascending document order.
Within a block, frequent pairs of neighbouring ids are replaced by a new
symbol until no frequent pair is left; the block stores one rule for each new symbol, how
many ids it expands to, and the remaining symbols. With the expansion lengths
any range of ids can be decoded without its neighbours.

The files are Parquet, written and read by Spark, one shard for each range of
document ids. Columns of a block: ``shard``, ``first_token`` (ids of the shard
before it), ``doc_ids``, ``lengths`` (ids of each document), ``first_rule``
(symbols from this number on are rules), ``rules`` (left and right symbol of
each rule in turn), ``expansions`` and ``symbols``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsnap.llm.batches import limit_batches
from postsnap.llm.token_ids import word_ids

BLOCK_TOKENS = 1 << 20
CACHED_PIECES = 400_000  # about 80 MB in every worker
LEAST_REPEATS = 8  # a rule takes the room of four symbols

BLOCKS = (
    "shard int, first_token long, doc_ids array<long>, lengths array<long>, "
    "first_rule int, rules array<int>, expansions array<int>, symbols array<int>"
)
_COLUMNS = [column.split()[0] for column in BLOCKS.split(", ")]


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The first rule's number, the rules (one row of two symbols each) and the remaining symbols.

    In the end no pair occurs ``LEAST_REPEATS`` times. A round replaces a pair wherever neither
    overlapping pair is more frequent. Only new neighbours can make a pair more frequent, so later
    rounds look only at those and at pairs that were frequent and gave way.
    """
    n = len(ids)
    symbols = np.append(ids, 0).astype(np.int64)
    first_rule = following = int(symbols.max()) + 1
    after, before = np.minimum(np.arange(1, n + 2), n), np.arange(-1, n)
    open_, kept, priority = (np.full(n + 1, x) for x in (True, True, 0))
    rules = [np.zeros((0, 2), np.int64)]
    while True:
        at = np.flatnonzero(open_)
        at = at[after[at] < n]
        pairs = symbols[at] << 32 | symbols[after[at]]
        bits = len(at).bit_length() + 1
        bucket = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
        often = np.flatnonzero(np.bincount(bucket, minlength=1 << bits)[bucket] >= LEAST_REPEATS)
        at, pairs, bucket = at[often], pairs[often], bucket[often]
        open_[:] = False
        open_[at] = True
        if not len(at):
            kept[n] = False
            return first_rule, np.concatenate(rules), symbols[kept]

        # One pair of each bucket has its turn; others stay open for the next rounds.
        pair_of = np.zeros(1 << bits, np.int64)
        pair_of[bucket] = pairs
        turn = pair_of[bucket] == pairs
        at, bucket = at[turn], bucket[turn]
        count = np.bincount(bucket, minlength=1 << bits)
        often = count[bucket] >= LEAST_REPEATS
        open_[at[~often]] = False
        at, bucket = at[often], bucket[often]

        own = priority[at] = count[bucket] << bits | bucket
        left, right = priority[before[at]], priority[after[at]]
        priority[at] = 0
        place = np.arange(len(at))
        in_run = place - np.maximum.accumulate(np.where(left == own, 0, place))
        chosen = (own >= left) & (own >= right) & (in_run % 2 == 0)  # equal pairs that overlap take turns
        at, bucket = at[chosen], bucket[chosen]
        # The most frequent pair always keeps half of its places, so no round is in vain.
        uses = np.bincount(bucket, minlength=1 << bits)
        used = np.flatnonzero(uses >= LEAST_REPEATS // 2)
        enough = uses[bucket] >= LEAST_REPEATS // 2
        at, bucket = at[enough], bucket[enough]
        rules.append(np.stack([pair_of[used] >> 32, pair_of[used] & 0xFFFFFFFF], axis=1))
        number = uses
        number[used] = np.arange(following, following + len(used))
        symbols[at] = number[bucket]
        following += len(used)
        gone = after[at]
        kept[gone] = open_[gone] = False
        after[at] = after[gone]
        before[after[at]] = at
        open_[at] = open_[before[at]] = True


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int, expansions: np.ndarray | None = None) -> np.ndarray:
    """The ids that some symbols stand for; ``expansions`` are the rules' lengths, if known."""
    if expansions is None:
        expansions = expansion_lengths(rules, first_rule)
    sizes = np.ones(len(symbols), np.int64)
    nested = np.flatnonzero(symbols >= first_rule)
    sizes[nested] = expansions[symbols[nested] - first_rule]
    at = np.cumsum(sizes) - sizes
    ids = np.empty(sizes.sum(), np.int64)
    ids[at] = symbols
    at, rule = at[nested], symbols[nested] - first_rule
    while len(at):  # every rule's left symbol takes its place, and the right one follows
        left, right = rules[rule].T
        before = np.ones(len(at), np.int64)
        longer = left >= first_rule
        before[longer] = expansions[left[longer] - first_rule]
        ids[at], ids[at + before] = left, right
        at, rule = np.concatenate([at, at + before]), np.concatenate([left, right]) - first_rule
        at, rule = at[rule >= 0], rule[rule >= 0]
    return ids


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for; rules only use symbols made before them."""
    lengths = np.ones(first_rule + len(rules), np.int64)
    for number, (left, right) in enumerate(rules.tolist(), first_rule):
        lengths[number] = lengths[left] + lengths[right]
    return lengths[first_rule:]


def decode_range(block: dict, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a block, expanding only the symbols that hold them."""
    symbols, first_rule = np.asarray(block["symbols"], np.int64), block["first_rule"]
    expansions = np.asarray(block["expansions"], np.int64)
    sizes = np.ones(len(symbols), np.int64)
    nested = symbols >= first_rule
    sizes[nested] = expansions[symbols[nested] - first_rule]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    before = ends[low] - sizes[low] if low < len(ends) else start
    ids = expand(symbols[low:high], np.asarray(block["rules"], np.int64).reshape(-1, 2), first_rule, expansions)
    return ids[start - before : stop - before]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write every document's ids, each followed by ``end_id``, to a new folder.

    Documents are in ascending order of their ids, null first; repeated ids
    are all written. A null or empty text has only ``end_id``. An empty table
    gives a folder without blocks.
    """
    limit_batches(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, written = word_ids(tokenizer, CACHED_PIECES), TaskContext.get().partitionId(), 0
        names, ids, size = [], [], 0

        def block() -> pa.RecordBatch:
            first_rule, rules, symbols = compress(np.frombuffer(b"".join(ids), "<u4"))
            lengths = [len(i) // 4 for i in ids]
            lists = (names, lengths, rules.ravel(), expansion_lengths(rules, first_rule), symbols)
            doc_ids, lengths, *numbers = (
                pa.ListArray.from_arrays([0, len(values)], pa.array(values, kind))
                for values, kind in zip(lists, (pa.int64(), pa.int64(), *[pa.int32()] * 3), strict=True)
            )
            shard_, first, rule = pa.array([shard], pa.int32()), pa.array([written]), pa.array([first_rule], pa.int32())
            return pa.RecordBatch.from_arrays([shard_, first, doc_ids, lengths, rule, *numbers], _COLUMNS)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                names.append(name)
                ids.append(words.of(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    written, names, ids, size = written + size, [], [], 0
        if names:
            yield block()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path, compression="zstd")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit numbers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                rules, sizes, symbols = (block[c].values.to_numpy().astype(np.int64) for c in ("rules", "expansions", "symbols"))
                ids = expand(symbols, rules.reshape(-1, 2), block["first_rule"].as_py(), sizes).astype("<u4")
                ends = np.cumsum(block["lengths"].values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                parts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                columns = [block["doc_ids"].values, pa.array(starts + block["start"].as_py()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each shard, of which there are as many as write tasks.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("first_token") + F.col("before"))
    needed = placed.select("start", "doc_ids", "lengths", "first_rule", "rules", "expansions", "symbols")
    return needed.mapInArrow(documents, "doc_id long, start long, ids binary")
