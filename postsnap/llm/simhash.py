"""Near-duplicate documents by SimHash fingerprints, matched through Golay codewords.

Two 64-bit fingerprints are linked when at most two bits differ. To find such
pairs without comparing all of them, a fingerprint is cut into three segments:

* two errors leave at least one of the three segments untouched, and
* the next segment, which has two errors at most, is decoded with the perfect
  binary Golay code. Words within two bits of each other always share a
  codeword within four bits of both, and every word has only one or six of
  those.

An untouched segment together with a codeword of the next one makes a key of
33 bits or more; a fingerprint has 3 to 18 keys, and linked fingerprints share one.

Fingerprints that share a key are then verified without forming pairs, whose
number would grow with the square of a group: two words differ in at most two
bits exactly when some word lies within one bit of both, so every fingerprint
joins its 65 nearest words and each of these links all that meet there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsnap.llm.batches import limit_batches
from postsnap.llm.components import connected_components
from postsnap.runtime import checkpoint_frame

MAX_BITS = 2
SEED = 42
BLOCK = 1 << 16  # shingles hashed at a time, which bounds memory for very long texts

GOLAY_POLYNOMIAL = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if
    more than half of the shingle hashes (XXH64) have it; repeated shingles
    count each time. A text with fewer words is one shingle; null and blank
    texts give 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        out = np.fromiter((_simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(out.view(np.int64))

    return simhash(text)


def _simhash(text: str | None, size: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))
    digest, set_bits, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(words) - size + 1
    for start in range(0, total, BLOCK):
        count = min(BLOCK, total - start)
        hashes = np.fromiter((digest(s, SEED) for s in islice(shingles, count)), "<u8", count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and up to six error words for every syndrome."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    single = [remainder(1 << bit) for bit in range(23)]
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            errors[syndrome].append(sum(1 << bit for bit in bits))
    upper = np.array([remainder(word << 11) for word in range(1 << 12)], np.int64)
    return upper, np.array([(e + [-1] * 6)[:6] for e in errors], np.int64)


def codeword_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and keys, one entry for each key of a fingerprint."""
    upper, errors = _golay_tables()
    parts = [(prints.astype(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    owners, keys = [], []
    for i, exact in enumerate(parts):
        word = parts[(i + 1) % len(parts)]
        near = errors[upper[word >> 11] ^ (word & 0x7FF)]
        row, column = np.nonzero(near >= 0)
        codeword = (word[row] ^ near[row, column]) >> 11  # its upper 12 bits identify it
        owners.append(row)
        keys.append(i << 34 | exact[row] << 12 | codeword)
    return np.concatenate(owners), np.concatenate(keys)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        owners, keys = codeword_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owners])], ["key", "fingerprint"])


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints at most two bits apart, enough to connect all of them.

    ``prints`` has one column, ``fingerprint``, without repeats or nulls. Every fingerprint within
    one bit of a common word is linked to the smallest of those.
    """
    keyed = prints.mapInArrow(_key_rows, "key long, fingerprint long")
    shared = keyed.groupBy("key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    near = keyed.join(shared.where("a < b"), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
    around = checkpoint_frame(near).select(
        "fingerprint", F.explode(F.transform(flips, lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("word")
    )
    meeting = around.groupBy("word").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    links = around.join(meeting.where("a < b").select("word", "a"), "word")
    return links.where("fingerprint > a").select("fingerprint", "a").distinct()


def group_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64-bit number) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest id that links lead to. The
    matching relies on two bits, the only distance offered besides 0 (equal
    fingerprints). Ids can be of any type with an order; a null id never names a component
    unless the whole component has none. Repeated rows are returned as often
    as they come. An empty table gives no rows.
    """
    if max_bits not in (0, MAX_BITS):
        raise ValueError(f"max_bits must be 0 or {MAX_BITS}, not {max_bits}")
    limit_batches(docs.sparkSession)
    printed = checkpoint_frame(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint"))
    )
    groups = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    if max_bits:
        links = connected_components(linked_fingerprints(groups.select("fingerprint")))
        groups = groups.join(links, groups.fingerprint == links.node, "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
        )
        roots = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
        groups = groups.join(roots, "root")
    else:
        groups = groups.withColumnRenamed("first_id", "component_id")
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One input row of every group of near copies: that with the smallest id.

    Groups are those of ``group_near_duplicates``. A row with a null id stays
    only if its whole group has none. Of several rows with the id that stays,
    or with null ids only, one is kept. Rows are told apart by a number of
    their own, so no row is dropped for sharing its id with another.
    """
    # The checkpoint fixes the numbers, which depend on how the input is split.
    rows = checkpoint_frame(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    row_id = F.col(f"row.`{id_column}`")
    place = F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), "number")
    placed = rows.select(place.alias("place"), F.col(f"row.`{text_column}`").alias("text"))
    groups = group_near_duplicates(placed, "place", "text", shingle_words, max_bits)
    dropped = groups.where("doc_id.number != component_id.number").select("doc_id.number")
    return rows.join(dropped, "number", "left_anti").select("row.*")
