"""Near-duplicate texts: word 3-shingles, MinHash signatures and LSH banding.

Texts are put in NFC form, lower-cased and split on white space; a text's
shingles are its distinct runs of three consecutive words (texts with fewer
than three words have none). Identical shingle sets are collapsed first, so
exact copies (retweet-style reposts) cost one signature. Each distinct set
gets ``bands * rows`` MinHash values; sets that agree on all values of some
band become candidates, and every candidate pair is checked with its exact
Jaccard index, so no listed pair is below the threshold. With 20 bands of
5 rows a pair at Jaccard 0.8 is found with probability above 99.9%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import nfc_text
from ..runtime import checkpoint_frame


def words_of(text: Column) -> Column:
    """Words of a text in NFC form and lower case, split on (Unicode) white space."""
    return F.filter(F.split(F.lower(nfc_text(text)), r"(?U)\s+"), lambda w: w != "")


def word_shingles(words: Column, width: int = 3) -> Column:
    """Distinct runs of ``width`` consecutive words (null for fewer words)."""
    n = F.size(words)
    return F.when(
        n >= width,
        F.array_distinct(
            F.transform(
                F.sequence(F.lit(1), n - width + 1),
                lambda i: F.array_join(F.slice(words, i, width), "\u0001"),
            )
        ),
    )


def similar_pairs(
    docs: DataFrame,
    key: str = "id",
    text: str = "text",
    threshold: float = 0.8,
    bands: int = 20,
    rows: int = 5,
) -> DataFrame:
    """Pairs (a, b), a < b as numbers, whose shingle sets have Jaccard >= threshold."""
    worded = docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
    shingled = worded.withColumn("sh", F.array_sort(word_shingles(F.col("words")))).where(F.col("sh").isNotNull())
    # Words hold no space. Joined, they are a fraction of the size of their shingles, which are made again when needed.
    texts = shingled.select(
        "key", F.array_join("words", " ").alias("words"), F.unhex(F.sha2(F.array_join("sh", "\u0002"), 256)).alias("set_id")
    )
    # Several branches below read the texts: prepare them once and
    # cut the lineage with a reliable checkpoint in the shared folder.
    texts = checkpoint_frame(texts)
    # One row per distinct shingle set.
    sets = texts.groupBy("set_id").agg(F.first("words").alias("words"))
    sh = word_shingles(F.split("words", " "))
    # MinHash: one row per (set, shingle), then one min aggregate per hash
    # function, all inside generated code.
    hashed = sets.select("set_id", F.explode(sh).alias("s")).select("set_id", F.xxhash64("s").alias("h"))
    sig = hashed.groupBy("set_id").agg(
        *[F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(bands * rows)]
    )
    band_keys = F.array(
        *[F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + j}") for j in range(rows)]) for b in range(bands)]
    )
    # The search for candidates moves two numbers for each set and band. Sets are fetched
    # by number afterwards; if two share one, the exact index below still tells them apart.
    number = F.xxhash64("set_id").alias("number")
    signatures = checkpoint_frame(sig.select(number, band_keys.alias("buckets")))
    banded = signatures.select("number", F.explode("buckets").alias("bucket"))
    candidates = (
        banded.select("bucket", F.col("number").alias("na"))
        .join(banded.select("bucket", F.col("number").alias("nb")), "bucket")
        .where("na < nb")
        .select("na", "nb")
        .distinct()
        .join(sets.select(number.alias("na"), F.col("set_id").alias("sa"), F.col("words").alias("wa")), "na")
        .join(sets.select(number.alias("nb"), F.col("set_id").alias("sb"), F.col("words").alias("wb")), "nb")
        .select("sa", "sb", word_shingles(F.split("wa", " ")).alias("sha"), word_shingles(F.split("wb", " ")).alias("shb"))
    )
    inter = F.size(F.array_intersect("sha", "shb"))
    union = F.size(F.array_union("sha", "shb"))
    set_pairs = candidates.select("sa", "sb", (inter / union).alias("jaccard")).where(
        F.col("jaccard") >= threshold
    )
    members = texts.select("key", "set_id")
    cross = (
        set_pairs.join(members.withColumnRenamed("set_id", "sa").withColumnRenamed("key", "ka"), "sa")
        .join(members.withColumnRenamed("set_id", "sb").withColumnRenamed("key", "kb"), "sb")
        .select("ka", "kb", "jaccard")
    )
    # Members of one set are exact copies of each other: Jaccard 1. These
    # pairs are part of the answer itself, so they are listed, once each.
    same = (
        members.alias("x")
        .join(members.alias("y"), "set_id")
        .where(_num("x.key") < _num("y.key"))
        .select(F.col("x.key").alias("ka"), F.col("y.key").alias("kb"), F.lit(1.0).alias("jaccard"))
    )
    pairs = cross.unionByName(same).where(F.col("ka") != F.col("kb"))
    low = F.when(_num("ka") < _num("kb"), F.col("ka")).otherwise(F.col("kb"))
    high = F.when(_num("ka") < _num("kb"), F.col("kb")).otherwise(F.col("ka"))
    return pairs.select(
        low.alias("a_id"), high.alias("b_id"), F.col("jaccard").cast("double").alias("jaccard")
    ).dropDuplicates(["a_id", "b_id"])


def _num(name: str) -> Column:
    return F.col(name).cast("decimal(38,0)")
