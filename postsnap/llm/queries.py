"""The operators applied to whole tables of a folder.

Every function takes a Spark session and the folder that holds the tables as
``NAME.parquet``, and returns the operator's full result in a form that is
easy to compare: ids, numbers and digests in place of texts and token lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsnap.llm import bpe, collocations, exact_dedup, importance, language_id, language_model, license_notices, neighbours, packing, simhash, substring_dedup, token_files
from postsnap.llm.batches import limit_batches
from postsnap.llm.token_ids import default_tokenizer
from postsnap.runtime import new_folder

TARGET_DOCUMENTS = 20_000  # about as many good documents describe what is wanted


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the equal one with the largest id, which stays."""
    marked = exact_dedup.mark_duplicates(_documents(spark, tables), keep="largest")
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near copies."""
    groups = simhash.group_near_duplicates(_documents(spark, tables), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document once passages of 50 words that earlier documents have are gone."""
    cleaned = substring_dedup.remove_repeated_passages(_documents(spark, tables), window=50)
    words = F.regexp_replace(F.btrim(F.coalesce("kept_text", F.lit("")), F.lit(" \t\n\x0b\f\r")), "[ \\x09-\\x0D]+", " ")
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_documents(spark, tables), default_tokenizer(), capacity=2048, end_id=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    limit_batches(spark)
    encoded = _documents(spark, tables).select("doc_id", bpe.encode(F.col("text"), default_tokenizer()).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), default_tokenizer()), 256).alias("decoded_sha256"),
    )


def documents_from_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Position, length and checksum of every document, read back from compressed token files."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables), path, default_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out).withColumnRenamed("doc_id", "id"))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of every document, learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = _documents(spark, tables).withColumn("is_training", F.coalesce(~held_out, F.lit(True)))
    scores = language_model.score_documents(docs)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scores.columns[1:])


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A sample of documents that read like those labelled good, as large as the labels' share of good ones."""
    docs = _documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    found = labels.agg(F.avg("quality").alias("share"), F.sum("quality").alias("good")).first()
    # An even sample of the good ones, small enough that no text is shuffled to find them.
    part = min(1.0, TARGET_DOCUMENTS / max(found.good or 0, 1))
    sampled = labels.where("quality = 1").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < part * (1 << 32))
    good = docs.join(F.broadcast(sampled.select("doc_id")), "doc_id", "left_semi").select("text")
    return importance.resample(docs, good, found.share or 0.0)


def license_notices_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents name licenses, and the licenses they name or whose notices they contain."""
    found = license_notices.find_license_notices(_documents(spark, tables))
    names = F.create_map(*[F.lit(x) for pair in license_notices.PHRASES.items() for x in pair])
    named = F.array_distinct(F.transform("phrases", lambda p: names[p]))
    listed = F.array_union(named, F.col("notices.label"))
    named_whole = F.when(F.size("phrases") > 0, 1.0).otherwise(0.0)
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join(F.sort_array(named), ",").alias("base_labels"),
        F.array_join(F.sort_array(listed), ",").alias("labels"),
        F.greatest(named_whole, F.array_max("notices.share")).alias("score"),
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of every language that hold together best."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    return collocations.collocations(docs, least=30, covered=80, top=2000)
