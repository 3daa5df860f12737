"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the documents that its predecessor kept and returns those it
keeps, with all their columns; the last returns their token ids and places in
training sequences. ``run`` writes each stage's result to the shared work
folder, so a stage never repeats the work of the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsnap.llm import exact_dedup, language_id, packing, simhash, substring_dedup
from postsnap.llm.token_ids import default_tokenizer
from postsnap.runtime import new_folder


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and those without a letter.

    If no document is labelled with a language, there is nothing to learn from and only those are dropped.
    """
    model = language_id.train(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if set(model.languages) <= {language_id.UNDETERMINED}:
        return docs.where(language_id.has_letter(docs["text"]))
    return docs.where(language_id.predict(docs["text"], model)["lang"] != language_id.UNDETERMINED)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; drop documents of which nothing stays."""
    cleaned = substring_dedup.remove_repeated_passages(docs, window=50)
    cleaned = cleaned.where("n_removed = 0 or n_removed < n_words")
    texts = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        texts["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(texts.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document, or piece of a long one, in training sequences of 2048 tokens, with its ids."""
    return packing.pack(packing.token_pieces(docs, default_tokenizer(), capacity=2048, end_id=0), capacity=2048)


STAGES = [
    ("language", in_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
