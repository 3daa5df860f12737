import os

import pytest

# Texts made up for the tests: nulls, blanks, repeats, near copies, a very long one.
PASSAGE = " ".join(f"shared{i}" for i in range(60))
LONG = " ".join(f"word{i % 977} {i}" for i in range(30_000))
ROWS = [
    (1, "the cat sat on the mat", "en"),
    (2, "the cat sat on the mat", "en"),
    (3, None, "en"),
    (4, "", None),
    (5, " \t\n", "fr"),
    (6, "le chat est sur la chaise été", "fr"),
    (7, f"before {PASSAGE} after", "en"),
    (8, f"other {PASSAGE}  tail\tend", "en"),
    (9, LONG, "en"),
    (10, LONG + " more", "en"),
    (10, LONG + " more", "en"),
    (None, "a row without an id", "en"),
    (None, f"{PASSAGE}", None),
    (11, "12 34 !!", "en"),
]
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="session")
def odd_rows():
    return ROWS


@pytest.fixture(scope="session")
def docs(spark):
    """The rows with extra columns that are named like the operators' own."""
    frame = spark.createDataFrame(ROWS, SCHEMA)
    return frame.selectExpr("*", "doc_id AS keep_id", "'x' AS fingerprint", "1 AS row", "2 AS length", "3 AS kept_text", "4 AS id")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
