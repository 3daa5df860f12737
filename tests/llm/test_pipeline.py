"""The corpus pipeline and its stages on small tables."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

# Made up for the tests: texts that have nothing in common, and a long one.
RND = random.Random(6)
TEXTS = [" ".join(f"w{RND.randrange(10_000)}" for _ in range(n)) for n in (40, 60, 80, 3000)]


@pytest.fixture
def unlabelled(spark):
    rows = [*enumerate(TEXTS), (10, None), (11, "12 34 !!"), (12, TEXTS[0])]
    return spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")


def test_sequences_are_rebuilt_from_the_result(spark, unlabelled, tokenizer, tmp_path):
    unlabelled.write.parquet(str(tmp_path / "documents.parquet"))
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences[r.sequence_id]) == r.offset
        ids = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id] += ids
        documents[r.doc_id].append((r.piece, ids))
    assert all(len(s) <= 2048 for s in sequences.values())
    encode = Tokenizer.from_file(tokenizer).encode
    found = {i: [x for _, ids in sorted(pieces) for x in ids] for i, pieces in documents.items()}
    assert found == {i: [*encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}


def test_documents_without_language_labels_stay(spark, unlabelled):
    kept = corpus_pipeline.in_known_language(spark, unlabelled, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2, 3, 12]
    undetermined = unlabelled.fillna("und", "lang")
    assert corpus_pipeline.in_known_language(spark, undetermined, "").count() == 5


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c, d = TEXTS
    rows = [(None, a), (None, a.upper()), (3, b), (2, b.upper()), (3, c), (None, c), (5, d), (5, d)]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text.lower(), r.doc_id) for r in kept) == sorted([(a, None), (b, 2), (c, 3), (d, 5)])
