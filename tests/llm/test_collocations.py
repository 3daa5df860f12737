"""Collocations against a count of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from postsnap.llm import collocations, queries


def counts_by_search(rows, least):
    """Every language's phrases of 0 (all words) to 4 words with their counts."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][""] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    return {(lang, phrase): n for lang, found in counts.items() for phrase, n in found.items() if n >= least}


def collocations_by_search(rows, least, covered, top):
    counts = counts_by_search(rows, least)
    found = []
    for lang in {lang for lang, _ in counts}:
        mine = {tuple(p.split(" ")): n for (of, p), n in counts.items() if of == lang and p}
        ranked = []
        for words, a in mine.items():
            if len(words) < 2:
                continue
            if any(
                len(other) > len(words)
                and 100 * n >= covered * a
                and any(other[i : i + len(words)] == words for i in range(len(other)))
                for other, n in mine.items()
            ):
                continue
            cuts = [(mine[words[:k]], mine[words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, counts[lang, ""], -score))
    return sorted(found)


def made_up_rows(count, seed):
    """Texts invented for the test: few words, so that phrases repeat."""
    rnd = random.Random(seed)
    words = ["New", "new", "york", "the", "été", "of", "a-b", "ı", "x"]
    texts = []
    for _ in range(count):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ", ", "\n", " . "]) for _ in range(rnd.randint(0, 60)))
        texts.append((text, rnd.choice(["en", "en", "fr", None])))
    return texts


@pytest.mark.parametrize("bits", [64, 6])  # so few bits that most phrases share a fingerprint
def test_counts_match_a_search(spark, docs, odd_rows, bits, monkeypatch):
    rows = made_up_rows(300, 7) + [(None, "en"), ("", None)] * 3
    frame = spark.createDataFrame([(None if i % 7 == 0 else i % 50, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    found = collocations.frequent_phrases(frame.repartition(4), least=5, fingerprint_bits=bits).collect()
    expected = counts_by_search(rows, 5)
    assert len(found) == len(expected) and {(r.lang, r.phrase): r.n for r in found} == expected
    if bits == 64:
        found = collocations.frequent_phrases(docs, least=2).collect()
        assert {(r.lang, r.phrase): r.n for r in found} == counts_by_search([r[1:] for r in odd_rows], 2)


def test_collocations_match_a_search(spark, no_docs):
    rows = made_up_rows(400, 8)
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    for covered, top in ((80, 40), (30, 2000)):
        found = collocations.collocations(frame, least=6, covered=covered, top=top)
        assert sorted(map(tuple, found.collect())) == collocations_by_search(rows, 6, covered, top)
    assert collocations.collocations(no_docs).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 10)
    text, pa = "one two three. four five, six seven eight nine ten eleven\ntwelve", collocations.pa
    batch = pa.RecordBatch.from_pydict({"pointer": [1, 2], "lang": ["en", "en"], "text": [text, "last words"]})
    blocks = list(collocations._blocks(batch, 64))
    phrases = [(int(b.text[i]), b.phrase(i, 2)) for b in blocks for i in b.grams(2)[0]]
    pieces = [(0, p.split()) for p in re.split(r"[.,\n]", text)] + [(1, ["last", "words"])]
    assert len(blocks) > 2 and phrases == [(t, " ".join(p[i : i + 2])) for t, p in pieces for i in range(len(p) - 1)]


def test_registered_columns(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text", "lang").collect()
    found = queries.phrase_collocations(spark, f"{data_root}/sf0.001")
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == collocations_by_search(rows, 30, 80, 2000)
