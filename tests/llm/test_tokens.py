"""Encoding, decoding, packing and token files against the tokenizer itself."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postsnap.llm import bpe, packing, token_files
from postsnap.llm.token_ids import word_ids


def expected_ids(tokenizer, rows):
    encode = Tokenizer.from_file(tokenizer).encode
    return [encode(text or "", add_special_tokens=False).ids for _, text, _ in rows]


def test_encoding_and_decoding_whole_texts(docs, no_docs, odd_rows, tokenizer):
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    got = encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), tokenizer).alias("text")).collect()
    decode = Tokenizer.from_file(tokenizer).decode
    ids = expected_ids(tokenizer, odd_rows)
    expected = [(i, x, decode(x, skip_special_tokens=False)) for (i, _, _), x in zip(odd_rows, ids, strict=True)]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert no_docs.select(bpe.encode(F.col("text"), tokenizer)).count() == 0


def test_forced_boundaries_change_no_id(tokenizer):
    # Made up: words with marks, other scripts, special tokens and rare pairs of letters.
    rnd = random.Random(2)
    parts = ["'s", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "É", "T̈", "ß", "Σ", " ", " ", "中文", "😀", "..", "qz", "vx", "12", "ab", "The"]
    encoder, encode = bpe.FragmentEncoder(tokenizer), Tokenizer.from_file(tokenizer).encode
    for _ in range(2000):
        text = " ".join("".join(rnd.choices(parts, k=rnd.randint(1, 6))) for _ in range(3))
        got = np.frombuffer(b"".join(map(encoder.__getitem__, text.encode().split())), "<i4").tolist()
        assert got == encode(text, add_special_tokens=False).ids
        assert np.frombuffer(word_ids(tokenizer).of(text), "<i4").tolist() == got


@pytest.mark.parametrize("seed", range(4))
def test_plans_use_every_piece_once_and_waste_little(seed):
    rnd = np.random.default_rng(seed)
    lengths = np.minimum(rnd.lognormal(4 + seed, 1, 20_000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    plan, used = packing.plan_sequences(counts), np.zeros(2049, int)
    for members, times in plan:
        assert sum(members) <= 2048 and times > 0
        np.add.at(used, list(members), times)
    assert (used == counts).all()
    sequences, least = sum(times for _, times in plan), -(-lengths.sum() // 2048)
    if seed < 3:  # with mostly long pieces the bound by tokens can't be met
        assert sequences <= 1.01 * least + 1


def test_packed_pieces_rebuild_every_document(docs, no_docs, odd_rows, tokenizer):
    pieces = packing.token_pieces(docs, tokenizer, capacity=512, end_id=0)
    rows = packing.pack(pieces, capacity=512).collect()
    texts, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        if r.doc_id not in (None, 10):  # those ids repeat
            assert len(texts[r.doc_id]) == 4 * r.start
            texts[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for (doc_id, _, _), ids in zip(odd_rows, expected_ids(tokenizer, odd_rows), strict=True):
        if doc_id not in (None, 10):
            assert np.frombuffer(texts[doc_id], "<u4").tolist() == [*ids, 0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack(packing.token_pieces(no_docs, tokenizer, 512, 0), 512).count() == 0


def test_packing_rejects_lengths_that_do_not_fit(spark):
    for length in (0, 9, None):
        with pytest.raises(ValueError, match="between 1 and 8"):
            packing.pack(spark.createDataFrame([(length,)], "length int"), capacity=8)


def test_grammar_round_trip_and_random_access():
    rnd = np.random.default_rng(4)
    for ids in (np.zeros(0, int), np.zeros(5000, int), rnd.integers(0, 9, 20_000), np.tile(rnd.integers(0, 40_000, 300), 50)):
        first_rule, rules, symbols = token_files.compress(ids)
        assert (token_files.expand(symbols, rules, first_rule) == ids).all()
        uses = defaultdict(set)  # places of each pair, without those that overlap the one before
        for i, pair in enumerate(zip(symbols[:-1].tolist(), symbols[1:].tolist(), strict=True)):
            if i - 1 not in uses[pair]:
                uses[pair].add(i)
        assert max(map(len, uses.values()), default=0) < token_files.LEAST_REPEATS
        block = {
            "first_rule": first_rule,
            "rules": rules.ravel(),
            "expansions": token_files.expansion_lengths(rules, first_rule),
            "symbols": symbols,
        }
        for start, stop in np.sort(rnd.integers(0, len(ids) + 1, (50, 2)), axis=1):
            assert (token_files.decode_range(block, start, stop) == ids[start:stop]).all()
    assert len(symbols) < len(ids) / 10


def test_token_files_round_trip(spark, docs, no_docs, odd_rows, tokenizer, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"), tokenizer, end_id=2)
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    expected = sorted(
        ((i if i is not None else -1, [*ids, 2]) for (i, _, _), ids in zip(odd_rows, expected_ids(tokenizer, odd_rows), strict=True)),
        key=lambda r: r[0],
    )
    assert [r.doc_id if r.doc_id is not None else -1 for r in rows] == [i for i, _ in expected]
    start = 0
    for r in rows:
        assert r.start == start
        start += len(r.ids) // 4
    by_id = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows if r.doc_id is not None}
    assert by_id == {i: ids for i, ids in expected if i >= 0}
    token_files.write_token_files(no_docs, str(tmp_path / "none"), tokenizer, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_word_ids_equal_the_tokenizer_on_any_characters(tokenizer):
    """Made-up strings mix Latin letters, control characters, quotes, other scripts and added tokens."""
    rnd, encode, fragments = random.Random(0), Tokenizer.from_file(tokenizer).encode, bpe.FragmentEncoder(tokenizer)
    latin = [chr(i) for i in (*range(0x250), *range(0x2010, 0x2028))] + list("'s't're don't 12") * 20
    anything = latin + [chr(i) for i in range(0x250, 0x3000)] + ["<|endoftext|>", "<|StartOfText|>", "😀", "e\u0301"] * 20
    for characters in (latin, anything):
        for _ in range(3000):
            text = "".join(rnd.choices(characters, k=rnd.randrange(16)))
            expected = encode(text, add_special_tokens=False).ids
            for encoder in (word_ids(tokenizer), fragments):
                assert np.frombuffer(encoder.of(text), "<u4").tolist() == expected, ascii(text)
