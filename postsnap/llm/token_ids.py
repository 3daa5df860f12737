"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Encoding is exact and fast because texts repeat their words: the tokenizer
never merges across the pieces it splits a text into, so every worker keeps the
ids of pieces it has seen, and the ids of a text are those of its pieces in a row.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED = 100_000

# Characters up to U+017F and the common dashes and quotation marks: composed already, with fixed Unicode classes.
NOT_LATIN = re.compile("[^\x00-\u017f\u2010-\u2027]").search
LATIN = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-\u017f", r"\p{N}": "0-9²³¹¼½¾", r"\s": r"\t-\r \x85\xa0"}


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def latin_splitter(description: dict) -> Callable[[str], list[str]]:
    """The split rule of a tokenizer's file, for lower-case texts without characters that NOT_LATIN finds."""
    pattern = description["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    for name, characters in LATIN.items():
        pattern = pattern.replace(name, characters)
    return re.compile(pattern).findall


class PieceIds(dict):
    """Ids of the pieces that the tokenizer splits texts into, as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[str], list[int]], cached: int = CACHED):
        self.encode, self.cached = encode, cached
        self.map_bytes = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.cached:
            self.clear()
        mapped = piece if piece.isascii() and piece.isprintable() else self.map_bytes(piece)[0][0]
        self[piece] = ids = array("I", self.encode(mapped)).tobytes()
        return ids


class WordIds(dict):
    """Ids of words (UTF-8 bytes) and of whole texts.

    A Latin text is lower-cased and split by the pattern in the tokenizer's
    file, and new pieces are encoded. Other texts are split at ASCII white
    space, and new words are encoded as a whole.
    """

    def __init__(self, path: str, cached: int = CACHED):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        self.added = re.compile("|".join(re.escape(t["content"]) for t in description["added_tokens"]) or r"(?!)").search
        self.split_latin = latin_splitter(description)
        tokenize = self.tokenizer.model.tokenize
        self.piece = PieceIds(self.tokenizer, lambda piece: [t.id for t in tokenize(piece)], cached).__getitem__

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        self[word] = ids = self._encode(word.decode())
        return ids

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, text: str | None) -> bytes:
        text = text or ""
        if self.added(text):
            return self._encode(text)
        if text.isascii() or not NOT_LATIN(text):
            return b"".join(map(self.piece, self.split_latin(text.lower())))
        return b"".join(map(self.__getitem__, text.encode().split()))


@cache
def word_ids(path: str, cached: int = CACHED) -> WordIds:
    """One cache of words for all tasks that a Python worker runs; it keeps ``cached`` pieces of Latin texts."""
    return WordIds(path, cached)


def token_ids(text: Column, tokenizer: str) -> Column:
    """A text's ids as little-endian unsigned 32-bit numbers in one binary value; null is an empty text.

    ``tokenizer`` is a file that lower-cases texts and whose pre-tokenizer splits them by a
    pattern of bracketed classes and drops white space.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        words = word_ids(tokenizer)
        return pa.array((words.of(t.as_py()) for t in texts), pa.binary())

    return encode(text)
