"""Byte-pair encoding with forced boundaries, and decoding.

A merge can only join two neighbouring bytes if some vocabulary token holds
them side by side. Every pair of bytes that no token holds is therefore a
certain cut: the fragments on both sides are encoded independently, and their
ids in a row are those of the whole text. White space is such a cut at any
place, since no token holds any, which leaves single words; inside a word the
remaining cuts follow from the vocabulary. Fragments repeat far more often
than texts, so each worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import json
import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from postsnap.llm.token_ids import NOT_LATIN, PieceIds, latin_splitter

CACHED = 100_000


class FragmentEncoder(dict):
    """Ids of a word (UTF-8 bytes), as an array; a word not seen yet is cut and encoded.

    ``path`` is a ``tokenizers`` file with a BPE model, an end-of-word suffix
    and a pre-tokenizer that drops white space and maps bytes to characters.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        model, added = description["model"], description["added_tokens"]
        self.suffix = model["end_of_word_suffix"]
        self.added = {token["content"]: token["id"] for token in added}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")").split
        plain = (token.removesuffix(self.suffix) for token in model["vocab"])
        self.inside = {pair for token in plain for pair in pairwise(token)}
        merges = [tuple(m) for m in model["merges"]]
        self.encode_last = self.tokenizer.model.tokenize
        self.encode_inner = BPE(model["vocab"], merges).tokenize  # adds no end-of-word suffix
        self.fragments: dict[tuple[str, bool], list[int]] = {}
        self.split_latin = latin_splitter(description)
        self.latin_piece = PieceIds(self.tokenizer, self._piece).__getitem__

    def _fragment(self, text: str, last: bool) -> list[int]:
        if (ids := self.fragments.get((text, last))) is None:
            ids = [t.id for t in (self.encode_last if last else self.encode_inner)(text)]
            if len(self.fragments) >= CACHED:
                self.fragments.clear()
            self.fragments[text, last] = ids
        return ids

    def _piece(self, piece: str) -> list[int]:
        cuts = [i + 1 for i, pair in enumerate(pairwise(piece)) if pair not in self.inside]
        bounds = [0, *cuts, len(piece)]
        return [i for a, b in pairwise(bounds) for i in self._fragment(piece[a:b], b == len(piece))]

    def __missing__(self, word: bytes) -> np.ndarray:
        ids: list[int] = []
        for part in self.split_added(word.decode()):
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part)
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self._piece(piece)
        if len(self) >= CACHED:
            self.clear()
        self[word] = packed = np.array(ids, "<i4").tobytes()
        return packed

    def of(self, text: str | None) -> bytes:
        """The ids of a whole text."""
        text = text or ""
        if NOT_LATIN(text) or any(token in text for token in self.added):
            return b"".join(map(self.__getitem__, text.encode().split()))
        return b"".join(map(self.latin_piece, self.split_latin(text.lower())))


@cache
def _encoder(path: str) -> FragmentEncoder:
    return FragmentEncoder(path)


def encode(text: Column, tokenizer: str) -> Column:
    """The ids of a whole text, an ``array<int>``; null is an empty text."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        words = _encoder(tokenizer)
        packed = [words.of(t.as_py()) for t in texts]
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return ids(text)


@cache
def _tokens(path: str) -> pa.Array:
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder, which print tokens joined by spaces, are supported")
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of a list of ids as the tokenizer prints it, special tokens included; null stays null."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(offsets), _tokens(tokenizer).take(lists.flatten()))
        return pc.if_else(pc.is_valid(lists), pc.binary_join(tokens, " "), None)

    return text(ids)
