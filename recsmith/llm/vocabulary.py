"""Tokenizer vocabularies, loaded once in each Python worker, and token ids of
whole texts with the ids of recent words at hand."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

#: How the byte-pair vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def folder_of(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(2)
def byte_pairs(folder: str | None = None):
    """The byte-level BPE of 50,257 ids."""
    import tiktoken

    with open(os.path.join(folder_of(folder), "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class _Irregular(Exception):
    """White space that belongs to no single word."""


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of words that follow a space.

    The vocabulary never joins text across a space that a visible character
    follows, so a text's ids are those of its words one after another.  At most
    two generations of ``limit`` words are kept, and none of over ``LONG``
    characters, as in text without spaces."""

    LONG = 64

    def __init__(self, encoding, limit: int = 250_000):
        super().__init__()
        self.encoding, self.limit, self.old = encoding, limit, {}

    def __missing__(self, word: str) -> bytes:
        if len(word) > self.LONG and not word[0].isspace():
            return np.array(self.encoding.encode_ordinary(" " + word), "<u4").tobytes()
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        ids = self.old.get(word)
        if ids is None:
            if not word or word[0].isspace():
                raise _Irregular
            ids = np.array(self.encoding.encode_ordinary(" " + word), "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a whole text.  The end-of-text mark counts as one token."""
        if END_OF_TEXT in text:
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        first, *words = text.split(" ")
        try:
            return np.array(self.encoding.encode_ordinary(first), "<u4").tobytes() + b"".join(map(self.__getitem__, words))
        except _Irregular:
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
