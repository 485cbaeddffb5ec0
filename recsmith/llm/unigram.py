"""Text as pieces of a SentencePiece vocabulary, chosen for the best total
score, and back; and the number of such pieces without listing them.

Encoding runs over a text of any length with bounded memory.  A piece spans at
most ``longest`` characters, so the best way to a boundary depends on that many
earlier ones only.  Whenever the best ways to all boundaries that a later piece
can still start from have one boundary in common, the ids up to it are final.

Counting needs no ids: words that begin alike share the scores of their common
beginning, which are kept in a trie and computed once.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recsmith.llm.vocabulary import folder_of

SPACE = "▁"  # how pieces write a space
_LITERAL = "\ud800"  # stands for that character itself; no text holds a lone surrogate


@dataclass(frozen=True)
class Vocabulary:
    """``pieces``: (score, id) of each piece, and None for what only begins one.
    ``trie``: the same by character, as (what may follow, score or None, id).
    ``texts``: what each id stands for.  ``spelled``: ids of the 256 bytes, which
    spell characters that are no piece at a score of ``unknown``.  ``pairs``:
    characters that are neighbours in some piece; all ways through a text meet
    between any others.  ``breaks``: so they do before each first space."""

    pieces: dict[str, tuple[float, int] | None]
    trie: dict[str, tuple[dict, float | None, int]]
    texts: list[bytes]
    spelled: list[int]
    unknown: float
    longest: int
    pairs: set[str]
    breaks: bool


@lru_cache(2)
def load(folder: str | None = None, name: str = "piece_bpe_32k.model") -> Vocabulary:
    """A model file.  Unigram models bring log-probabilities.  Byte-pair models
    have only the order of their merges; by Zipf's law the probability of a piece
    falls with its rank."""
    from sentencepiece import sentencepiece_model_pb2 as files

    model = files.ModelProto()
    with open(os.path.join(folder_of(folder), name), "rb") as file:
        model.ParseFromString(file.read())
    kind, ranked = files.ModelProto.SentencePiece, model.trainer_spec.model_type != files.TrainerSpec.UNIGRAM
    pieces: dict[str, tuple[float, int] | None] = {}
    texts, spelled = [], [0] * 256
    for i, p in enumerate(model.pieces):
        if p.type == kind.BYTE:
            spelled[int(p.piece[3:-1], 16)] = i
            texts.append(bytes([int(p.piece[3:-1], 16)]))
        elif p.type in (kind.NORMAL, kind.USER_DEFINED):
            texts.append(p.piece.replace(SPACE, " ").encode("utf-8"))
            # whole numbers, so that equal totals are equal however they were added
            pieces[p.piece] = (float(round((-math.log(i + 1) if ranked else p.score) * 2**20)), i)
            for end in range(1, len(p.piece)):
                pieces.setdefault(p.piece[:end], None)
        else:
            texts.append(b"")
    found = {p: x for p, x in pieces.items() if x}
    pairs = {p[i : i + 2] for p in found for i in range(len(p) - 1)}
    breaks = not any(p[1] == SPACE != p[0] for p in pairs)
    return Vocabulary(pieces, _trie(pieces), texts, spelled, min(x[0] for x in found.values()) - 10 * 2.0**20, max(map(len, found)), pairs, breaks)


def _trie(pieces: dict[str, tuple[float, int] | None]) -> dict[str, tuple[dict, float | None, int]]:
    after: dict[str, dict] = {"": {}}
    for piece in sorted(pieces):  # beginnings come first
        after[piece] = {}
        after[piece[:-1]][piece[-1]] = (after[piece], *(pieces[piece] or (None, 0)))
    return after[""]


def stream(text: Iterator[str], v: Vocabulary) -> Iterator[list[int]]:
    """Ids of a text given in parts of any length, as soon as they are final."""
    chars, at = "", 0  # from the last final boundary on
    score, back = [0.0], [(0, 0)]
    stride = 4 * v.longest
    for part in text:
        chars += part
        while at + stride + v.longest <= len(chars):
            _forward(chars, at, at + stride, v, score, back)
            at += stride
            final = _meeting(at, back)
            yield _ids(chars, final, v, back)
            chars, at, score = chars[final:], at - final, score[final:]
            back = [(start - final, i) for start, i in back[final:]]
    _forward(chars, at, len(chars), v, score, back)
    yield _ids(chars, len(chars), v, back)


def _forward(chars: str, start: int, stop: int, v: Vocabulary, score: list[float], back: list[tuple[int, int]]) -> None:
    """Carry the best scores on from the boundaries ``start`` to ``stop`` - 1 over
    all pieces that begin there; ``back`` has the last piece's start and id, or
    -1 for a character spelled in bytes."""
    reach = min(stop + v.longest, len(chars)) + 1 - len(score)
    score += [-math.inf] * reach
    back += [(-1, 0)] * reach
    for at in range(start, stop):
        here, end, spell, after = score[at], at, True, v.trie
        for char in chars[at : at + v.longest]:
            found = after.get(char)
            if found is None:
                break
            after, value, piece = found
            end += 1
            if value is not None:
                if end == at + 1:
                    spell = False
                if here + value > score[end]:
                    score[end], back[end] = here + value, (at, piece)
        if spell and here + v.unknown > score[at + 1]:
            score[at + 1], back[at + 1] = here + v.unknown, (at, -1)


def _meeting(at: int, back: list[tuple[int, int]]) -> int:
    """The last boundary that lies on the best ways to all boundaries from which
    a piece can still start."""
    ends = {at} | {start if start < at else end for end, (start, _) in enumerate(back[at + 1 :], at + 1) if start >= 0}
    while len(ends) > 1:
        last = max(ends)
        ends.remove(last)
        ends.add(back[last][0])
    return ends.pop()


def _bytes(char: str) -> bytes:
    return (SPACE if char == _LITERAL else char).encode("utf-8")


def _ids(chars: str, end: int, v: Vocabulary, back: list[tuple[int, int]]) -> list[int]:
    ids = []
    while end:
        end, piece = back[end]
        if piece >= 0:
            ids.append(piece)
        else:
            ids += [v.spelled[b] for b in reversed(_bytes(chars[end]))]
    return ids[::-1]


def _words(text: str, v: Vocabulary) -> list[str]:
    """A text with its leading space, split where no piece can cross."""
    text = text.replace(SPACE, _LITERAL)
    if not v.breaks:
        return [SPACE + text.replace(" ", SPACE)]
    words = text.split(" ")
    if "" not in words:
        return [SPACE + w for w in words]
    out, spaces = [], ""
    for w in words:  # several spaces stay with the word that follows them
        spaces += SPACE
        if w:
            out.append(spaces + w)
            spaces = ""
    return [*out, spaces] if spaces else out


_LONG = 64  # words beyond this are streamed and not remembered


def _parts(word: str) -> Iterator[str]:
    return (word[i : i + 65536] for i in range(0, len(word), 65536))


class WordPieces(dict):
    """Ids of up to ``limit`` words, as the bytes of 32-bit integers.  All ways
    through a text meet where a word ends."""

    def __init__(self, v: Vocabulary, limit: int = 400_000):
        super().__init__()
        self.vocabulary, self.limit = v, limit

    def __missing__(self, word: str) -> bytes:
        v = self.vocabulary
        if len(word) > _LONG:
            return b"".join(array("i", x).tobytes() for x in stream(_parts(word), v))
        # no piece crosses these places, such as the one before a full stop
        cuts = [] if word[1:].isalpha() else [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in v.pairs]
        if cuts:
            ids = b"".join([self[word[i:j]] for i, j in zip([0, *cuts], [*cuts, len(word)])])
        else:
            score, back = [0.0], [(0, 0)]
            _forward(word, 0, len(word), v, score, back)
            ids = array("i", _ids(word, len(word), v, back)).tobytes()
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        """Ids of a text; an empty one has none."""
        return np.frombuffer(b"".join(map(self.__getitem__, _words(text, self.vocabulary))), "i4") if text else np.empty(0, "i4")


@lru_cache(1)
def _word_pieces(folder: str | None) -> WordPieces:
    """The words that this worker remembers from one task to the next."""
    return WordPieces(load(folder))


def decode(ids: list[int], v: Vocabulary) -> str:
    """The text of ids."""
    return b"".join(map(v.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


class PieceCounts:
    """Number of pieces of words, over a trie of at most ``limit`` beginnings.

    Each beginning keeps the best score and piece count up to its end; for a
    word's last character that is the count of the word.  Very long words, as in
    text without spaces, share no beginnings and are streamed."""

    def __init__(self, v: Vocabulary, limit: int = 400_000):
        self.vocabulary, self.limit = v, limit
        self.endings: dict[str, float | None] = {}  # pieces read backwards
        for piece, found in v.pieces.items():
            if found:
                self.endings[piece[::-1]] = found[0]
                for n in range(1, len(piece)):
                    self.endings.setdefault(piece[::-1][:n], None)
        self._empty()

    def _empty(self) -> None:
        self.next: dict[tuple[int, str], int] = {}
        self.best, self.count, self.done = [0.0], [0], {}

    def of_word(self, word: str) -> int:
        known = self.done.get(word)
        if known is not None:
            return known
        if len(word) > _LONG:
            return sum(map(len, stream(_parts(word), self.vocabulary)))
        if len(self.best) >= self.limit:
            self._empty()
        v, node, way = self.vocabulary, 0, [0]
        if len(word) > 2 and word[-2:] not in v.pairs:
            count = self.done[word] = self.of_word(word[:-1]) + self.of_word(word[-1])
            return count
        for at, char in enumerate(word, 1):
            after = self.next.get((node, char))
            if after is None:
                best, count, tail = -math.inf, 0, ""
                for before, last in zip(reversed(way), reversed(word[max(0, at - v.longest) : at])):
                    tail += last
                    ending = self.endings.get(tail, 0)
                    if ending == 0:
                        break
                    if ending is not None and self.best[before] + ending >= best:
                        best, count = self.best[before] + ending, self.count[before] + 1
                if not v.pieces.get(char) and self.best[node] + v.unknown > best:
                    best, count = self.best[node] + v.unknown, self.count[node] + len(_bytes(char))
                after = self.next[node, char] = len(self.best)
                self.best.append(best)
                self.count.append(count)
            node = after
            way.append(node)
        self.done[word] = self.count[node]
        return self.count[node]

    def of(self, text: str) -> int:
        return sum(map(self.of_word, _words(text, self.vocabulary))) if text else 0


def encoded(docs: DataFrame, folder: str | None = None, most: int = 1 << 20) -> DataFrame:
    """(doc_id, ids, exact) of every row of ``docs`` (doc_id, text): its piece ids,
    and whether they decode to the same text.  A null or empty text has no ids;
    rows that repeat an id are encoded each.

    Rows are handed on as soon as they have ``most`` ids together, so that neither
    side holds more than these and one text."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    shape = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False)), T.StructField("exact", T.BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, words = load(folder), _word_pieces(folder)
        for batch in batches:
            first, ends, ids, exact = 0, [0], [], []
            for row, text in enumerate(batch.column("text"), 1):
                text = text.as_py() or ""
                ids.append(words.of(text))
                ends.append(ends[-1] + len(ids[-1]))
                exact.append(decode(ids[-1].tolist(), v) == text)
                if ends[-1] >= most or row == len(batch):
                    lists = pa.ListArray.from_arrays(pa.array(ends, "int32"), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, row - first), lists, pa.array(exact)], ["doc_id", "ids", "exact"])
                    first, ends, ids, exact = row, [0], [], []

    return docs.mapInArrow(encode, shape)


def decoded(ids: Column, folder: str | None = None) -> Column:
    """Texts of a column of piece ids; null has the empty text."""

    @F.pandas_udf("string")
    def texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in parts:
            yield pd.Series([decode(x.tolist(), load(folder)) if x is not None and len(x) else "" for x in rows], dtype=object)

    return texts(ids)


def piece_count(text: Column, folder: str | None = None) -> Column:
    """Number of pieces of a text column, as ``encoded`` would list them."""

    @F.pandas_udf("long")
    def counts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = PieceCounts(load(folder))
        for texts in parts:
            yield pd.Series([trie.of(t or "") for t in texts], dtype="int64")

    return counts(text)
