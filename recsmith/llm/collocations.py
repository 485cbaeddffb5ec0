"""Phrases whose words occur together more often than apart.

Counts come from stripes: a prefix of words keys a counter of the words that
follow it.  Each task merges the stripes of its texts, the shuffle brings the
stripes of a prefix together, and their counts are added word by word.  The merged
stripes give the counts of all extensions; a prefix's own total is its entry in the
stripe that is one word shorter; and the most frequent extension to either side
tells whether a longer phrase subsumes it.

A phrase can only be frequent if both phrases one word shorter are.  So tasks get a
bitmap with a bit for every frequent shorter phrase and count nothing else.  The
bitmap's size is bounded; where two phrases share a bit, something too much is
counted and dropped later, never too little.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recsmith.llm.tables import saved

#: Capitals in lower case, tabs as spaces, and the ends of pieces as a byte that UTF-8 never uses.
_END = b"\xff"
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _END * 10)
_SLICE = 2 << 20
_STRIPES = pa.schema([("lang", pa.string()), ("prefix", pa.binary()), ("slot", pa.int32()), ("next", pa.list_(pa.binary())), ("n", pa.list_(pa.int64()))])
_SALTS = 16


@dataclass(frozen=True)
class CollocationSettings:
    """Phrases have 2 to ``longest`` words and occur ``least`` times or more.  A
    longer phrase with ``subsumes`` percent of a phrase's occurrences replaces it.
    ``top``: phrases returned for each language.

    ``chunk``: bytes of text whose stripes a task merges at once.  ``bits``: size of
    the largest bitmap, in bits; smaller corpora use smaller ones.  The stripe of a
    prefix that begins with one of the words making up 1/``heavy`` of a language is
    dealt over ``slots`` tasks."""

    longest: int = 4
    least: int = 30
    subsumes: int = 80
    top: int = 2000
    chunk: int = 12 << 20
    bits: int = 1 << 30
    heavy: int = 1000
    slots: int = 64


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those of their first words and of the last word."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (left >> np.uint64(31))
    return mixed * np.uint64(0xC2B2AE3D27D4EB4F) + right


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))


def _language(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang.encode()))


class Survivors:
    """A bitmap of the phrases that are frequent, for a test without false misses."""

    def __init__(self, bits: int, pages: dict[int, bytes]):
        self.bits = bits
        self.map = np.zeros(bits // 8, "u1")
        for page, part in pages.items():
            self.map[page * 4096 : page * 4096 + len(part)] = np.frombuffer(part, "u1")

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(self.bits - 1)
        return (self.map[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("u1") & 1).astype(bool)


def _tokens(texts: list[str]) -> tuple[np.ndarray, list[bytes]]:
    """Numbers of the words of some texts, one after the other, 0 where a piece
    ends; and the words.  Texts are split in slices, so that a very long one
    never stands in memory word by word."""
    known: defaultdict[bytes, int] = defaultdict(None, {_END: 0})
    known.default_factory = known.__len__
    out = []
    whole = (b" " + _END + b" ").join(t.encode("utf-8", "replace").translate(_BYTES) for t in texts)
    at = 0
    while at < len(whole):
        cut = whole.find(b" ", at + _SLICE)
        cut = len(whole) if cut < 0 else cut
        part = whole[at:cut].replace(_END, b" " + _END + b" ").split()
        out.append(np.fromiter(map(known.__getitem__, part), "i8", len(part)))
        at = cut
    return np.concatenate(out) if out else np.empty(0, "i8"), list(known)


def _stripes(lang: str, heads: np.ndarray, words: np.ndarray, names: pa.Array, s: CollocationSettings, heavy: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stripes of some occurrences: ``heads`` has the word numbers of each prefix
    (a column per word), ``words`` the word after it."""
    if not len(words):
        return
    size = np.int64(len(names))
    key = np.zeros(len(words), "i8")
    for column in heads.T:  # prefixes are numbered anew for each word, so that keys fit 64 bits
        key = np.unique(key * size + column, return_inverse=True)[1]
    pairs, first, counts = np.unique(key * size + words, return_index=True, return_counts=True)
    heads, words = heads[first], words[first]
    slot = (hashes[words] >> np.uint64(40)).astype("i8") % s.slots
    if heads.shape[1]:
        slot = np.where(heavy[heads[:, 0]], slot, 0)
    key = pairs // size
    order = np.lexsort((slot, key))
    key, slot, heads, words, counts = key[order], slot[order], heads[order], words[order], counts[order]
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (slot[1:] != slot[:-1])])
    for low in range(0, len(starts), 1 << 17):
        begin = starts[low : low + (1 << 17)]
        end = starts[low + len(begin)] if low + len(begin) < len(starts) else len(words)
        columns = [names.take(pa.array(heads[begin, k])) for k in range(heads.shape[1])]
        prefix = pc.binary_join_element_wise(*columns, b" ") if columns else pa.array([b""] * len(begin), pa.binary())
        places = pa.array(np.r_[begin, end] - begin[0], pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(begin)), prefix, pa.array(slot[begin], pa.int32()),
            pa.ListArray.from_arrays(places, names.take(pa.array(words[begin[0] : end]))),
            pa.ListArray.from_arrays(places, pa.array(counts[begin[0] : end], pa.int64())),
        ], schema=_STRIPES)


def _count(docs: DataFrame, s: CollocationSettings, length: int, survivors: Survivors | None, heavy_words: dict[str, list[bytes]]) -> DataFrame:
    """(lang, prefix, next, n) of all phrases of ``length`` words whose parts, one
    word shorter, are among the ``survivors``; from one pass over the texts."""
    shared = docs.sparkSession.sparkContext.broadcast((survivors, heavy_words))

    def of_chunk(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        survivors, heavy_words = shared.value
        ids, words = _tokens(texts)
        names, hashes = pa.array(words, pa.binary()), _hashes(words)
        listed = set(heavy_words.get(lang, ()))
        heavy = np.fromiter((w in listed for w in words), bool, len(words))
        if survivors is None:
            ids = ids[ids > 0]
            yield from _stripes(lang, np.empty((len(ids), 0), "i8"), ids, names, s, heavy, hashes)
            return
        whole, phrase = ids > 0, _join(np.broadcast_to(_language(lang), hashes.shape), hashes)[ids]
        for k in range(1, length - 1):
            phrase = _join(phrase[: len(ids) - k], hashes[ids[k:]])
            whole = whole[: len(ids) - k] & (ids[k:] > 0)
        alive = whole & survivors.hold(phrase)
        at = np.flatnonzero(alive[:-1] & alive[1:])
        heads = np.stack([ids[at + k] for k in range(length - 1)], axis=1)
        yield from _stripes(lang, heads, ids[at + length - 1], names, s, heavy, hashes)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting[lang].append(text)
                size += len(text)
                if size >= s.chunk:
                    while waiting:
                        yield from of_chunk(*waiting.popitem())
                    size = 0
        while waiting:
            yield from of_chunk(*waiting.popitem())

    stripes = docs.mapInArrow(tasks, "lang string, prefix binary, slot int, next array<binary>, n array<long>")
    stripes = stripes.repartition("lang", "prefix", "slot")
    entries = stripes.select("lang", "prefix", "slot", F.explode(F.arrays_zip("next", "n")).alias("e"))
    merged = entries.groupBy("lang", "prefix", "slot", F.col("e.next").alias("next")).agg(F.sum("e.n").alias("n"))
    return merged.select("lang", F.col("prefix").cast("string").alias("prefix"), F.col("next").cast("string").alias("next"), "n")


def _bitmap(phrases: DataFrame, most: int) -> Survivors:
    """A bit for every phrase (lang, phrase); about 16 bits a phrase, ``most`` in all."""
    bits = 1 << 15
    n = phrases.count()
    while bits < min(16 * n, most):
        bits *= 2

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.empty(batch.num_rows, "u8")
            for i, (lang, phrase) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                value = np.array([_language(lang)])
                for word in phrase.split(b" "):
                    value = _join(value, _hashes([word]))
                out[i] = value[0]
            yield pa.RecordBatch.from_arrays([pa.array((out & np.uint64(bits - 1)).astype("i8"))], ["at"])

    at = phrases.select("lang", F.col("phrase").cast("binary")).mapInArrow(places, "at long")
    pages = at.groupBy(F.floor(F.col("at") / 32768).alias("page")).agg(F.bitmap_construct_agg(F.col("at") % 32768).alias("part"))
    return Survivors(bits, {r.page: bytes(r.part) for r in pages.collect()})  # bits / 8 bytes at most


def _phrase(prefix: Column, following: Column) -> Column:
    return F.when(prefix == "", following).otherwise(F.concat_ws(" ", prefix, following))


def _with_count(rows: DataFrame, frequent: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the count of the phrase in column ``key``.  Many phrases may
    hold the same word, so each count is given to several tasks."""
    salts = F.explode(F.lit(list(range(_SALTS)))).alias("salt")
    counts = frequent.select("lang", F.col("phrase").alias(key), F.col("n").alias(name), salts)
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)).cast("int"))
    return salted.join(counts, ["lang", key, "salt"]).drop("salt")


def frequent_phrases(docs: DataFrame, settings: CollocationSettings = CollocationSettings()) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with their counts (lang, phrase, words, n),
    and the number of words of each language (lang, total)."""
    s = settings
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text <> ''")
    single = saved(_count(docs, s, 1, None, {}), "words")
    total = single.groupBy("lang").agg(F.sum("n").alias("total"))

    def frequent(counted: DataFrame) -> DataFrame:
        phrase = _phrase(F.col("prefix"), F.col("next"))
        rows = counted.where(F.col("n") >= s.least).select("lang", phrase.alias("phrase"), "n")
        return rows.withColumn("words", F.size(F.split("phrase", " ")))

    words = frequent(single)
    # a language has at most ``heavy`` such words
    common = words.join(F.broadcast(total), "lang").where(F.col("n") * s.heavy >= F.col("total")).select("lang", "phrase").collect()
    heavy: dict[str, list[bytes]] = defaultdict(list)
    for row in common:
        heavy[row.lang].append(row.phrase.encode())
    everything = last = words
    for length in range(2, s.longest + 1):
        longer = _count(docs, s, length, _bitmap(last, s.bits), dict(heavy))
        last = frequent(saved(longer.where(F.col("n") >= s.least), "phrases"))
        everything = everything.unionByName(last)
    return everything, total


def collocations(docs: DataFrame, settings: CollocationSettings = CollocationSettings()) -> DataFrame:
    """The best phrases of each language of ``docs`` (text, lang; null is ``und``).

    Texts are put in lower case (A to Z) and end a piece at ``. , ; : ! ?`` and line
    ends; phrases lie within pieces, and overlapping occurrences all count.  A phrase
    is cut in two where its parts are most frequent together; its score is two
    million times its count ``a`` over the sum of the parts' counts ``l`` and ``r``.
    ``n``: words of the language.  Ties go to the more frequent, then to the first
    phrase.  Null and empty texts have no words; repeated rows count each."""
    s = settings
    frequent, total = frequent_phrases(docs, s)
    several = frequent.where("words > 1")
    parts = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "words", cut)
    cuts = cuts.withColumns({"first": F.array_join(F.slice(parts, F.lit(1), F.col("cut")), " "), "rest": F.array_join(F.slice(parts, F.col("cut") + 1, F.col("words")), " ")})
    cuts = _with_count(_with_count(cuts, frequent, "first", "l"), frequent, "rest", "r")
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as long)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    # the phrases one word shorter that a phrase holds, with its count
    shorter = F.explode(F.array(F.array_join(F.slice(parts, F.lit(1), F.col("words") - 1), " "), F.array_join(F.slice(parts, F.lit(2), F.col("words")), " ")))
    extended = several.where("words > 2").select("lang", shorter.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    subsumed = F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * s.subsumes
    kept = lowest.join(extended, ["lang", "phrase"], "left").where(~subsumed)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= s.top)
    return best.join(total.withColumnRenamed("total", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
