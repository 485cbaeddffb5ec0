"""Packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut, the others stay whole.  Pieces are
dealt to parts of bounded size and packed there by best-fit decreasing.  Dual
feasible functions give a lower bound on the sequences that a part needs; a
part that meets its bound is certified.  Parts with a gap pool the pieces of
their unfilled sequences, deal them anew and pack them again, and each pool
keeps the better of both packings.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith.llm.tables import saved
from recsmith.llm.vocabulary import WordIds, byte_pairs


@dataclass(frozen=True)
class PackingSettings:
    """``size``: tokens of a sequence.  ``end``: id that closes a document.
    ``part``: expected number of pieces packed by one task.  ``rounds``: how
    often parts with a gap exchange pieces at most."""

    size: int = 2048
    end: int = 0
    part: int = 100_000
    rounds: int = 2
    tokenizers: str | None = None


def cut(docs: DataFrame, s: PackingSettings) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of every document; only
    the first piece of a cut document may be shorter than a sequence.  A null or
    empty text has just the closing id."""
    end = np.array([s.end], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(byte_pairs(s.tokenizers))
        for docs in batches:
            rows = []
            for doc_id, text in zip(docs["doc_id"], docs["text"]):
                ids = words.of(text or "") + end
                n = len(ids) // 4
                stops = range((n - 1) % s.size + 1, n + 1, s.size)
                for k, stop in enumerate(stops):
                    start = max(0, stop - s.size)
                    rows.append((doc_id, k, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def bound(lengths: np.ndarray, size: int) -> int:
    """Fewest sequences that pieces of these lengths can need, by two families
    of dual feasible functions."""
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=size + 1)
    lengths = np.arange(size + 1)
    total, number = np.cumsum(counts * lengths), np.cumsum(counts)
    best = -(-int(total[-1]) // size)
    for a in range(1, size // 2 + 1):
        # longer than size - a counts as a full sequence, shorter than a as nothing
        large = int(number[-1] - number[size - a])
        best = max(best, large - (-int(total[size - a] - total[a - 1]) // size))
    for k in range(1, 33):
        whole = (k + 1) * lengths % size == 0
        weight = np.where(whole, k * lengths, (k + 1) * lengths // size * size)  # in units of 1 / (k * size)
        best = max(best, -(-int((counts * weight).sum()) // (k * size)))
    return best


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Number of the sequence of each piece: longest pieces first, each into the
    fullest sequence that still has room."""
    room: list[list[int]] = [[] for _ in range(size + 1)]
    there = 0  # bit r: some sequence has exactly r tokens left
    out, opened = np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = there >> n
        if fits:
            left = n + (fits & -fits).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                there ^= 1 << left
        else:
            left, at, opened = size, opened, opened + 1
        out[i] = at
        if left > n:
            room[left - n].append(at)
            there |= 1 << (left - n)
    return out


def _packer(turn: int, size: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs a part; an exchange keeps the sequences it came with if packing
    anew needs as many."""

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="part").sort_values("item")
        lengths = rows["length"].to_numpy()
        bins = best_fit(lengths, size)
        if turn and bins.max() + 1 >= rows["sequence"].nunique():
            return rows.assign(gap=0)
        return rows.assign(sequence=(turn << 58) + (int(key[0]) << 32) + bins, gap=int(bins.max() + 1 - bound(lengths, size)))

    return packed


def pack(docs: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its sequence_id and offset."""
    s = settings
    pieces = saved(cut(docs, s).withColumn("item", F.monotonically_increasing_id()), "pieces")
    open_items = pieces.where(F.col("length") < s.size).select("item", "length", F.lit(0).cast("long").alias("sequence"), F.lit(1).alias("gap"))
    shape, done = "item long, length long, sequence long, gap int", []
    for turn in range(s.rounds + 1):
        count = open_items.count()
        if not count:
            break
        parts = -(-count // s.part)
        # an exchange moves whole sequences, so that each pool can keep them
        key = F.pmod(F.xxhash64("sequence" if turn else "item", F.lit(turn)), F.lit(parts)).alias("part")
        packed = saved(open_items.withColumn("part", key).groupBy("part").applyInPandas(_packer(turn, s.size), shape), "packed")
        full = packed.groupBy("sequence").agg(F.sum("length").alias("filled"))
        packed = packed.join(full, "sequence")
        again = (F.col("gap") > 0) & (F.col("filled") < s.size) & F.lit(turn < s.rounds)
        done.append(packed.where(~again).select("item", "length", "sequence"))
        open_items = packed.where(again).select("item", "length", "sequence", "gap")
    alone = pieces.where(F.col("length") >= s.size).select("*", (F.lit(1 << 62) + F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if not done:
        return alone.drop("item")
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    # a sequence holds at most ``size`` pieces
    so_far = Window.partitionBy("sequence").orderBy("item").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("length").over(so_far) - F.col("length")
    placed = placed.select("item", F.col("sequence").alias("sequence_id"), before.alias("offset"))
    return pieces.join(placed, "item").unionByName(alone).drop("item")

