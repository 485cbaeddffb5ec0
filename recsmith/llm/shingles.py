"""Sets of hashed word shingles, computed for a whole Arrow batch at a time.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
with A-Z lower-cased; in UTF-8 those bytes never occur inside another
character, so working on bytes equals working on code points.  Every word is
hashed to 64 bits by a polynomial over random byte values, read off running
sums, and the hashes of neighbouring words are mixed into one per shingle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20  # bytes hashed at a time; bounds the working memory
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_tables: dict[str, np.ndarray] = {}


def _powers() -> tuple[np.ndarray, np.ndarray]:
    if not _tables:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(_BLOCK + 1, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + _BLOCK, side="right"))
        if j <= i:  # one word longer than a block
            whole = _LOWER[data[at : ends[i]]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(whole, digest_size=8).digest(), "little")
            i += 1
            continue
        part = data[at : ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[: len(part)], out=sums[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = mix((sums[e] - sums[s]) * down[s])
        i = j
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch of texts, and for each text the number of
    words before it (one more entry than texts).  Null texts have no words."""
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if n == 0 or texts.buffers()[2] is None:
        return np.empty(0, np.uint64), np.zeros(n + 1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    word = ~_SPACES[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]  # words end where a text ends
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _hash_words(data, starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the ascending distinct hashes of its shingles of ``size``
    words; a text of fewer words has its whole word sequence as one shingle, a
    text without words has none."""
    words, bounds = word_hashes(texts)
    rolled = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for k in range(size):
        rolled = mix(rolled * np.uint64(0x2545F4914F6CDD1D) + words[k : k + len(rolled)])
    sets = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= size:
            found = np.sort(rolled[lo : hi - size + 1])
            keep = np.empty(len(found), bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif hi > lo:
            h = np.full(1, hi - lo, np.uint64)
            for w in words[lo:hi]:
                h = mix(h * np.uint64(0x2545F4914F6CDD1D) + w)
            sets.append(h)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
