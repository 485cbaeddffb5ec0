"""Secrets in text: assigned credentials, access keys, long hexadecimal
strings, and random strings that a language model's tokenizer splits finely.

Words and names are made of common character sequences, so a byte-pair
vocabulary covers them with few tokens; random strings cost about one token
for every one or two characters.  Strings of a known digest's or identifier's
form are random too but no secrets, and are left out of that test.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import functions as F

from recsmith.llm.vocabulary import byte_pairs

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

_LEAST = 20
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_PART = re.compile(r"[A-Za-z0-9]{4,}")
#: Nucleotide sequences, digests (MD5, SHA-1, SHA-2 in hexadecimal, subresource hashes), UUIDs and plain numbers.
_KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|sha(?:256|384|512)-[A-Za-z0-9+/]+=*|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+|[ACGTUN]+|[acgtun]+)"
)


@dataclass(frozen=True)
class SecretSettings:
    """A string is random if it has at most ``per_token`` characters a token.
    ``tokenizers``: folder of the vocabulary files,
    by default the one that TOKENIZER_DIR names on each machine."""

    per_token: float = 1.9
    tokenizers: str | None = None


def _left_over(start: int, end: int, base: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the sorted spans ``base`` leave of a run, if it is long enough to test."""
    for s, e in base:
        if s < end and start < e:
            if s - start >= _LEAST:
                yield start, s
            start = e
    if end - start >= _LEAST:
        yield start, end


def _random(text: str, start: int, end: int, encoding, per_token: float) -> list[tuple[int, int]]:
    """The random stretches of a run.

    A stretch is made of neighbouring parts between separators that are random
    each; parts too short to tell neither begin nor break one.  Separators are left
    out of the ratio: each is a token of its own, so dates, paths and version
    numbers would look random."""

    def fine(run: str) -> bool:
        return not _KNOWN.fullmatch(run) and len(run) <= per_token * len(encoding.encode_ordinary(run))

    run = text[start:end]
    if _KNOWN.fullmatch(run):
        return []
    stretches, joined = [], False
    for m in _PART.finditer(run):
        if not fine(m[0]):
            joined = False
        elif joined:
            stretches[-1][1] = m.end()
        else:
            stretches.append([*m.span()])
            joined = True
    first, last = re.search(r"[A-Za-z0-9]|$", run).start(), len(run.rstrip("+/_=-"))
    found = [(s, e) for s, e in stretches if e - s >= _LEAST and fine(re.sub(r"[^A-Za-z0-9]+", "", run[s:e]))]
    # separators at the ends of the run, such as padding, belong to the stretch beside them
    return [(start if s == first else start + s, end if e == last else start + e) for s, e in found]


def find(text: str, encoding, per_token: float) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start, then kind as in KINDS.
    Positions are code points.  Other kinds' matches are cut out of a run of
    characters before what is left of it is tested."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    base = sorted((s, e) for s, e, _ in found)
    for m in _RUN.finditer(text):
        for start, end in _left_over(*m.span(), base):
            found += [(s, e, 3) for s, e in _random(text, start, end, encoding, per_token)]
    return [(s, e, KINDS[k]) for s, e, k in sorted(found, key=lambda x: (x[0], x[2]))]


def secrets(text: F.Column, settings: SecretSettings = SecretSettings()) -> F.Column:
    """All secrets of a text column as an array of (start, end, kind); empty for
    an empty or null text."""

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def scanned(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = byte_pairs(settings.tokenizers)
        for texts in parts:
            yield pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in find(t or "", encoding, settings.per_token)] for t in texts])

    return scanned(text)


def redacted(text: F.Column, settings: SecretSettings = SecretSettings()) -> F.Column:
    """The text with every secret replaced by ``[kind]``; null stays null."""

    @F.pandas_udf("string")
    def masked(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = byte_pairs(settings.tokenizers)
        for texts in parts:
            yield pd.Series([t if t is None else mask(t, find(t, encoding, settings.per_token)) for t in texts], dtype=object)

    return masked(text)


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Replace spans, given by start; what overlaps an earlier one goes with it."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def span_text(found: F.Column) -> F.Column:
    """An array of secrets as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: str) -> str:
    """Hexadecimal SHA-256 of a span text, as ``sha2`` gives it."""
    return hashlib.sha256(spans.encode()).hexdigest()
