"""Quality of texts by weak supervision.

Simple rules look at a text and vote that it is good or bad, or abstain.  No rule
is right every time, and nobody has labelled the texts.  How often each rule is
right about good and about bad texts is estimated from how the rules agree over
the whole corpus, by expectation maximisation; a text's votes, weighted by that,
give the probability that it is good.

Only the number of texts with each combination of votes matters for the fit, and
there are at most 3 ** len(RULES) combinations, whatever the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.llm.tables import saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
STOPS = (".", "!", "?", '"', "”", "»", "…", "。", "！", "？")
#: Frequent words of English, German, French and Spanish.
COMMON = frozenset(
    "the of and to in a is that it for was on are with as be this at by from or an not have but "
    "der die das und ist von zu den mit ein eine nicht auf für im dem des sich als auch "
    "le la les de et est un une que dans pour du en il qui au pas sur "
    "el los las y del se por con una su para como más al lo".split()
)
#: Name of each rule, and the measure below and above which it votes: (measure,
#: bad from, good up to) if high values are bad, and the other way round if low ones are.
RULES = {
    "symbols": ("symbols", 0.1, 0.02),
    "repetition": ("repeated", 0.3, 0.1),
    "lines": ("duplicates", 0.4, 0.1),
    "capitals": ("capitals", 0.4, 0.1),
    "exclamations": ("exclamations", 0.3, 0.05),
    "plain_words": ("plain", 0.3, 0.6),
    "common_words": ("common", 0.02, 0.08),
    "variety": ("distinct", 0.2, 0.4),
    "sentences": ("sentences", 0.5, 0.9),
}


@dataclass(frozen=True)
class QualitySettings:
    """A text is kept if it is good with a probability of ``least`` or more.
    Before any text is seen, a rule is taken to object to a bad text with a
    probability of ``caught`` and to a good one with ``blamed``, and that belief
    has the weight of ``texts`` texts.  ``rounds``: steps of the fit at most."""

    least: float = 0.5
    caught: float = 0.3
    blamed: float = 0.02
    texts: float = 10.0
    rounds: int = 500


def _repeats(words: list[str]) -> bool:
    """False only if no three words in a row occur twice; hashes tell most texts apart."""
    first = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    windows = (first[:-2] * np.uint64(0x9E3779B97F4A7C15) + first[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + first[2:]
    windows.sort()
    return bool((windows[1:] == windows[:-1]).any())


def measure(text: str) -> tuple[list[int], dict[str, float]]:
    """Counts of a text (words, characters in words, symbols, repeated lines, words
    in three-word windows that occur twice or more), and shares the rules judge."""
    words = WORD.findall(text)
    n, chars = len(words), sum(map(len, words))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    copies = len(lines) - len(set(lines))
    repeated = 0
    if _repeats(words):
        seen, end = Counter(zip(words, words[1:], words[2:])), 0
        for at, window in enumerate(zip(words, words[1:], words[2:])):
            if seen[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    sentences = sum(line.rstrip().endswith(STOPS) for line in lines)
    shares = {
        "symbols": symbols / max(n, 1),
        "repeated": repeated / max(n, 1),
        "duplicates": copies / max(len(lines), 1),
        "capitals": sum(map(str.isupper, words)) / max(n, 1),
        "exclamations": (text.count("!") + text.count("?")) / max(n, 1),
        "plain": sum(map(str.isalpha, words)) / max(n, 1),
        "common": sum(map(COMMON.__contains__, words)) / max(n, 1),
        "distinct": len(set(words)) / max(n, 1) ** 0.9,
        "sentences": sentences / max(len(lines), 1),
    }
    return [n, chars, symbols, copies, repeated], shares


def votes(shares: dict[str, float]) -> list[int]:
    """Vote of each rule: 1 good, -1 bad, 0 neither."""
    out = []
    for name, bad, good in RULES.values():
        x, sign = shares[name], 1 if bad > good else -1
        out.append(-1 if sign * x >= sign * bad else 1 if sign * x <= sign * good else 0)
    return out


def measured(text: Column) -> Column:
    """Counts and votes of a text column; a null text counts as empty.  A text
    without words gets no votes."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", votes array<int>")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            found = [measure(t or "") for t in texts]
            rows = [(*counts, votes(shares) if counts[0] else [0] * len(RULES)) for counts, shares in found]
            yield pd.DataFrame(rows, columns=[*names, "votes"])

    return of(text)


def fit(patterns: np.ndarray, texts: np.ndarray, s: QualitySettings = QualitySettings()) -> tuple[float, np.ndarray]:
    """Expectation maximisation over combinations of votes and how many texts have
    each.  Returns the log-odds of a good text before any vote, and for every rule
    what a bad and a good vote add to them."""
    said = np.stack([patterns < 0, patterns > 0]).astype("f8")  # vote, combination, rule
    belief = np.array([[s.caught, s.blamed], [1 - s.caught, 1 - s.blamed]])[:, :, None]  # vote, class
    odds, added = 0.0, np.log(belief[:, 1] / belief[:, 0]) * np.ones((2, patterns.shape[1]))
    good = np.full(len(patterns), -1.0)
    for _ in range(s.rounds):
        last, good = good, 1 / (1 + np.exp(-(odds + np.einsum("vpr,vr->p", said, added)).clip(-500, 500)))
        if np.abs(good - last).max(initial=0) < 1e-9:
            break
        weight = np.stack([1 - good, good]) * texts  # class, combination
        given = np.einsum("cp,vpr->vcr", weight, said) + belief * s.texts
        chance = given / given.sum(axis=0)
        # an objection never speaks for a text, nor does praise speak against it
        added = np.stack([np.minimum(np.log(chance[0, 1] / chance[0, 0]), 0), np.maximum(np.log(chance[1, 1] / chance[1, 0]), 0)])
        share = weight.sum(axis=1) + s.texts
        odds = float(np.log(share[1] / share[0]))
    return odds, added


def judge(docs: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """Counts, votes and probability of being good for every row of ``docs``
    (doc_id, text); repeated rows are judged each.  Columns: doc_id, the counts of
    ``measured``, votes, good (double), kept (boolean)."""
    rows = saved(docs.select("doc_id", measured(F.col("text")).alias("m")).select("doc_id", "m.*"), "quality")
    combinations = rows.groupBy("votes").agg(F.count("*").alias("n")).collect()  # 3 ** len(RULES) at most
    patterns = np.array([r.votes for r in combinations]).reshape(-1, len(RULES))
    odds, added = fit(patterns, np.array([r.n for r in combinations], "f8"), settings)

    def part(rule: int) -> Column:
        vote = F.get("votes", F.lit(rule))
        return F.when(vote < 0, float(added[0, rule])).when(vote > 0, float(added[1, rule])).otherwise(0.0)

    total = sum(map(part, range(len(RULES))), F.lit(odds))
    return rows.withColumn("good", 1 / (1 + F.exp(-total))).withColumn("kept", F.col("good") >= settings.least)
