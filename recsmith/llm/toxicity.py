"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only some toxic texts are confirmed; everything else is unlabelled, a mixture
of clean and toxic text.  Non-negative positive-unlabelled learning corrects
for that: with the share ``prior`` of toxic text, the risk of calling a clean
text toxic is estimated as the unlabelled texts' risk less ``prior`` times the
confirmed texts' risk, and never allowed below zero.  Several small linear
classifiers over word presence are trained, each by one task on a bounded
sample of its own; their mean scores every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII letters in lower case; other ASCII characters separate words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)
)


@dataclass(frozen=True)
class ToxicitySettings:
    """``classifiers``: how many are trained at most.  ``sample``: expected number of confirmed and, again, of unlabelled texts
    that one classifier learns from; it bounds the memory of training whatever
    the size of the corpus.  ``min_share``: least share of a sample's texts of
    one kind that must hold a word for it to get a weight."""

    classifiers: int = 4
    sample: int = 3000
    min_share: float = 0.004
    steps: int = 300
    penalty: float = 1e-3


def features(text: str | None) -> set[bytes]:
    """Distinct words of a text and their first four bytes, which inflected and
    compound words share; a null text has none."""
    words = set((text or "").encode("utf-8", "replace").translate(_FOLD).split())
    return words | {w[:4] + b"*" for w in words}


def _descend(p: tuple, u: tuple, x: np.ndarray, prior: float, penalty: float, steps: int) -> np.ndarray:
    """Minimise the non-negative risk of logistic loss from ``x`` on.  A side is
    (feature, row, value) of its non-zero cells and its number of rows; the last
    entry of ``x`` is the bias, the others are penalised by their size."""
    (pc, pr, pv, pn), (uc, ur, uv, un) = p, u
    mean, spread = np.zeros(len(x)), np.zeros(len(x))
    for step in range(1, steps + 1):
        at_p = 1 / (1 + np.exp(-(np.bincount(pr, x[pc] * pv, pn) + x[-1]).clip(-30, 30)))
        at_u = 1 / (1 + np.exp(-(np.bincount(ur, x[uc] * uv, un) + x[-1]).clip(-30, 30)))
        clean_risk = prior * np.log1p(-at_p.clip(0, 1 - 1e-12)).mean() - np.log1p(-at_u.clip(0, 1 - 1e-12)).mean()
        clean_p, clean_u = -prior * at_p / pn, at_u / un
        if clean_risk >= 0:
            gp, gu = prior * (at_p - 1) / pn + clean_p, clean_u
        else:  # overfitted: climb until the risk of clean text is positive again
            gp, gu = -clean_p, -clean_u
        grad = np.bincount(pc, gp[pr] * pv, len(x)) + np.bincount(uc, gu[ur] * uv, len(x))
        grad[-1] = gp.sum() + gu.sum()
        mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad**2
        pace = 0.05 / (np.sqrt(spread / (1 - 0.999**step)) + 1e-6)
        x = x - pace * mean / (1 - 0.9**step)
        x[:-1] = np.sign(x[:-1]) * np.maximum(np.abs(x[:-1]) - penalty * pace[:-1], 0)
    return x


def fit(positive: list[set[bytes]], unlabelled: list[set[bytes]], prior: float, s: ToxicitySettings) -> dict[bytes, float]:
    """Feature weights of one linear classifier; the empty feature is the bias.

    The penalty leaves weights only to features that tell the sides apart, and
    shrinks those; a second, unpenalised fit of scale and bias undoes that."""
    counts = [Counter(w for text in side for w in text) for side in (positive, unlabelled)]
    least = [max(3, s.min_share * len(side)) for side in (positive, unlabelled)]
    vocabulary = sorted(w for w in counts[0] | counts[1] if counts[0][w] >= least[0] or counts[1][w] >= least[1])
    index = {w: i for i, w in enumerate(vocabulary)}
    sides = []
    for side in (positive, unlabelled):
        found = [[index[w] for w in text if w in index] for text in side]
        rows = np.repeat(np.arange(len(side)), [len(x) for x in found])
        sides.append((np.array([i for x in found for i in x], np.int64), rows, 1.0, len(side)))
    x = _descend(*sides, np.zeros(len(vocabulary) + 1), prior, s.penalty, s.steps)
    sums = [np.bincount(rows, x[cells], n) for cells, rows, _, n in sides]
    scaled = [(np.zeros(len(m), np.int64), np.arange(len(m)), m, len(m)) for m in sums]
    scale, bias = _descend(*scaled, np.array([1.0, x[-1]]), prior, 0.0, s.steps)
    return {w: float(v * scale) for w, v in zip(vocabulary, x[:-1]) if v} | {b"": float(bias)}


def train(texts: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> dict[bytes, float]:
    """Mean weights of the classifiers.

    ``texts`` (doc_id, text) are the texts that may be learned from, ``labels``
    (doc_id, toxic) confirms some of them; a text with several labels is toxic
    if one says so.  The share of toxic text is taken from the labels.  Without
    a confirmed toxic text there is nothing to learn: every text scores 0.
    """
    s = settings
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return {b"": -30.0}
    prior = min(toxic / n, 0.9)
    classifiers = max(1, min(s.classifiers, toxic // s.sample))  # as many as the confirmed texts fill
    wanted = classifiers * s.sample

    def share(of: int) -> F.Column:  # the same rows on every run, about ``wanted`` of them
        return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, wanted / max(of, 1)) * (1 << 30))

    # at most about ``wanted`` ids, whatever the size of the corpus
    confirmed = F.broadcast(known.where("toxic = 1").where(share(toxic)).select("doc_id", F.lit(True).alias("confirmed")))
    seen = texts.select("doc_id", "text", share(texts.count()).alias("unlabelled")).join(confirmed, "doc_id", "left")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(classifiers)).cast("int")
    picked = seen.where("confirmed or unlabelled").select(part.alias("part"), "unlabelled", F.coalesce("confirmed", F.lit(False)).alias("confirmed"), "text")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        found = [features(t) for t in rows["text"]]
        positive, unlabelled = ([f for f, c in zip(found, rows[side]) if c] for side in ("confirmed", "unlabelled"))
        weights = fit(positive, unlabelled, prior, s) if positive and unlabelled else {}
        return pd.DataFrame({"part": rows["part"].iloc[0], "feature": list(weights), "weight": list(weights.values())})

    rows = picked.groupBy("part").applyInPandas(learn, "part int, feature binary, weight double").collect()
    weights: dict[bytes, float] = {}
    for r in rows:  # the few features that training kept
        weights[bytes(r.feature)] = weights.get(bytes(r.feature), 0.0) + r.weight
    trained = len({r.part for r in rows})
    return {w: x / trained for w, x in weights.items()} or {b"": -30.0}


def score(text: F.Column, weights: dict[bytes, float]) -> F.Column:
    """Score of a text column, 0 to 1; an empty or null text gets the score of
    a text without any known word."""
    bias = weights.get(b"", 0.0)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = {w: x for w, x in weights.items() if w}
        for texts in parts:
            sums = [sum(known[w] for w in features(t) & known.keys()) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-(np.array(sums, float) + bias).clip(-30, 30))))

    return scored(text)
