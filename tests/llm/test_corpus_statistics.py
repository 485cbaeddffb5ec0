"""Phrases, quality and the filter audit against plain versions of their own."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recsmith.llm import collocations, filter_audit, jobs, quality
from tests.helpers import data_dir

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def phrases_of(rows, least, longest, subsumes, top):
    """The best phrases, counted one by one."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(zip(*(words[i:] for i in range(n))))
    out = []
    for lang, found in counts.items():
        chosen = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        listed = []
        for p, a in chosen.items():
            if any(100 * b >= subsumes * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in chosen.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            listed.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(listed)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


# Invented texts: overlapping repeats, other alphabets, control characters, ends of pieces, null and empty ones.
ODD = [
    ("New York, new york! NEW YORK city", "en"), ("new york city new york city\nnew york", "en"), ("a a a a a a", "en"),
    ("a a. a\ta  a", None), (None, "en"), ("", "de"), ("\x00 \xa0 Ä ä Ä ä \x1f \x1f", "de"), ("ÿ ÿ ÿ;ÿ ÿ ÿ", "de"), ("word", "fr"), ("...", "fr"), ("a a a a a a", "en"),
]


@pytest.mark.parametrize("heavy", [1, 1000])
def test_phrases_equal_a_plain_count(spark, heavy):
    s = collocations.CollocationSettings(least=2, top=5, chunk=40, heavy=heavy)
    got = collocations.collocations(spark.createDataFrame(ODD, "text string, lang string"), s)
    assert sorted(map(tuple, got.collect())) == phrases_of(ODD, 2, 4, 80, 5)


def test_phrases_of_documents_equal_a_plain_count(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").limit(300).select("text", "lang")
    rows = [tuple(r) for r in docs.collect()]
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), collocations.CollocationSettings(least=5))
    want = phrases_of(rows, 5, 4, 80, 2000)
    assert len(want) > 50
    assert sorted(map(tuple, got.collect())) == want


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_slices_of_long_texts_hold_the_same_words(monkeypatch):
    text = "one two, three  four\tfive. " * 50
    whole = collocations._tokens([text, text])
    monkeypatch.setattr(collocations, "_SLICE", 7)
    sliced = collocations._tokens([text, text])
    assert whole[1] == sliced[1] and whole[0].tolist() == sliced[0].tolist()


def counted_plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_counts_of_texts(spark):
    texts = [None, "", " \n ", "a b c a b c", "a a a a", "x\nx\n\n \ny\nx\r", "#a *b <c>", "\x1f \xa0 ä", "a b c d a b c e b c d " * 3, "w " * 100_000]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, votes string")
    got = {r.doc_id: r for r in quality.judge(rows).collect()}
    for i, text in enumerate(texts):
        assert list(got[i][1:6]) == counted_plainly(text), text
    assert quality.judge(rows.limit(0)).collect() == []


def test_rules_find_bad_texts_without_labels(spark):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    judged = jobs.judge_quality(spark, root).where("n_words >= 50").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] >= 0.98 and share[0] <= 0.1


def test_clean_corpus_is_kept_whole():
    patterns = np.array([[1] * len(quality.RULES), [0] + [1] * (len(quality.RULES) - 1)])
    odds, added = quality.fit(patterns, np.array([900.0, 100.0]))
    assert all(odds + added[1][p > 0].sum() > 0 for p in patterns)


def audited_plainly(docs, labels):
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i,
        }
        fails.append((lang or "", i, {f for f, x in failed.items() if x}))
    out = {}
    for part in {p for p, _, _ in fails}:
        own = [(i, f) for p, i, f in fails if p == part]
        shares = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shares[letter] += len(gone)
                failing = [f for _, f in own if letter in f]
                counts = [len(left), len(gone), len(failing) - len(gone), sum(len(f) == 1 for f in failing), sum(i in good for i in gone), sum(i in toxic for i in gone)]
                out[part, "".join(order), step] = counts
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shares[order[step - 1]])
    return out


def test_audit_equals_every_order_applied(spark):
    long = " ".join(f"w{i}" for i in range(120))
    docs = [(1, None, "en"), (2, "", "en"), (3, long, "en"), (4, long, "de"), (5, "A B #", None), (6, "A B #", ""), (7, long + " $", "de"), (8, "a " * 200, "en"), (9, "Ä ß", "de"), (0, long, "fr")]
    labels = [(1, 1, 0), (3, 1, 1), (4, 1, None), (5, 0, 1), (6, 1, 1), (7, None, 1), (99, 1, 1)]
    got = filter_audit.audit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels + labels, LABELS))
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == audited_plainly(docs, labels)


def test_audit_of_documents_equals_every_order_applied(spark):
    root = data_dir("odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert {tuple(r[:3]): list(r[3:]) for r in jobs.audit_filters(spark, root).collect()} == audited_plainly(docs, labels)


def test_repeated_rows_count_as_copies(spark):
    docs = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (None, "same", "en")], DOCS)
    by_copy = filter_audit.audit(docs, spark.createDataFrame([], LABELS)).where("filter_order = 'EABCD' and step = 1").first()
    assert (by_copy.removed, by_copy.kept) == (2, 1)
    assert filter_audit.audit(docs.limit(0), spark.createDataFrame([], LABELS)).collect() == []
