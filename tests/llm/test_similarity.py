"""The similarity join against sets compared pair by pair."""

import random
import re

import pytest

from recsmith.llm.similarity import JoinSettings, similar_groups


def brute_force(docs, words, percent):
    sets = []
    for _, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    least = {}
    for (doc_id, _), x in zip(docs, label):
        least[x] = min((y for y in (least.get(x), doc_id) if y is not None), default=None)
    return sorted(((d, len(s), least[x]) for (d, _), s, x in zip(docs, sets, label)), key=str)


def made_up_documents(seed):
    """Invented texts: many near copies of a few, shared passages, odd rows."""
    r = random.Random(seed)

    def word():
        return "".join(r.choices("abcdeé", k=r.randint(1, 4)))

    passage = [word() for _ in range(25)]
    docs = []
    for _ in range(12):
        base = [word() for _ in range(r.choice([3, 40, 120]))]
        for _ in range(r.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(r.choice([0, 1, 2, 4, 8])):
                copy[r.randrange(len(copy))] = word()
            if r.random() < 0.3:
                copy[len(copy) // 2 : len(copy) // 2] = passage
            docs.append(r.choice([" ", "  ", "\n", "\t"]).join(copy))
    docs += [None, "", " \n", "one", "ONE", "one two", "One two", "x " * 500, "X " * 400]
    r.shuffle(docs)
    rows = list(enumerate(docs))
    return rows + [rows[0], (1, docs[2]), (None, docs[3])]


@pytest.mark.parametrize("seed, words, percent", [(1, 3, 90), (2, 5, 80)])
def test_equals_brute_force(spark, seed, words, percent):
    docs = made_up_documents(seed)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = similar_groups(table, JoinSettings(words=words, percent=percent, cells=12))
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(docs, words, percent)


def test_versions_that_are_unlike_the_first(spark):
    """Of three versions of a page only the last two are similar.  With a single
    cell all shingles seem equally frequent, so many versions have one prefix."""
    r = random.Random(3)  # invented texts
    docs = []
    for page in range(40):
        base = [f"w{r.randrange(10**6)}" for _ in range(100)]
        for at in (10, 50, 51):
            docs.append(" ".join([*base[:at], f"v{at}", *base[at + 1 :]]))
        if page % 2:  # quotes a part, so that some shingles are not the page's alone
            docs.append(" ".join(base[60:90] + [f"q{r.randrange(10**6)}" for _ in range(70)]))
    docs = list(enumerate(docs))
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    found = similar_groups(table, JoinSettings(words=3, percent=90, cells=0))
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(docs, 3, 90)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
