"""How filters for documents interact: what each removes at its place in every
order, what it would remove alone, and its fair share of all removals.

A filter's effect depends on the filters before it, but only through their set.
So the audit tabulates, for every set of filters (a coalition), how many
documents that set removes.  A step of any order is the difference of two such
counts.  Shapley values are the solution of a weighted least-squares problem over
the same counts: the additive values that fit all coalitions best, weighted by
the Shapley kernel, under the constraint that they add up to what all filters
remove together.  The solution is linear in the counts, so it is solved once, in
fractions, and applied to every part of the corpus.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Filters by letter: too short, few distinct words, many capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
_COPY = 16  # the bit of E, which needs the whole table


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; bit 0 is A.  Null is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n = F.size(words)
    fails = (
        n < 100,
        F.size(F.array_distinct(words)) * F.lit(100).cast("long") < n * F.lit(80).cast("long"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) * F.lit(100).cast("long") > F.char_length(text) * F.lit(10).cast("long"),
        text.rlike(r"[#$%&*|]"),
    )
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters the factor of every coalition's count (by the
    bits of its members) in the filter's Shapley value times n!.

    Solves the constrained normal equations by elimination in fractions."""
    size = 1 << n
    rows = [[Fraction(0)] * (n + 1 + size) for _ in range(n + 1)]
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)  # the multiplier of the constraint, and the constraint
    rows[n][n + size] = Fraction(1)
    for s in range(1, size - 1):
        members = [i for i in range(n) if s >> i & 1]
        kernel = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            rows[i][n + 1 + s] += kernel
            for j in members:
                rows[i][j] += kernel
    for c in range(n + 1):
        pivot = next(r for r in range(c, n + 1) if rows[r][c])
        rows[c], rows[pivot] = rows[pivot], rows[c]
        rows[c] = [x / rows[c][c] for x in rows[c]]
        for r in range(n + 1):
            if r != c and rows[r][c]:
                rows[r] = [x - rows[r][c] * y for x, y in zip(rows[r], rows[c])]
    return [[int(x * factorial(n)) for x in rows[i][n + 1 :]] for i in range(n)]


def coalition_removals(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each language (``part``; null is the empty string): number of
    ``documents``, and arrays with what each coalition of filters removes of all
    documents (``removed``), of good (``good``) and of toxic ones (``toxic``).

    Equal texts meet by their digest, counted before they are moved, so a text
    with very many copies is no burden.  The first of them is the one with the
    smallest doc_id (a null id is the largest; of equal ids one row is first)."""
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"), text_failures(text).alias("fails"))
    flags = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    rows = rows.join(known, "doc_id", "left").select("doc_id", "part", "digest", "fails", *flags)
    same = rows.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    same = same.withColumn("copies", F.col("n") - F.when(F.row_number().over(order) == 1, 1).otherwise(0))

    def removed(name: str, weight: Column) -> Column:
        def by(s: int) -> Column:
            rest = F.col("copies") if s & _COPY else F.lit(0)
            return F.sum(F.when(F.col("fails").bitwiseAND(F.lit(s)) != 0, F.col("n")).otherwise(rest) * weight)

        return F.array(*map(by, range(1 << len(FILTERS)))).alias(name)

    return same.groupBy("part").agg(
        F.sum("n").alias("documents"), removed("removed", F.lit(1)), removed("good", F.col("good")), removed("toxic", F.col("toxic"))
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of all orders of the filters, for each part of ``docs``
    (doc_id, text, lang), with ``labels`` (doc_id, quality, toxic).

    Columns: part, filter_order, step, and counts: kept (after the step), removed
    (by it), redundant (failing its filter, but removed earlier), unique_fails
    (failing no other filter), good_lost, toxic_lost, and shapley: the filter's
    Shapley value times the number of orders.  An empty table has no parts."""
    everything = (1 << len(FILTERS)) - 1
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = coalition_removals(docs, labels).withColumn("filter_order", F.explode(F.lit(orders)))
    steps = steps.withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))

    def members(until: Column) -> Column:
        chosen = F.substring("filter_order", F.lit(1), until)
        return sum((F.when(chosen.contains(f), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))

    before, after = members(F.col("step") - 1), members(F.col("step"))
    steps = steps.withColumns({"before": before, "after": after}).withColumn("own", F.col("after") - F.col("before"))

    def lost(counts: str) -> Column:
        return F.get(counts, F.col("after")) - F.get(counts, F.col("before"))

    place = F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    shares = F.zip_with("removed", F.get(F.lit(shapley_weights(len(FILTERS))), place), lambda count, weight: count * weight)
    return steps.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.get("removed", F.col("after"))).alias("kept"),
        lost("removed").alias("removed"),
        (F.get("removed", F.col("own")) - lost("removed")).alias("redundant"),
        (F.get("removed", F.lit(everything)) - F.get("removed", F.lit(everything) - F.col("own"))).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.aggregate(shares, F.lit(0).cast("long"), lambda total, x: total + x).alias("shapley"),
    )
