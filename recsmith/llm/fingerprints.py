"""Fingerprints of documents by consistent weighted sampling.

Each of a document's words, weighted by how often it occurs, draws a value from
random numbers that depend on the word alone: two gamma variates and a uniform
one.  The smallest value over all words makes one place of the fingerprint.
Two documents agree in a place with a probability equal to the generalised
Jaccard similarity of their word counts: the sum of each word's smaller count
over the sum of its larger count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FingerprintSettings:
    """``places`` of a fingerprint; ``block``: expected number of neighbouring
    documents in one group."""

    places: int = 32
    block: int = 1000


def smallest_draws(word: Column, count: Column, places: int) -> list[Column]:
    """For each place the smallest value that any (hashed word, count) draws.

    A gamma variate of shape 2 is the negative logarithm of the product of two
    uniform ones; these are bits of the word's hash for that place."""
    weight, out = F.ln(count), []
    for k in range(places):
        bits = F.xxhash64(word, F.lit(k))
        a, b, c, d = ((F.shiftrightunsigned(bits, i).bitwiseAND(F.lit(4095)) + 0.5) * (1 / 4096) for i in (0, 12, 24, 36))
        beta = F.shiftrightunsigned(bits, 48) * (1 / 65536)
        r, log_c = -F.ln(a * b), F.ln(-F.ln(c * d))
        out.append(F.min(log_c - r * (F.floor(weight / r + beta) - beta + 1)))
    return out


def word_hashes(text: Column) -> Column:
    """Hashed words between white space, in lower case."""
    return F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def likeness(a: Column, b: Column) -> Column:
    """Share of places in which two arrays of draws agree; two texts without
    words are alike, one such text is unlike any other."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + F.coalesce(x, F.lit(0)))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(same / F.size(a))


def hexadecimal(draws: Column) -> Column:
    """Draws as a string of four digits for each place; empty without words."""
    return F.coalesce(F.array_join(F.transform(draws, lambda x: F.lpad(F.hex(F.xxhash64(x).bitwiseAND(F.lit(65535))), 4, "0")), ""), F.lit(""))


def _blocks(docs: DataFrame, s: FingerprintSettings) -> tuple[DataFrame, int]:
    """Documents with a block number that rises with doc_id, and the first
    document of every block once more at the end of the block before it.

    Ids are cut at 33 quantiles and evenly in between, so that blocks hold about
    as many documents each unless ids are very uneven."""
    n, cuts = docs.agg(F.count("*"), F.percentile_approx("doc_id", [i / 32 for i in range(33)], 10000)).first()
    cuts = sorted(set(cuts or [0]))
    fine = max(1, -(-n // (s.block * max(1, len(cuts) - 1))))
    at = F.greatest(F.size(F.filter(F.lit(cuts), lambda c: c <= F.col("doc_id"))), F.lit(1))
    low, high = F.get(F.lit(cuts), at - 1), F.get(F.lit([*cuts[1:], cuts[-1] + 1]), at - 1)
    within = F.least(F.greatest(F.floor((F.col("doc_id") - low) / (high - low) * fine), F.lit(0)), F.lit(fine - 1))
    placed = docs.withColumn("block", F.coalesce(at * F.lit(fine) + within, F.lit(-1)).cast("long"))

    # one row a block: its number, its first id and the block that wants it as a guest
    firsts = placed.groupBy("block").agg(F.min("doc_id").alias("doc_id")).orderBy("block").collect()
    guests = [(b.doc_id, b.block, firsts[i - 1].block) for i, b in enumerate(firsts)]
    spark = docs.sparkSession
    hosts = spark.createDataFrame(guests, "first long, block long, host long")
    placed = placed.join(F.broadcast(hosts), "block", "left")
    first = F.col("doc_id").eqNullSafe(F.col("first"))
    both = F.when(first, F.array(F.struct("block", F.lit(False).alias("guest")), F.struct(F.col("host").alias("block"), F.lit(True).alias("guest"))))
    place = F.explode(F.coalesce(both, F.array(F.struct("block", F.lit(False).alias("guest")))))
    return placed.select("doc_id", "text", place.alias("place")).select("doc_id", "text", "place.*"), len(firsts)


def fingerprint_edits(docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id, text) and of an edited copy
    of it, whose second half is replaced by the beginning of the next document's
    text, and their likeness to each other and to the next document.

    Documents follow each other by doc_id, then text, null ids first; the first
    comes after the last.  A null text counts as empty.  All words of a block are
    counted where the block lies, so texts are shuffled once."""
    s = settings
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows, blocks = _blocks(docs, s)
    rows = rows.repartition(max(1, min(blocks // 2, 50_000)), "block")
    order = Window.partitionBy("block").orderBy("guest", F.col("doc_id").asc_nulls_first(), "text")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("after", F.lit("")), F.lit(1), half))
    rows = rows.withColumns({"at": F.row_number().over(order), "after": F.lead("text").over(order)}).withColumn("edited", edited)

    # Facts about a document go along with its words, as whole numbers, which are
    # aggregated fastest; a null word keeps a document that has no others.
    digest = F.sha2(F.col("edited").cast("binary"), 256)
    facts = {"doc_id": F.col("doc_id"), "guest": F.col("guest").cast("int"), "n_chars": n.cast("long")}
    facts |= {f"digest{i}": F.conv(F.substring(digest, 16 * i + 1, 16), 16, -10).cast("long") for i in range(4)}
    versions = F.explode(F.array(F.struct(F.lit(False).alias("edit"), F.col("text")), F.struct(F.lit(True).alias("edit"), F.col("edited").alias("text"))))
    words = rows.select("block", "at", *(c.alias(name) for name, c in facts.items()), versions.alias("v"))
    words = words.select("block", "at", *facts, "v.edit", F.explode(F.concat(F.array(F.lit(None).cast("long")), word_hashes(F.col("v.text")))).alias("word"))
    kept = [F.max(name).alias(name) for name in facts]
    counted = words.groupBy("block", "at", "edit", "word").agg(F.count("word").alias("count"), *kept)
    weight = F.when(F.col("count") > 0, F.col("count"))
    drawn = counted.groupBy("block", "at", "edit").agg(*kept, *(c.alias(f"d{k}") for k, c in enumerate(smallest_draws(F.col("word"), weight, s.places))))
    draws = F.when(F.col("d0").isNotNull(), F.array(*(f"d{k}" for k in range(s.places)))).alias("draws")
    drawn = drawn.select("block", "at", "edit", *facts, draws)
    drawn = drawn.groupBy("block", "at").agg(*kept, *(F.first(F.when(F.col("edit") == edit, F.col("draws")), True).alias(f"draws_{edit}") for edit in (False, True)))
    edited_sha256 = F.concat(*(F.lower(F.lpad(F.hex(f"digest{i}"), 16, "0")) for i in range(4)))
    texts = drawn.withColumn("edited_sha256", edited_sha256)
    following = F.lead("draws_False").over(Window.partitionBy("block").orderBy("at"))
    own = F.col("draws_False")
    return texts.withColumn("following", following).where("guest = 0").select(
        "doc_id", "n_chars", "edited_sha256",
        hexadecimal(own).alias("fingerprint"), hexadecimal(F.col("draws_True")).alias("edited_fingerprint"),
        likeness(own, F.col("draws_True")).alias("near_edited"), likeness(own, F.col("following")).alias("near_next"),
    )
