"""Groups of documents with nearly the same word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; linked documents, directly or over others, form a group.  The join
is exact and never pairs up all members of a group:

* Documents with equal sets count as one.
* Shingles are ordered from rare to frequent.  Two similar sets share one of
  the first few, their prefixes, so passages that many documents quote are
  hardly ever compared.  Sets of equal size and prefix form one group in this
  join and enter it once.
* Every group is first compared with the purest group that shares a rare
  shingle with it, which links nearly all true copies, one comparison each.
* Only documents that are still apart from the group that leads one of their
  shingles are then compared with the others that have it, member by member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.llm.components import components
from recsmith.llm.shingles import mix, shingle_sets
from recsmith.llm.tables import saved


@dataclass(frozen=True)
class JoinSettings:
    """``words`` a shingle, ``percent`` of similarity that links.  Shingle
    frequencies are counted in 2**``cells`` cells; more cells tell more frequent
    shingles of a larger corpus from rare ones, and never change the result."""

    words: int = 5
    percent: int = 80
    cells: int = 20


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    a, b = mix(shingles), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return int(a.sum(dtype=np.uint64).view(np.int64)), int(b.sum(dtype=np.uint64).view(np.int64))


def _frequencies(docs: DataFrame, s: JoinSettings) -> np.ndarray:
    """How full each cell of shingles is over all documents, by its logarithm.

    Even a shingle that only a few documents have makes its cell fuller than
    most, so it rarely gets among the first of a document's order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << s.cells, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                found = shingle_sets(batch.column(0).slice(start, 256), s.words)
                counts += np.bincount((np.concatenate(found) >> np.uint64(64 - s.cells)).astype(np.int64), minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], ["cell", "n"])

    cells = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    # six bytes a cell, whatever the size of the corpus
    found = cells.select("cell", F.round(512 * F.log2(F.col("n") + 1)).cast("short").alias("level")).toArrow()
    levels = np.zeros(1 << s.cells, np.uint16)
    levels[found.column("cell").to_numpy()] = found.column("level").to_numpy()
    return levels


def _prefixes(docs: DataFrame, s: JoinSettings) -> DataFrame:
    """Size, digest and rarest shingles of each document's set."""
    levels = _frequencies(docs, s)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                sets = shingle_sets(part.column(1), s.words)
                prefixes, digests, lasts = [], [], []
                for found in sets:
                    n = len(found)
                    order = (levels[(found >> np.uint64(64 - s.cells)).astype(np.int64)].astype(np.uint64) << np.uint64(40)) | (found & np.uint64((1 << 40) - 1))
                    first = n - -(-s.percent * n // 100) + 1 if n else 0
                    rare = np.argsort(order, kind="stable")[:first]
                    prefixes.append(found[rare].view(np.int64))
                    lasts.append(int(order[rare[-1]]) if n else 0)
                    digests.append(_digest(found))
                ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) for x in sets], pa.int64()), *(pa.array([d[i] for d in digests], pa.int64()) for i in (0, 1)),
                     pa.array(lasts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes)))],
                    ["doc_id", "n", "d1", "d2", "last", "prefix"],
                )

    return docs.mapInArrow(rarest, "doc_id long, n long, d1 long, d2 long, last long, prefix array<long>")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, s: JoinSettings) -> DataFrame:
    """Those of the distinct pairs (a, b) whose whole sets are similar.

    The sets are made anew from the texts of the documents that are in a pair."""
    both = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = nodes.join(both, "node").select("node", F.col("doc_id").alias("id"), "d1", "d2")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                sets = shingle_sets(part.column(3), s.words)
                # rows that repeat an id with another text are not the wanted ones
                right = [_digest(x) == d for x, d in zip(sets, zip(part.column(1).to_pylist(), part.column(2).to_pylist()))]
                sets = [x if ok else x[:0] for x, ok in zip(sets, right)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), shingles], ["node", "shingles"]).filter(pa.array(right))

    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))).select("node", "d1", "d2", "text")
    sets = saved(texts.mapInArrow(full, "node long, shingles array<long>"), "sets")
    a, b = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"s_{k}")) for k in "ab")
    shared = F.size(F.array_intersect("s_a", "s_b"))
    found = pairs.join(a, "a").join(b, "b").select("a", "b", (F.size("s_a") + F.size("s_b")).alias("n"), shared.alias("shared"))
    return saved(found.where(F.col("shared") * 100 >= (F.col("n") - F.col("shared")) * s.percent).select("a", "b"), "similar")


def _prefix_size(n: Column, s: JoinSettings) -> Column:
    return n - F.ceil(n * s.percent / 100) + 1


def _can_reach(s: JoinSettings, common: Column) -> Column:
    """Whether sets a and b of n_a and n_b shingles with ``common`` ones in both
    prefixes can be similar.  Up to the end of the prefix that ends first there
    are no other common ones."""
    rest = F.when(F.col("last_a") < F.col("last_b"), F.col("n_a") - _prefix_size(F.col("n_a"), s)).otherwise(F.col("n_b") - _prefix_size(F.col("n_b"), s))
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * s.percent
    return sizes & ((common + rest) * (100 + s.percent) >= (F.col("n_a") + F.col("n_b")) * s.percent)


def similar_groups(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    The component is the smallest doc_id of the group.  A text of fewer words
    than a shingle has its whole word sequence as its only one; a null text or
    one without words has none and stays alone.  Rows that repeat an id or have
    none take part like any other."""
    s = settings
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = _prefixes(docs, s).withColumns({"row": F.monotonically_increasing_id(), "key": F.xxhash64("prefix")})
    rows = saved(rows, "prefixes")
    # equal sets have equal prefixes, so the first row of a group also stands for its set
    small = rows.select("row", "doc_id", "n", "d1", "d2", "last", "key")
    same = small.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("row").alias("node"))
    groups = small.where("n > 0").groupBy("n", "key").agg(F.min("row").alias("group"))
    node = small.join(same, ["n", "d1", "d2"], "left").join(groups, ["n", "key"], "left")
    node = saved(node.drop("key").withColumn("node", F.coalesce("node", "row")), "nodes")

    members = node.where("n > 0 and node = row").drop("row")
    leaders = members.where("node = group").select(F.col("node").alias("row"))
    entries = rows.select("row", "n", "prefix").join(leaders, "row").select(F.col("row").alias("group"), "n", F.posexplode("prefix").alias("at", "shingle"))
    # the members of a group meet at its first shingle, also if no other group has it
    several = members.where("node <> group").select("group").distinct().withColumn("at", F.lit(0))
    meeting = entries.select("group", "at", "shingle").where("at = 0").join(several, ["group", "at"]).select("shingle")
    often = entries.groupBy("shingle").agg(F.count("*").alias("groups")).where("groups > 1").select("shingle").unionByName(meeting).distinct()
    shared = saved(entries.join(often, "shingle"), "shared")

    # the purest group of those that share a shingle has the fewest of its own
    own = _prefix_size(F.first("n"), s) - F.count("*")
    purity = shared.groupBy("group").agg((own * F.lit(1 << 32) + F.pmod(F.xxhash64("group"), F.lit(1 << 32))).alias("purity"))
    ranked = shared.join(purity, "group")
    leads = ranked.groupBy("shingle").agg(F.min_by("group", "purity").alias("lead"))
    led = saved(shared.join(leads, "shingle").select("shingle", "at", "group", "lead"), "led")
    info = members.where("node = group")
    a, b = (info.select(F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("last").alias(f"last_{k}")) for k in "ab")
    near = led.where("group <> lead").groupBy(F.col("group").alias("a"), F.col("lead").alias("b")).agg(F.count("*").alias("common"))
    near = near.join(a, "a").join(b, "b").where(_can_reach(s, F.col("common"))).groupBy(F.col("a").alias("group")).agg(F.max_by("b", "common").alias("lead"))
    pairs = members.join(near, "group").select(F.col("node").alias("a"), F.col("lead").alias("b")).unionByName(
        members.where("node <> group").select(F.col("node").alias("a"), F.col("group").alias("b"))
    )
    first = saved(components(_verified(saved(pairs, "pairs"), members, docs, s)), "components")

    labelled = members.select("node", "group", "n", "last").join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = labelled.where("node = group").select(F.col("group").alias("lead"), F.col("component").alias("main"))
    placed = saved(led.join(labelled, "group").join(main, "lead").drop("lead", "group"), "placed")
    columns = ["node", "n", "last", "component"]
    apart = placed.where("component <> main").select("shingle", F.col("at").alias("at_a"), *(F.col(c).alias(f"{c}_a") for c in columns))
    others = placed.select("shingle", "main", F.col("at").alias("at_b"), *(F.col(c).alias(f"{c}_b") for c in columns))
    once = (F.col("component_b") == F.col("main")) | (F.col("node_b") > F.col("node_a"))
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * s.percent
    # what stands before the first common shingle is not common
    early = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) * (100 + s.percent) >= (F.col("n_a") + F.col("n_b")) * s.percent
    still = apart.join(others, "shingle").where((F.col("component_a") != F.col("component_b")) & once & sizes & early)
    ends = [f"{c}_{k}" for k in "ab" for c in columns]
    # a pair may meet from either side
    low = F.col("node_a") < F.col("node_b")
    turned = [F.when(low, F.col(c)).otherwise(F.col(c[:-1] + ("b" if c[-1] == "a" else "a"))).alias(c) for c in ends]
    still = still.select(*turned).distinct()
    for k in "ab":
        still = still.join(rows.select(F.col("row").alias(f"node_{k}"), F.col("prefix").alias(f"prefix_{k}")), f"node_{k}")
    still = still.where(_can_reach(s, F.size(F.array_intersect("prefix_a", "prefix_b"))))
    pairs = saved(still.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), F.col("component_a").alias("ca"), F.col("component_b").alias("cb")), "pairs")
    more = _verified(pairs.select("a", "b"), members, docs, s).join(pairs, ["a", "b"]).select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    second = components(more).select(F.col("node").alias("component"), F.col("component").alias("joined"))

    whole = first.join(second, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
    # components of a single document got no row in the first pass
    single = second.join(first, "component", "left_anti").select(F.col("component").alias("node"), F.col("joined").alias("component"))
    placed = node.join(whole.unionByName(single), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
