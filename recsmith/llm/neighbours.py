"""Approximate nearest neighbours over learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size with few
edges between them.  A small classifier learns which part a vector belongs to.
It places every vector in its most probable part and sends each query to several
probable ones, where it is compared with all vectors in full precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith.llm.tables import saved


@dataclass(frozen=True)
class NeighbourSettings:
    """``sample``: expected number of vectors that the parts are learned from.
    ``part``: vectors for which one more part is worth having; ``parts`` is the
    most.  A query is sent to as many parts as it takes to find ``recall`` of the
    neighbours within the sample, and to more while these hold fewer than
    ``least`` vectors.  ``rows``: vectors that one task compares at most, about."""

    k: int = 5
    sample: int = 8000
    part: int = 2000
    parts: int = 64
    recall: float = 0.95
    least: int = 500
    rows: int = 20_000


def neighbour_graph(x: np.ndarray, k: int = 10) -> np.ndarray:
    """The k nearest other rows of each row of unit vectors."""
    out = []
    for start in range(0, len(x), 512):
        near = x[start : start + 512] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        out.append(np.argpartition(-near, min(k, len(x) - 1) - 1, axis=1)[:, :k])
    return np.concatenate(out)


def cut_graph(x: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Parts of equal size (within one in twenty) that keep neighbours together.

    Halving along the direction of most variance gives a start; then vertices
    move to the part of most of their neighbours, clearest cases first, as long as
    there is room."""
    label, groups = np.zeros(len(x), np.int64), [(np.arange(len(x)), parts)]
    free = iter(range(parts))
    while groups:
        rows, n = groups.pop()
        if n == 1:
            label[rows] = next(free)
            continue
        inner = x[rows] - x[rows].mean(0)
        along = inner @ np.linalg.eigh(inner.T @ inner)[1][:, -1]
        order, left = np.argsort(along, kind="stable"), n // 2
        at = len(rows) * left // n
        groups += [(rows[order[:at]], left), (rows[order[at:]], n - left)]
    room = int(np.ceil(1.05 * len(x) / parts))
    for _ in range(15):
        votes = np.zeros((len(x), parts), np.float32)
        np.add.at(votes, (np.arange(len(x))[:, None], label[graph]), 1)
        np.add.at(votes, (graph, label[:, None]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), label]
        sizes, moved = np.bincount(label, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[best[i]] < room:
                sizes[label[i]] -= 1
                sizes[best[i]] += 1
                label[i] = best[i]
                moved += 1
        if not moved:
            break
    return label


def learn_router(x: np.ndarray, label: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier of unit vectors, bias in the last row."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, mean, spread = (np.zeros((x.shape[1], parts)) for _ in range(3))
    target = np.eye(parts)[label]
    for step in range(1, steps + 1):
        p = x @ w
        p = np.exp(p - p.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        grad = x.T @ (p - target) / len(x) + 1e-5 * w
        mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad**2
        w -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return w


def _scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def probes_needed(x: np.ndarray, label: np.ndarray, weights: np.ndarray, test: np.ndarray, recall: float, k: int) -> int:
    """Fewest parts that hold ``recall`` of the k nearest rows of x to each test
    vector, most probable parts first."""
    near = np.argpartition(-(test @ x.T), min(k, len(x) - 1), axis=1)[:, :k]
    rank = np.argsort(np.argsort(-_scores(test, weights), axis=1), axis=1)
    needed = np.take_along_axis(rank, label[near], axis=1)
    return int(np.quantile(needed, recall, method="higher")) + 1


def _unit(rows: pd.Series) -> np.ndarray:
    x = np.stack(rows.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of all vectors with a direction and the most frequent
    number of components, in double precision."""
    v = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    v = v.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(whole)
    size = v.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return v.where(F.size("embedding") == (size["size"] if size else 0))


def _compare(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The k nearest vectors of a group to each of its queries."""

    def nearest(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_values("vec_id")
            if not rows["vec_id"].is_unique:
                rows = rows.assign(order=rows["embedding"].map(tuple)).sort_values(["vec_id", "order"]).drop_duplicates("vec_id")
            ids, x, unit = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()), _unit(rows["embedding"])
            norms = np.sqrt((x * x).sum(1))
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                near = _unit(part["embedding"]) @ unit.T
                for query, q, row in zip(part["vec_id"], part["embedding"], near):
                    row[ids == query] = -2
                    least = np.partition(row, -k)[-k] if len(row) > k else -1.5
                    close = np.flatnonzero(row >= max(least - 1e-9, -1.5))  # with all ties
                    score = (x[close] * q).sum(1) / (norms[close] * np.sqrt((q * q).sum()))
                    best = np.argsort(-score, kind="stable")[:k]
                    found += zip([query] * len(best), ids[close[best]], score[best])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return nearest


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, settings: NeighbourSettings = NeighbourSettings()) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors found nearest to each query
    by cosine, ties by smaller vec_id; a query is no neighbour of its own id.

    Both tables have vec_id and embedding.  Vectors that are null, zero, not
    finite or of an unusual length take no part.  Repeated rows count once."""
    s = settings
    vectors = saved(usable(vectors), "vectors")
    queries = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n, asked = vectors.count(), queries.count()
    parts = max(1, min(s.parts, n // s.part))
    shape = "query_id long, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    picked = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, s.sample / n) * (1 << 30))).orderBy("vec_id").toPandas()
    if parts > 1 and len(picked) > 10 * parts:
        x = _unit(picked["embedding"])
        test = np.arange(len(x)) % 10 == 0
        x, test = x[~test], x[test]
        label = cut_graph(x, neighbour_graph(x), parts)
        weights = learn_router(x, label, parts)
        probes = probes_needed(x, _scores(x, weights).argmax(1), weights, test, s.recall, s.k)
    else:
        parts, probes, weights = 1, 1, np.zeros((len(vectors.first().embedding) + 1, 1))

    @F.pandas_udf("int")
    def part_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(_scores(_unit(batch), weights).argmax(1) if len(batch) else [], dtype="int32")

    placed = saved(vectors.withColumn("part", part_of("embedding")), "placed")
    sizes = np.zeros(parts, np.int64)
    for row in placed.groupBy("part").count().collect():  # one row a part
        sizes[row["part"]] = row["count"]
    slices, turns = -(-sizes // s.rows), -(-asked // s.rows)

    @F.pandas_udf("array<int>")
    def parts_for(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            order = np.argsort(-_scores(_unit(batch), weights), axis=1, kind="stable") if len(batch) else []
            held = [np.searchsorted(np.cumsum(sizes[o]), s.least) + 1 for o in order]
            yield pd.Series([o[: max(probes, h)].tolist() for o, h in zip(order, held)], dtype=object)

    # large parts are compared slice by slice, and with the queries in turns
    slice_count = F.get(F.lit(slices.tolist()), F.col("part")).cast("int")
    own_slice = F.pmod(F.xxhash64("vec_id"), F.greatest(slice_count, F.lit(1))).cast("int")
    rows = placed.select("vec_id", "embedding", "part", own_slice.alias("slice"), F.explode(F.sequence(F.lit(0), F.lit(max(turns, 1) - 1))).alias("turn"))
    sent = queries.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(max(turns, 1))).cast("int").alias("turn"), F.explode(parts_for("embedding")).alias("part"))
    sent = sent.where(slice_count > 0).select("*", F.explode(F.sequence(F.lit(0), slice_count - 1)).alias("slice"))
    keys = ["part", "slice", "turn"]

    found = rows.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(_compare(s.k), shape)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= s.k).select("query_id", "rank", "vec_id", "score")
