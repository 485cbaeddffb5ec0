"""Fold-in: new user vectors against fixed item vectors, between refits.

For a user with rated items Y (one row per item) and summed ratings r, the
regularised least-squares vector solves (Y'Y + reg * n * I) x = Y'r, the
same equation ALS solves for a user in each sweep.  The Gram matrix Y'Y and
Y'r are sums over the user's pairs, so they are built with a grouped sum of
per-pair outer products (partially aggregated before the shuffle, so a
crawler with a huge history never lands whole in one task); only the small
rank x rank systems are solved in Python, vectorised per batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _solver(rank: int, reg: float):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(stats: pd.Series, n: pd.Series) -> pd.Series:
        m = np.stack([np.asarray(s, dtype=np.float64) for s in stats])
        gram = m[:, : rank * rank].reshape(-1, rank, rank)
        rhs = m[:, rank * rank :]
        lam = reg * n.to_numpy(dtype=np.float64)
        gram = gram + lam[:, None, None] * np.eye(rank)[None, :, :]
        x = np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]
        return pd.Series(list(x))

    return solve


def fold_in_users(ratings: DataFrame, item_vectors: DataFrame, rank: int, reg: float = 0.01) -> DataFrame:
    """``user_id, n_items, features``: re-solved vectors of the users of
    ``ratings`` (user_id, item_id, sum_rating) against ``item_vectors``
    (item_id, vf).  Pairs whose item has no vector are dropped."""
    pairs = ratings.join(item_vectors, "item_id")
    y = F.col("vf")
    outer = F.transform(
        F.sequence(F.lit(0), F.lit(rank * rank - 1)),
        lambda i: F.element_at(y, F.floor(i / rank).cast("int") + 1).cast("double")
        * F.element_at(y, (i % rank).cast("int") + 1).cast("double"),
    )
    rhs = F.transform(y, lambda v: v.cast("double") * F.col("sum_rating"))
    stats = pairs.select(
        "user_id", array_to_vector(F.concat(outer, rhs)).alias("s")
    )
    summed = stats.groupBy("user_id").agg(
        Summarizer.sum(F.col("s")).alias("s"), F.count(F.lit(1)).alias("n_items")
    )
    solve = _solver(rank, reg)
    return summed.select(
        "user_id", "n_items", solve(vector_to_array(F.col("s")), F.col("n_items")).alias("features")
    )
