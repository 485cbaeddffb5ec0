"""Factor models: fitting alternating least squares, scoring pairs with
factor tables, held-out error, and top-n recommendation.

A factor table is ``id, features array`` for one kind.  Scoring is two
equi-joins and a dot product in a SQL higher-order function, so it stays
in generated code; an unknown user or item leaves the pair unscored (cold)
instead of turning the whole error into NaN.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recsmith.operators.ids import encode
from recsmith.workdir import shared_dir, stored


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays, as double."""
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def fit_als(
    ratings: DataFrame,
    dictionary: DataFrame,
    rating_col: str = "sum_rating",
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.1,
    seed: int = 42,
    blocks: int | None = None,
) -> ALSModel:
    """Explicit-feedback ALS on (user_id, item_id, rating) rows.

    Regularisation is scaled by each id's number of ratings (Spark's
    default), signs are unconstrained, and the seed fixes the start.  Every
    iteration shuffles all vectors, and those files stay until a checkpoint cuts
    them off, so there is one every other iteration.
    """
    shared_dir(ratings.sparkSession)  # without a checkpoint folder there are no checkpoints
    encoded = encode(ratings.select("user_id", "item_id", rating_col), dictionary)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        implicitPrefs=False,
        nonnegative=False,
        userCol="user_idx",
        itemCol="item_idx",
        ratingCol=rating_col,
        seed=seed,
        coldStartStrategy="nan",
        checkpointInterval=2,
    )
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als.fit(encoded.select("user_idx", "item_idx", F.col(rating_col).cast("float")))


def factor_tables(model: ALSModel, dictionary: DataFrame) -> DataFrame:
    """``kind, id, features``: the model's vectors under the shop's ids."""
    out = []
    for kind, table in (("user", model.userFactors), ("item", model.itemFactors)):
        ids = dictionary.where(F.col("kind") == kind).select("id", F.col("idx").alias("fid"))
        out.append(
            table.join(ids, table["id"] == ids["fid"]).select(
                F.lit(kind).alias("kind"), ids["id"], table["features"]
            )
        )
    return out[0].unionByName(out[1])


def split_factors(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(user_id, uf)`` and ``(item_id, vf)`` from a ``kind, id, features`` table."""
    users = factors.where(F.col("kind") == "user").select(
        F.col("id").alias("user_id"), F.col("features").alias("uf")
    )
    items = factors.where(F.col("kind") == "item").select(
        F.col("id").alias("item_id"), F.col("features").alias("vf")
    )
    return users, items


def score_pairs(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``prediction`` (double): the dot product of the pair's vectors,
    null when the user or the item has none."""
    users, items = split_factors(factors)
    joined = pairs.join(users, "user_id", "left").join(items, "item_id", "left")
    pred = F.when(F.col("uf").isNotNull() & F.col("vf").isNotNull(), dot(F.col("uf"), F.col("vf")))
    cols = [c for c in pairs.columns]
    return joined.select(*cols, pred.alias("prediction"))


def holdout_error(scored: DataFrame, label: str = "sum_rating") -> DataFrame:
    """One row: ``n_test, n_scored, n_cold, rmse`` over the scored pairs
    (rmse null when none is scored)."""
    warm = F.col("prediction").isNotNull()
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(warm, 1)).alias("n_scored"),
        F.count(F.when(~warm, 1)).alias("n_cold"),
        F.sqrt(F.avg(F.when(warm, F.pow(F.col("prediction") - F.col(label), 2)))).alias("rmse"),
    )


def _block_top(k: int):
    """Per (user block, item block): each user's k best items of the block that
    the user has not seen."""

    def top(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for u_ids, u_vecs, seen, i_ids, i_vecs in zip(pdf["u_ids"], pdf["u_vecs"], pdf["u_seen"], pdf["i_ids"], pdf["i_vecs"]):
            u_ids = np.asarray(u_ids, dtype=object)
            i_ids = np.asarray(i_ids, dtype=object)
            u = np.stack([np.asarray(v, dtype=np.float64) for v in u_vecs])
            v = np.stack([np.asarray(x, dtype=np.float64) for x in i_vecs])
            order = np.argsort(i_ids, kind="stable")  # ascending id among ties
            i_ids, v = i_ids[order], v[order]
            place = {item: n for n, item in enumerate(i_ids)}
            kk = min(k, len(i_ids))
            step = max(1, 2**22 // len(i_ids))  # scores in memory at a time
            for at in range(0, len(u_ids), step):
                below = -(u[at : at + step] @ v.T)
                for row, items in enumerate(seen[at : at + step]):
                    if items is not None and len(items):
                        below[row, [place[item] for item in items if item in place]] = np.inf
                least = np.partition(below, kk - 1, axis=1)[:, kk - 1 : kk]
                row, col = np.nonzero(~(below > least))  # k or more a user, if some are tied
                order = np.lexsort((col, below[row, col], row))
                row, col = row[order], col[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < kk
                row, col = row[best], col[best]
                out.append(pd.DataFrame({"user_id": u_ids[at + row], "item_id": i_ids[col], "score": -below[row, col]}))
        if not out:
            return pd.DataFrame({"user_id": [], "item_id": [], "score": []})
        return pd.concat(out, ignore_index=True)

    return top


def _length_bands(items: DataFrame, block_size: int) -> tuple[DataFrame, list[tuple[int, float]]]:
    """Items with ``band``, 0 for the longest vectors, and each band's (number of
    items, longest vector).  A band holds about twice as many as the one before,
    so there are few; equally long vectors share one."""
    # each length is needed once for every bound
    items = stored(items.withColumn("length", F.sqrt(dot(F.col("vf"), F.col("vf")))), "item-lengths")
    n = items.count()
    shares, held = [], block_size
    while held < n:
        shares.append(1 - held / n)
        held = 2 * held + block_size
    bounds = items.agg(F.percentile_approx("length", shares, 1_000_000)).first()[0] if shares else []
    items = items.withColumn("band", F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: F.col("length") < b)))
    found = {r["band"]: (r["n"], r["longest"]) for r in items.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).collect()}
    return items, [found.get(band, (0, 0.0)) for band in range(len(shares) + 1)]


def _best_in_bands(users: DataFrame, items: DataFrame, sizes: list[int], first: int, k: int, block_size: int) -> DataFrame:
    """``user_id, item_id, score``: each user's k best items of every block in the
    bands from ``first`` to the user's ``last``."""
    counts = {r["last"]: r["count"] for r in users.groupBy("last").count().collect()}  # one row a band
    cores = users.sparkSession.sparkContext.defaultParallelism

    def slices(n: int) -> int:
        """As few as keep all cores busy, since each vector is copied to every slice of the other kind."""
        return min(-(-n // block_size), max(2 * cores, -(-n // (16 * block_size))))

    u_slices = [max(1, slices(counts.get(band, 0))) for band in range(len(sizes))]
    i_slices = [-(-n // (16 * block_size)) for n in sizes]
    tasks = sum(u_slices[last] * sum(i_slices[first : last + 1]) for last in counts)

    def slice_of(column: str, slices: list[int], band: str) -> Column:
        return F.pmod(F.xxhash64(column), F.greatest(F.get(F.lit(slices), F.col(band)), F.lit(1))).cast("int")

    u_blocks = users.groupBy("last", slice_of("user_id", u_slices, "last").alias("part")).agg(F.collect_list(F.struct("user_id", "uf", "seen")).alias("u"))
    u_blocks = u_blocks.select("u", F.explode(F.sequence(F.lit(first), F.col("last"))).alias("band")).where(F.get(F.lit(i_slices), F.col("band")) > 0)
    u_blocks = u_blocks.select("u", "band", F.explode(F.sequence(F.lit(0), F.get(F.lit(i_slices), F.col("band")) - 1)).alias("slice"))
    i_blocks = items.groupBy("band", slice_of("item_id", i_slices, "band").alias("slice")).agg(F.collect_list(F.struct("item_id", "vf")).alias("i"))
    pairs = u_blocks.join(i_blocks, ["band", "slice"]).select(
        F.col("u.user_id").alias("u_ids"), F.col("u.uf").alias("u_vecs"), F.col("u.seen").alias("u_seen"), F.col("i.item_id").alias("i_ids"), F.col("i.vf").alias("i_vecs")
    )
    block_top = _block_top(k)
    scored = pairs.repartition(max(1, tasks)).mapInPandas(lambda it: (block_top(pdf) for pdf in it), "user_id string, item_id string, score double")
    return scored.where(F.col("score") > float("-inf"))


def bands_to_search(users: DataFrame, found: DataFrame, longest: list[float], k: int) -> DataFrame:
    """``users`` with ``last``: the last band that can still improve the k best
    ``found`` so far.  A product of two vectors is at most that of their lengths."""
    least = found.groupBy("user_id").agg(F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("least"))
    length = F.sqrt(dot(F.col("uf"), F.col("uf")))
    needed = F.when(length > 0, F.col("least") / length)  # null: every item may count
    reach = F.size(F.filter(F.lit([x * (1 + 1e-9) for x in longest]).cast("array<double>"), lambda x: needed.isNull() | (x >= needed)))
    return users.drop("last").join(least, "user_id", "left").withColumn("last", reach - 1).drop("least")


def top_items_per_user(
    factors: DataFrame, k: int = 10, block_size: int = 4096, score_type: str = "double", seen: DataFrame | None = None
) -> DataFrame:
    """``user_id, rank, item_id, score``: each user's k best items by dot
    product, ties by item_id ascending, without the pairs in ``seen``
    (``user_id, item_id``).

    Users first meet the items with the longest vectors.  The k scores found
    there tell how long another item's vector must be to matter, and shorter ones
    are never compared.  Users and items meet in blocks of ``block_size`` to 16 times
    as many vectors, each pair of blocks a few matrix products that keep k items a user.

    Ids with few ratings often have equal vectors.  Of items with equal vectors only
    the first ids can be among a user's best, and users with equal vectors who have
    seen the same items share one search.
    """
    users, items = split_factors(factors)
    most_seen = 0
    if seen is None:
        users = users.withColumn("seen", F.lit(None).cast("array<string>"))
    else:
        seen = stored(seen.groupBy("user_id").agg(F.array_sort(F.collect_set("item_id")).alias("seen")), "seen-items")
        most_seen = seen.agg(F.max(F.size("seen"))).first()[0] or 0
        users = users.join(seen, "user_id", "left")
    alike = Window.partitionBy("vf").orderBy("item_id")
    items = items.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + most_seen).drop("place")
    # a vector that very many users have is searched a few times, so that no task gets them all
    alike = Window.partitionBy("uf", "seen", F.pmod(F.xxhash64("user_id"), F.lit(64)))
    everyone = stored(users.withColumn("leader", F.min("user_id").over(alike)), "users")
    users = everyone.where("user_id = leader").drop("leader")
    items, bands = _length_bands(items, block_size)
    sizes, longest = [n for n, _ in bands], [x for _, x in bands]
    users = users.withColumn("last", F.lit(0))
    found = _best_in_bands(users, items, sizes, 0, k, block_size)
    if len(bands) > 1:
        found = stored(found, "first-scores")
        further = stored(bands_to_search(users, found, longest, k).where("last > 0"), "open-users")
        found = found.unionByName(_best_in_bands(further, items, sizes, 1, k, block_size))
    found = found.withColumnRenamed("user_id", "leader")
    w = Window.partitionBy("leader").orderBy(F.col("score").desc(), F.col("item_id"))
    best = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return everyone.select("user_id", "leader").join(best, "leader").select("user_id", F.col("rank").cast("int"), "item_id", F.col("score").cast(score_type))
