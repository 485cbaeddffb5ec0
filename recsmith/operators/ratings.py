"""Ratings: from behaviour rows to summed (user, item) ratings.

Each row of the behaviour log becomes a rating under one weighting, and the
ratings of a (user, item) pair add up over all its rows: repeats count, with
no cap, deduplication or time decay.  Summing is one hash aggregation with a
map-side partial aggregate, so a hot pair (a crawler clicking one item) is
collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.functions.actions import KNOWN_ACTIONS, SCHEMES
from recsmith.functions.hashing import md5_bucket

PAIR = ["user_id", "item_id"]


def rate_actions(log: DataFrame, scheme: str = "batch") -> DataFrame:
    """Add ``rating`` (double) under a weighting; null for a rejected action."""
    return log.withColumn("rating", SCHEMES[scheme](F.col("action")))


def reject_reason(log: DataFrame, scheme: str = "stream") -> DataFrame:
    """Add ``reason``: the first failing check, or null for an accepted row.

    Checks, in order: ``no_user``, ``no_item``, and for a closed weighting
    ``unknown_action``.
    """
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("item_id").isNull(), F.lit("no_item"))
    )
    if scheme != "batch":
        known = F.coalesce(F.col("action").isin(*KNOWN_ACTIONS), F.lit(False))
        reason = reason.when(~known, F.lit("unknown_action"))
    return log.withColumn("reason", reason)


def split_rated(log: DataFrame, scheme: str = "batch") -> tuple[DataFrame, DataFrame]:
    """Rate a log and part it into accepted rows and rejected rows.

    Returns ``(accepted with rating, rejected with reason)``; both come from
    one lazily shared plan.
    """
    tagged = rate_actions(reject_reason(log, scheme), scheme)
    # the explicit null checks (implied by the reason) reach the Parquet scan
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    accepted = tagged.where(has_ids & F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull()).drop("rating")
    return accepted, rejected


def sum_ratings(rated: DataFrame, with_count: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (user_id, item_id), and per value of the columns ``by``:
    ``sum_rating`` and optionally ``n_actions``."""
    aggs = [F.sum("rating").cast("double").alias("sum_rating")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_actions"))
    return rated.groupBy(*by, *PAIR).agg(*aggs)


def summed_ratings(log: DataFrame, scheme: str = "batch") -> DataFrame:
    """The summed rating table of a log under a weighting (rejects dropped)."""
    accepted, _ = split_rated(log, scheme)
    return sum_ratings(accepted.select(*PAIR, "rating"))


def assign_split(pairs: DataFrame, seed: int = 42, train_pct: int = 80) -> DataFrame:
    """Add ``bucket`` and ``is_train``: a per-pair hash split (no shuffle)."""
    bucket = md5_bucket(seed, F.col("user_id"), F.col("item_id"))
    return pairs.withColumn("bucket", bucket).withColumn(
        "is_train", F.col("bucket") < F.lit(train_pct)
    )
