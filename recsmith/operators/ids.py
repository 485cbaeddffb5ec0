"""Stable dense integer ids for users and items.

The factor model needs 32-bit integer ids.  Hashing collides, and
StringIndexer gathers every label on the driver and renumbers on each fit.
Here each kind ("user", "item") keeps an append-only dictionary
``kind, id, idx``: new ids are found with an anti-join and numbered after
the existing ones, so an id keeps its index for the life of the model.

Numbering is distributed: distinct ids are materialised once, each partition
numbers its own rows (``monotonically_increasing_id`` holds the partition id
and the row's position in it), and a tiny per-partition count table gives
each partition its offset.  There is no global window and nothing passes
through the driver but one count per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith.workdir import materialise

KINDS = {"user": "user_id", "item": "item_id"}
MAX_INDEX = 2**31 - 1


def dense_index(values: DataFrame, col: str, start: int = 0, ordered: bool = False) -> DataFrame:
    """``col, idx``: distinct non-null values numbered ``start .. start+n-1``, with
    ``ordered`` in ascending order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    if ordered:
        distinct = distinct.orderBy(col)
    tagged = materialise(distinct.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    idx = F.lit(start) + F.col("_off") + local
    out = tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.select(col, idx.cast("long").alias("idx"))


def _checked(idx: DataFrame) -> DataFrame:
    return idx.withColumn(
        "idx",
        F.when(F.col("idx") <= F.lit(MAX_INDEX), F.col("idx").cast("int")).otherwise(
            F.raise_error(F.lit("id dictionary exceeds the 32-bit index range"))
        ),
    )


def build_dictionary(pairs: DataFrame) -> DataFrame:
    """``kind, id, idx`` for the distinct users and items of ``pairs``."""
    parts = []
    for kind, col in KINDS.items():
        numbered = dense_index(pairs, col)
        parts.append(
            _checked(numbered).select(F.lit(kind).alias("kind"), F.col(col).alias("id"), "idx")
        )
    return parts[0].unionByName(parts[1])


def new_entries(existing: DataFrame, pairs: DataFrame) -> DataFrame:
    """``kind, id, idx`` for the ids of ``pairs`` not yet in ``existing``,
    numbered after the existing indexes of their kind."""
    parts = []
    for kind, col in KINDS.items():
        old = existing.where(F.col("kind") == kind)
        start = old.agg(F.max("idx")).first()[0]  # one scalar per kind
        start = -1 if start is None else start
        fresh = (
            pairs.select(F.col(col).alias("id"))
            .where(F.col("id").isNotNull())
            .join(old.select("id"), "id", "left_anti")
        )
        numbered = dense_index(fresh, "id", start + 1)
        parts.append(_checked(numbered).select(F.lit(kind).alias("kind"), "id", "idx"))
    return parts[0].unionByName(parts[1])


def extend_dictionary(existing: DataFrame, pairs: DataFrame) -> DataFrame:
    """The whole extended dictionary with ``is_new``; old entries unchanged."""
    fresh = new_entries(existing, pairs).withColumn("is_new", F.lit(True))
    return existing.select("kind", "id", "idx", F.lit(False).alias("is_new")).unionByName(fresh)


def extend_saved(pairs: DataFrame, path: str) -> DataFrame:
    """Append the new ids of ``pairs`` to the dictionary saved at ``path``, whose
    rows stay as they are; returns it whole with ``is_new``."""
    spark = pairs.sparkSession
    extended = extend_dictionary(spark.read.parquet(path), pairs)
    extended.where("is_new").drop("is_new").write.mode("append").parquet(path)
    return extended


def encode(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``user_idx`` and ``item_idx``; pairs with an unknown id drop out."""
    users = dictionary.where(F.col("kind") == "user").select(
        F.col("id").alias("user_id"), F.col("idx").alias("user_idx")
    )
    items = dictionary.where(F.col("kind") == "item").select(
        F.col("id").alias("item_id"), F.col("idx").alias("item_idx")
    )
    return pairs.join(users, "user_id").join(items, "item_id")
