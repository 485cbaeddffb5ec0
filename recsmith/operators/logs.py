"""Profiling and validation of the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.functions.actions import KNOWN_ACTIONS, batch_rating, graded_rating, stream_rating
from recsmith.functions.timefmt import local_event_time, valid_date, valid_time
from recsmith.sources.schemas import LOG_COLUMNS


def action_vocabulary(log: DataFrame) -> DataFrame:
    """Every raw action value (null included) with its count and its rating
    under each weighting."""
    counts = log.groupBy("action").agg(F.count(F.lit(1)).alias("n_rows"))
    a = F.col("action")
    return counts.select(
        "action",
        "n_rows",
        batch_rating(a).alias("batch_rating"),
        stream_rating(a).alias("stream_rating"),
        graded_rating(a).alias("graded_rating"),
    )


def with_event_time(log: DataFrame) -> DataFrame:
    """Add ``event_time`` (local ``timestamp_ntz``) parsed from v_date, v_time."""
    return log.withColumn("event_time", local_event_time(F.col("v_date"), F.col("v_time")))


CHECKS = [
    "rows",
    "null_item_id",
    "null_user_id",
    "unknown_action",
    "bad_date",
    "bad_time",
    "repeated_rows",
]


def quality_report(log: DataFrame, task_rows: int = 1_000_000) -> DataFrame:
    """How many rows fail each basic check; one row per check.

    One aggregation: rows are first grouped by their full value (nulls equal)
    so that repeats are counted in the same pass.  Nearly every row is a group of
    its own, so rows are dealt by value into parts of about ``task_rows`` before
    they are grouped: a task holds one part, however large the log or its files are.
    """
    dealt = log.repartition(log.count() // task_rows + 1, *LOG_COLUMNS)
    grouped = dealt.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def count_if(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    known = F.coalesce(F.col("action").isin(*KNOWN_ACTIONS), F.lit(False))
    totals = grouped.agg(
        F.sum(n).alias("rows"),
        count_if(F.col("item_id").isNull()).alias("null_item_id"),
        count_if(F.col("user_id").isNull()).alias("null_user_id"),
        count_if(~known).alias("unknown_action"),
        count_if(~valid_date(F.col("v_date"))).alias("bad_date"),
        count_if(~valid_time(F.col("v_time"))).alias("bad_time"),
        F.sum(n - F.lit(1)).alias("repeated_rows"),
    )
    stack = ", ".join(f"'{c}', cast(coalesce({c}, 0) as bigint)" for c in CHECKS)
    return totals.selectExpr(f"stack({len(CHECKS)}, {stack}) as (check, n_rows)")
