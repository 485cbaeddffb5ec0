"""Which files a job has taken in, so that each counts once.

A job writes what it makes of some files under the name of an attempt and
records the files with that attempt last of all.  What an attempt wrote
before it broke off is never read, so a retry neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.workdir import read_parquet_if_exists


def new_attempt() -> str:
    return f"a{uuid.uuid4().hex}"


def attempt_path(path: str, attempt: str) -> str:
    return f"{path.rstrip('/')}/attempt={attempt}"


def pending(lines: DataFrame, ledger_path: str) -> DataFrame:
    """Lines of the files that are not recorded yet."""
    done = read_parquet_if_exists(lines.sparkSession, ledger_path)
    return lines if done is None else lines.join(done.select("file_name"), "file_name", "left_anti")


def record(names: DataFrame, ledger_path: str, attempt: str) -> None:
    """Record files (``file_name``) as taken in by an attempt."""
    files = names.select("file_name").distinct().withColumn("attempt", F.lit(attempt))
    files.coalesce(1).write.mode("append").parquet(ledger_path)


def recorded_rows(spark: SparkSession, path: str, ledger_path: str) -> DataFrame | None:
    """What the recorded attempts wrote under ``path``, or None."""
    rows, done = read_parquet_if_exists(spark, path), read_parquet_if_exists(spark, ledger_path)
    if rows is None or done is None:
        return None
    return rows.join(done.select("attempt"), "attempt", "left_semi").drop("attempt")
