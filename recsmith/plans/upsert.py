"""Daily upsert of the summed rating table from raw log files.

A new file does not rewrite the table: its sums become a small delta beside
it.  ``<root>/v=<n>/ratings`` holds ``user_id, item_id, sum_rating, n_actions``
and ``<root>/v=<n>/merged`` names the deltas in it; later deltas lie under
``<root>/deltas``, the files behind them are recorded in ``<root>/files``, and
rejected lines are kept under ``<root>/quarantine``.  Reading adds the open
deltas to the newest version.  Once enough of them are open, they are merged
into a new version.  Applying a file again is a no-op, and sums are
order-free, so the table does not depend on the order or grouping in which
files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.operators import ratings
from recsmith.sources import file_ledger, log_lines, model_store
from recsmith.sources.tables import read_log, read_table
from recsmith.workdir import read_parquet_if_exists, scratch_path

PAIR = ["user_id", "item_id"]


def _rated_sums(log: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    accepted, _ = ratings.split_rated(log, "batch")
    return ratings.sum_ratings(accepted.select(*by, *PAIR, "rating"), with_count=True, by=by)


def _save_version(spark: SparkSession, table_root: str, seq: int, table: DataFrame, merged: DataFrame) -> None:
    name = f"{seq}-{file_ledger.new_attempt()}"  # a merge that broke off leaves its name taken
    model_store.begin_version(spark, table_root, name)
    model_store.write_table(table, table_root, name, "ratings")
    model_store.write_table(merged, table_root, name, "merged")
    model_store.commit_version(spark, table_root, name, seq)


def init_table(spark: SparkSession, table_root: str, history: DataFrame) -> None:
    """Version 0: the summed history, with no file applied."""
    _save_version(spark, table_root, 0, _rated_sums(history), spark.createDataFrame([], "attempt string"))


def _open_deltas(spark: SparkSession, table_root: str, version: str) -> list[str]:
    """Names of the deltas that the version lacks; merging keeps them few."""
    files = read_parquet_if_exists(spark, f"{table_root}/files")
    if files is None:
        return []
    merged = model_store.read_version_table(spark, table_root, version, "merged")
    left = files.select("attempt").distinct().join(merged, "attempt", "left_anti")
    return [r["attempt"] for r in left.collect()]


def read_ratings(spark: SparkSession, table_root: str) -> DataFrame:
    """The table with every applied file in it."""
    version, _ = model_store.latest_version(spark, table_root)
    return _with_deltas(spark, table_root, version, _open_deltas(spark, table_root, version))


def _with_deltas(spark: SparkSession, table_root: str, version: str, deltas: list[str]) -> DataFrame:
    table = model_store.read_version_table(spark, table_root, version, "ratings")
    if not deltas:
        return table
    paths = [file_ledger.attempt_path(f"{table_root}/deltas", name) for name in deltas]
    added = spark.read.schema(table.schema).parquet(*paths)
    return table.unionByName(added).groupBy(*PAIR).agg(
        F.sum("sum_rating").alias("sum_rating"), F.sum("n_actions").alias("n_actions")
    )


def merge_deltas(spark: SparkSession, table_root: str, at_least: int = 1) -> None:
    """Write a new version that holds the open deltas, if there are ``at_least`` so many."""
    version, seq = model_store.latest_version(spark, table_root)
    deltas = _open_deltas(spark, table_root, version)
    if len(deltas) < max(at_least, 1):
        return
    merged = model_store.read_version_table(spark, table_root, version, "merged")
    merged = merged.unionByName(spark.createDataFrame([(name,) for name in deltas], "attempt string"))
    _save_version(spark, table_root, seq + 1, _with_deltas(spark, table_root, version, deltas), merged)


def apply_files(spark: SparkSession, table_root: str, lines: DataFrame, merge_every: int = 30) -> DataFrame:
    """Add the files of ``lines`` that are not applied yet, as one delta in which
    each file has its own sums; returns the table."""
    pending = file_ledger.pending(lines, f"{table_root}/files")
    if pending.isEmpty():
        return read_ratings(spark, table_root)
    valid, rejected = log_lines.scan_lines(pending)
    attempt = file_ledger.new_attempt()
    _rated_sums(valid, ("file_name",)).write.parquet(file_ledger.attempt_path(f"{table_root}/deltas", attempt))
    rejected.write.parquet(file_ledger.attempt_path(f"{table_root}/quarantine", attempt))
    file_ledger.record(pending, f"{table_root}/files", attempt)
    merge_deltas(spark, table_root, merge_every)
    return read_ratings(spark, table_root)


def rejected_lines(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The rejected lines of all applied files with their reason, or None before the first file."""
    return file_ledger.recorded_rows(spark, f"{table_root}/quarantine", f"{table_root}/files")


def rating_upsert_daily(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """History plus every daily log file.  The files of a day arrive together and are
    applied together, so the jobs grow in number with the days, not the files."""
    table_root = table_root or scratch_path(spark, "ratings")
    init_table(spark, table_root, read_log(spark, root))
    lines = read_table(spark, root, "log_lines")
    day = log_lines.arrival_day(F.col("file_name"))
    for row in lines.select(day.alias("day")).distinct().orderBy("day").collect():
        apply_files(spark, table_root, lines.where(day == row["day"]))
    return read_ratings(spark, table_root)


RATING_UPSERT_SQL = """
WITH s AS (
  SELECT regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS body FROM log_lines
), p AS (
  SELECT string_split(body, chr(1)) AS f FROM s WHERE body <> '' AND len(string_split(body, chr(1))) = 5
), lines AS (
  SELECT nullif(f[1], '') AS item_id, nullif(f[2], '') AS user_id, nullif(f[3], '') AS action FROM p
), allrows AS (
  SELECT item_id, user_id, action FROM behavior_log UNION ALL SELECT * FROM lines
)
SELECT user_id, item_id,
       CAST(SUM(CASE WHEN action IN ('pay', 'buy', 'alipay') THEN 1.0 ELSE 0.5 END) AS DOUBLE) AS sum_rating,
       COUNT(*) AS n_actions
FROM allrows WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
"""
