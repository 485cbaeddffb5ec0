"""Publishing the behaviour log and daily log files to message topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.plans.logfiles import SCAN_LOG_LINES_SQL
from recsmith.sources import file_ledger, log_lines, topics
from recsmith.sources.tables import read_log, read_table
from recsmith.workdir import scratch_path


def publish_log(
    spark: SparkSession,
    root: str,
    topic: str = topics.JSON_TOPIC,
    bootstrap_servers: str | None = None,
    topic_path: str | None = None,
) -> DataFrame:
    """One unkeyed JSON message per log row; a row logged twice is sent twice.

    Writes to ``topic`` of the broker, or of a folder that stands for one (a fresh
    one if none is given), and returns the messages.
    """
    messages = topics.encode_json(read_log(spark, root))
    return _published(spark, messages, topic, bootstrap_servers, topic_path)


def _published(spark: SparkSession, messages: DataFrame, topic: str, servers: str | None, path: str | None) -> DataFrame:
    """Send messages; from a folder they are read back."""
    if servers:
        topics.write_topic(messages, topic, servers, options=topics.RELIABLE_PRODUCER)
        return messages
    path = path or scratch_path(spark, "topic")
    topics.write_topic(messages, topic, path=path)
    return topics.read_topic(spark, topic, path=path)


PUBLISH_LOG_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key,
  '{' || concat_ws(',',
     CASE WHEN item_id IS NOT NULL THEN '"item_id":' || to_json(item_id) END,
     CASE WHEN user_id IS NOT NULL THEN '"user_id":' || to_json(user_id) END,
     CASE WHEN action IS NOT NULL THEN '"action":' || to_json(action) END,
     CASE WHEN v_date IS NOT NULL THEN '"v_date":' || to_json(v_date) END,
     CASE WHEN v_time IS NOT NULL THEN '"v_time":' || to_json(v_time) END) || '}' AS value
FROM behavior_log
"""


def publish_keyed(
    spark: SparkSession,
    root: str,
    topic: str = topics.DELIMITED_TOPIC,
    bootstrap_servers: str | None = None,
    topic_path: str | None = None,
) -> DataFrame:
    """Every log row as a message keyed by user with a U+0001-delimited body,
    sent with all-replica acknowledgement and idempotent retries."""
    messages = topics.encode_delimited(read_log(spark, root))
    return _published(spark, messages, topic, bootstrap_servers, topic_path)


_DELIMITED_VALUE_SQL = (
    "concat_ws(chr(1), coalesce(user_id, ''), coalesce(item_id, ''), coalesce(action, ''), "
    "coalesce(v_date, ''), coalesce(v_time, ''))"
)

PUBLISH_KEYED_SQL = f"SELECT user_id AS key, {_DELIMITED_VALUE_SQL} AS value FROM behavior_log"


def _dealt_by_file(lines: DataFrame, n_files: int) -> Callable[[str], DataFrame]:
    """Copy lines into folders by a hash of their file, about one a file, and return
    the function that reads one file's lines, without going through all others."""
    folders = min(n_files, 1000)

    def folder(name: Column) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(folders)).cast("int")

    path = scratch_path(lines.sparkSession, "lines-by-file")
    # a few tasks a folder, so that no file fills one alone
    dealt = lines.withColumn("_folder", folder(F.col("file_name"))).repartition("_folder", F.pmod(F.xxhash64("line_no"), F.lit(8)))
    dealt.write.partitionBy("_folder").parquet(path)
    saved = lines.sparkSession.read.schema(dealt.schema).parquet(path)  # lists the folders once
    return lambda name: saved.where((F.col("_folder") == folder(F.lit(name))) & (F.col("file_name") == name)).drop("_folder")


def publish_daily_files(
    spark: SparkSession,
    lines: DataFrame,
    ledger_path: str | None = None,
    quarantine_path: str | None = None,
    topic: str = topics.DELIMITED_TOPIC,
    bootstrap_servers: str | None = None,
    topic_path: str | None = None,
) -> DataFrame:
    """Publish the valid lines of daily log files, keyed by user.

    Lines are parsed as by the log-line scan; rejected lines are quarantined
    and not sent.  Files are sent one after another, and with ``ledger_path``
    each is recorded there once it is sent.  Recorded files are skipped, so a
    restart sends at most the file again at which the job broke off;
    ``file_ledger.recorded_rows`` reads the quarantine without repeats.
    Returns ``file_name, line_no, key, value`` of the messages of this run.
    """
    if ledger_path:
        lines = file_ledger.pending(lines, ledger_path)
    names = [r.file_name for r in lines.select("file_name").where("file_name is not null").distinct().orderBy("file_name").collect()]  # a few files a day
    if names:
        one_file = _dealt_by_file(lines, len(names))
    for name in names:
        file, attempt = one_file(name), file_ledger.new_attempt()
        valid, rejected = log_lines.scan_lines(file)
        if quarantine_path:
            rejected.write.parquet(file_ledger.attempt_path(quarantine_path, attempt))
        if bootstrap_servers or topic_path:
            topics.write_topic(topics.encode_delimited(valid), topic, bootstrap_servers, topic_path, topics.RELIABLE_PRODUCER)
        if ledger_path:
            file_ledger.record(spark.range(1).select(F.lit(name).alias("file_name")), ledger_path, attempt)
    return topics.encode_delimited(log_lines.scan_lines(lines)[0], keep=("file_name", "line_no"))


def publish_daily_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Publish every daily log file to a fresh folder that stands for the topic, with
    the ledger of sent files and the rejected lines beside it."""
    out = scratch_path(spark, "daily-files")
    lines = read_table(spark, root, "log_lines")
    return publish_daily_files(spark, lines, f"{out}/ledger", f"{out}/quarantine", topic_path=f"{out}/topic")


PUBLISH_DAILY_FILES_SQL = (
    "SELECT file_name, line_no, user_id AS key, "
    + _DELIMITED_VALUE_SQL
    + " AS value FROM ("
    + SCAN_LOG_LINES_SQL
    + ")"
)
