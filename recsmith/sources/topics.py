"""Message topics: encoding log rows as messages and reading or writing them.

A topic is reached through Spark's Kafka source and sink.  The encoded
messages are plain ``key, value`` DataFrames, so the same rows can be
written to a Kafka topic or, where no broker is at hand, to a Parquet folder
that stands for the topic and is read back with the same envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.sources.schemas import FIELD_SEP, LOG_COLUMNS, MESSAGE_SCHEMA

DELIMITED_TOPIC = "shop_behavior"
JSON_TOPIC = "shop_behavior_json"

# Order of the fields in a delimited message body: user first, then item.
DELIMITED_FIELDS = ["user_id", "item_id", "action", "v_date", "v_time"]


def encode_json(log: DataFrame) -> DataFrame:
    """Unkeyed messages, one JSON object per row; null fields are left out."""
    body = F.to_json(F.struct(*[F.col(c) for c in LOG_COLUMNS]))
    return log.select(F.lit(None).cast("string").alias("key"), body.alias("value"))


def delimited_value(fields: list[str] = DELIMITED_FIELDS):
    """U+0001-joined body in which a null field is the empty string."""
    return F.concat_ws(FIELD_SEP, *[F.coalesce(F.col(c), F.lit("")) for c in fields])


def encode_delimited(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages keyed by user, with a five-field U+0001-delimited body."""
    return log.select(
        *keep, F.col("user_id").alias("key"), delimited_value().alias("value")
    )


# Producer settings for a keyed, loss-free publish: all in-sync replicas
# acknowledge and retries cannot add duplicates.
RELIABLE_PRODUCER = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
}


def write_topic(
    messages: DataFrame,
    topic: str,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write ``key, value`` messages to a Kafka topic, or to a Parquet folder
    standing for the topic when ``path`` is given instead of servers."""
    if bootstrap_servers:
        writer = messages.select("key", "value").write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if not path:
        raise ValueError("give bootstrap_servers or a path for the topic")
    (
        messages.select("key", "value", F.lit(topic).alias("topic"))
        .write.mode("append")
        .parquet(path)
    )


def read_topic(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Read a topic back as ``key, value`` (batch)."""
    if bootstrap_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .load()
            .select(F.col("key").cast("string"), F.col("value").cast("string"))
        )
    return spark.read.parquet(path).where(F.col("topic") == topic).select("key", "value")


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "latest",
) -> DataFrame:
    """Streaming envelope from Kafka: key and value as text.

    ``starting_offsets`` ("latest", "earliest" or a JSON map of per-partition
    offsets) applies only when the query starts from a new checkpoint; after
    that the checkpoint decides.  Consumer group, auto-commit, offset reset
    and deserializers are owned by Spark and must not be passed.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
        .select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    )


def file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Streaming envelope from a folder of Parquet files with the topic
    source's columns: one or more files per micro-batch, in arrival order."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
