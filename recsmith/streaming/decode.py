"""Decoding behaviour messages into rated events.

Two topic formats carry the same events:

* the delimited topic: key = user; value = ``user, item, action, v_date,
  v_time`` joined by U+0001, of which field 0 is not trusted (the key names
  the user) and fields past 4 are ignored;
* the JSON topic: an unkeyed JSON object with those five keys.

A message is valid when its value is non-empty (a JSON object, or at least
three fields), the user and the item are non-empty and the action is one
of the closed vocabulary.  Every other message is kept with the reason of
its first failing check, so nothing fails a batch.  The decoder is a plain
column transformation: it runs the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recsmith.functions.actions import KNOWN_ACTIONS, stream_rating
from recsmith.sources.schemas import FIELD_SEP
from recsmith.sources.tables import read_table
from recsmith.sources.topics import JSON_TOPIC

EVENT_FIELDS = ["user_id", "item_id", "action", "v_date", "v_time"]
JSON_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_FIELDS])
ENVELOPE = ["topic", "partition", "offset"]
EVENT_COLUMNS = ENVELOPE + ["user_id", "item_id", "action", "rating", "v_date", "v_time"]
REJECT_COLUMNS = ENVELOPE + ["key", "value", "reason"]


def tag_messages(messages: DataFrame, json_topics: tuple[str, ...] = (JSON_TOPIC,)) -> DataFrame:
    """Add the decoded event fields, ``rating`` and ``reason`` (null if valid)."""
    is_json = F.col("topic").isin(*json_topics)
    # Strict JSON parse; null for anything that is not valid JSON.
    # The parser stops after the first value; as the first element of an array,
    # followed by a mark, a value with anything behind it is found out.
    parse = F.try_parse_json(F.when(is_json, F.concat(F.lit("["), F.col("value"), F.lit(',"end"]'))))
    fields = F.when(is_json, F.lit(None)).otherwise(F.split(F.col("value"), FIELD_SEP, -1))
    # A row generator of one row keeps the optimizer from copying a step into each of
    # its uses: every message is parsed once, and the code stays small enough to compile.
    out = messages.withColumn("_raw", F.explode(F.array(F.struct(parse.alias("json"), fields.alias("fields")))))
    parsed, fields = F.col("_raw.json"), F.col("_raw.fields")
    single = (F.try_variant_get(parsed, "$[1]", "string") == "end") & F.try_variant_get(parsed, "$[2]", "string").isNull()
    is_object = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant")).startswith("OBJECT")
    from_json = F.when(is_object & single, F.struct(*[F.try_variant_get(parsed, f"$[0].{name}", "string").alias(name) for name in EVENT_FIELDS]))
    delimited = F.struct(F.col("key").alias("user_id"), *[F.get(fields, n).alias(name) for n, name in enumerate(EVENT_FIELDS[1:], 1)])
    out = out.withColumn("_event", F.explode(F.array(F.when(is_json, from_json).otherwise(delimited))))
    for name in EVENT_FIELDS:
        out = out.withColumn(name, F.col(f"_event.{name}"))

    def empty(c):
        return F.col(c).isNull() | (F.col(c) == F.lit(""))

    reason = (
        F.when(empty("value"), F.lit("no_value"))
        .when(is_json & F.col("_event").isNull(), F.lit("bad_json"))
        .when(~is_json & (F.size(fields) < 3), F.lit("too_few_fields"))
        .when(empty("user_id"), F.lit("no_user"))
        .when(empty("item_id"), F.lit("no_item"))
        .when(~F.coalesce(F.col("action").isin(*KNOWN_ACTIONS), F.lit(False)), F.lit("unknown_action"))
    )
    return out.withColumn("rating", stream_rating(F.col("action"))).withColumn("reason", reason).drop("_raw", "_event")


def spread(messages: DataFrame) -> DataFrame:
    """A batch dealt over all cores.  Sources deliver one part for each topic
    partition or file, and decoding is the costly step."""
    return messages.repartition(messages.sparkSession.sparkContext.defaultParallelism)


def valid_events(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected_messages(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def decoded_events(spark: SparkSession, root: str, name: str = "log_messages") -> DataFrame:
    """Valid rated events of a message table read as a batch."""
    return valid_events(tag_messages(read_table(spark, root, name)))


def from_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's start offset, and all of a
    partition without one.

    ``starts``: ``topic, partition, start`` (one row per topic partition, so
    it is broadcast).  On a Kafka source the same offsets are passed as
    ``startingOffsets`` and apply only to a new checkpoint.
    """
    return messages.join(F.broadcast(starts), ["topic", "partition"], "left").where(
        F.col("start").isNull() | (F.col("offset") >= F.col("start"))
    ).drop("start")


def midpoint_offsets(messages: DataFrame) -> DataFrame:
    """``topic, partition, start``: each partition's lowest offset plus half
    its offset range."""
    return messages.groupBy("topic", "partition").agg(
        (F.min("offset") + F.floor((F.max("offset") - F.min("offset")) / 2)).cast("long").alias("start")
    )


def starting_offsets_json(starts: DataFrame) -> str:
    """The ``startingOffsets`` option for a Kafka source (one entry per
    topic partition, a small bounded map)."""
    import json

    out: dict[str, dict[str, int]] = {}
    for row in starts.collect():
        out.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start"])
    return json.dumps(out)


_TAGGED_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", key, value,
         topic = 'shop_behavior_json' AS is_json,
         string_split(value, chr(1)) AS f,
         CASE WHEN topic = 'shop_behavior_json' AND json_valid(value)
                   AND json_type(CAST(value AS JSON)) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM log_messages
), d AS (
  SELECT *,
         CASE WHEN is_json THEN j ->> 'user_id' ELSE key END AS user_id,
         CASE WHEN is_json THEN j ->> 'item_id' ELSE f[2] END AS item_id,
         CASE WHEN is_json THEN j ->> 'action' ELSE f[3] END AS action,
         CASE WHEN is_json THEN j ->> 'v_date' ELSE f[4] END AS v_date,
         CASE WHEN is_json THEN j ->> 'v_time' ELSE f[5] END AS v_time
  FROM m
)
SELECT *,
  CASE WHEN value IS NULL OR value = '' THEN 'no_value'
       WHEN is_json AND j IS NULL THEN 'bad_json'
       WHEN NOT is_json AND len(f) < 3 THEN 'too_few_fields'
       WHEN user_id IS NULL OR user_id = '' THEN 'no_user'
       WHEN item_id IS NULL OR item_id = '' THEN 'no_item'
       WHEN action IS NULL OR action NOT IN ('click', 'collect', 'cart', 'pay', 'buy', 'alipay') THEN 'unknown_action'
  END AS reason,
  CASE WHEN action IN ('pay', 'buy', 'alipay') THEN 1.0 ELSE 0.5 END::DOUBLE AS rating
FROM d
"""

DECODED_EVENTS_SQL = (
    'SELECT topic, "partition", "offset", user_id, item_id, action, rating, v_date, v_time FROM ('
    + _TAGGED_SQL
    + ") WHERE reason IS NULL"
)

REJECTED_MESSAGES_SQL = (
    'SELECT topic, "partition", "offset", key, value, reason FROM (' + _TAGGED_SQL + ") WHERE reason IS NOT NULL"
)

EVENTS_FROM_MIDPOINT_SQL = (
    "WITH s AS (SELECT topic, \"partition\", MIN(\"offset\") + (MAX(\"offset\") - MIN(\"offset\")) // 2 AS start "
    "FROM log_messages GROUP BY topic, \"partition\"), e AS ("
    + DECODED_EVENTS_SQL
    + ') SELECT e.* FROM e JOIN s USING (topic, "partition") WHERE e."offset" >= s.start'
)

STREAM_PAIR_SUMS_SQL = (
    "SELECT user_id, item_id, CAST(SUM(rating) AS DOUBLE) AS sum_rating, COUNT(*) AS n_events FROM ("
    + DECODED_EVENTS_SQL
    + ") GROUP BY user_id, item_id"
)

HISTORY_PLUS_STREAM_SQL = (
    "SELECT user_id, item_id, CAST(SUM(r) AS DOUBLE) AS sum_rating FROM ("
    "SELECT user_id, item_id, CASE WHEN action IN ('pay', 'buy', 'alipay') THEN 1.0 ELSE 0.5 END AS r "
    "FROM behavior_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL "
    "UNION ALL SELECT user_id, item_id, rating FROM ("
    + DECODED_EVENTS_SQL
    + ")) GROUP BY user_id, item_id"
)
