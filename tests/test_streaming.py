"""The streaming refresh job over a file stream of invented messages."""

import time
from recsmith.sources import tables, topics
from recsmith.sources.schemas import LOG_SCHEMA, MESSAGE_SCHEMA
from recsmith.streaming import decode

# Invented messages in three micro-batches; batch 2 has no valid message.
BATCHES = [
    [("u1", "u1\x01i1\x01click"), ("u1", "u1\x01i1\x01buy"), ("u2", "u2\x01i2\x01cart")],
    [("u1", "x\x01i1\x01cart\x01extra"), ("u3", "u3\x01i2\x01click")],
    [("u2", "u2\x01i2\x01share"), ("u2", "u2\x01i2"), (None, "u2\x01i2\x01click")],
]


def stage(spark, folder):
    offset = 0
    for n, batch in enumerate(BATCHES):
        rows = []
        for key, value in batch:
            rows.append((key, value, "shop_behavior", 0, offset, None))
            offset += 1
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{n}")
        time.sleep(1.1)  # distinct modification times keep the batch order
    return f"{folder}/b*"


def test_json_values_must_be_one_object(spark):
    # invented values, some of them broken on purpose
    good = '{"user_id":"u1","item_id":"i1","action":"click"}'
    values = [good, good + " junk", good + good, "[" + good + "]", good + "," + good, " " + good + " ", '"text"']
    rows = [(None, v, topics.JSON_TOPIC, 0, n, None) for n, v in enumerate(values)]
    tagged = decode.tag_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r["reason"] for r in tagged] == [None, "bad_json", "bad_json", "bad_json", "bad_json", None, "bad_json"]


def test_comma_files_may_quote_fields(spark, tmp_path):
    (tmp_path / "log.csv").write_text('i1,"a, b",click,2026/3/5,0:08\n')
    assert tables.read_delimited(spark, str(tmp_path), LOG_SCHEMA, ",").first()[1] == "a, b"
