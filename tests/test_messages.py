"""Log lines, reviews, message encoding and decoding."""

import pytest
from recsmith.sources import log_lines, topics
from recsmith.sources.schemas import LOG_SCHEMA, MESSAGE_SCHEMA
from recsmith.streaming import decode


def test_line_parsing_edge_cases(spark):
    # Invented raw lines: byte-order mark, carriage return, stray quote, short and long lines.
    rows = [
        ("﻿i1\x01u1\x01click\x012026/5/1\x010:05\r", "f", 1),
        ('i2\x01u"2\x01\x012026/5/1\x019:5', "f", 2),
        ("", "f", 3),
        ("i3\x01u3", "f", 4),
        ("a\x01b\x01c\x01d\x01e\x01f", "f", 5),
    ]
    lines = spark.createDataFrame(rows, "line string, file_name string, line_no long")
    valid, rejected = log_lines.scan_lines(lines)
    v = {r["line_no"]: r for r in valid.collect()}
    assert v[1]["item_id"] == "i1" and v[1]["v_time"] == "0:05"
    assert v[2]["user_id"] == 'u"2' and v[2]["action"] is None
    got = {r["line_no"]: (r["n_fields"], r["reason"]) for r in rejected.collect()}
    assert got == {3: (1, "empty_line"), 4: (2, "too_few_fields"), 5: (6, "too_many_fields")}


def test_publish_round_trip_through_a_topic_folder(spark, tmp_path):
    log = spark.createDataFrame(
        [("i1", "u1", "click", None, "0:08"), ("i1", "u1", "click", None, "0:08"), (None, None, None, None, None)],
        LOG_SCHEMA,
    )
    sent = topics.encode_json(log)
    topics.write_topic(sent, "t_json", path=str(tmp_path / "topic"))
    back = topics.read_topic(spark, "t_json", path=str(tmp_path / "topic"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, sent.collect()), key=str)
    values = sorted(r["value"] for r in sent.collect())
    assert values == ["{\"item_id\":\"i1\",\"user_id\":\"u1\",\"action\":\"click\",\"v_time\":\"0:08\"}"] * 2 + ["{}"]


def test_message_fixture(spark):
    # Invented messages covering every reject reason.
    rows = [
        ("u1", "u1\x01i1\x01click", "shop_behavior", 0, 1),
        ("u1", "u1\x01i1\x01buy", "shop_behavior", 0, 2),
        ("u1", "x\x01i1\x01cart\x01extra", "shop_behavior", 0, 3),
        ("u2", "u2\x01i2\x01share", "shop_behavior", 0, 4),
        ("u2", "u2\x01i2", "shop_behavior", 0, 5),
        (None, "u2\x01i2\x01click", "shop_behavior", 0, 6),
        (None, '{"user_id":"u3","item_id":"i3","action":"pay","extra":1}', "shop_behavior_json", 0, 7),
        (None, '{"user_id":"u3","item_id":"i3"', "shop_behavior_json", 0, 8),
        (None, "", "shop_behavior", 0, 9),
        ("u4", "u4\x01\x01click", "shop_behavior", 0, 10),
    ]
    msgs = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long")
    tagged = decode.tag_messages(msgs)
    ev = {r["offset"]: (r["user_id"], r["item_id"], r["rating"]) for r in decode.valid_events(tagged).collect()}
    assert ev == {1: ("u1", "i1", 0.5), 2: ("u1", "i1", 1.0), 3: ("u1", "i1", 0.5), 7: ("u3", "i3", 1.0)}
    rej = {r["offset"]: r["reason"] for r in decode.rejected_messages(tagged).collect()}
    assert rej == {4: "unknown_action", 5: "too_few_fields", 6: "no_user", 8: "bad_json", 9: "no_value", 10: "no_item"}


def test_each_message_is_parsed_and_judged_once(spark):
    messages = spark.createDataFrame([], MESSAGE_SCHEMA)
    plan = decode.tag_messages(messages)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parsejson") == 1 and plan.count("schemaofvariant(") == 1 and plan.count("split(") == 1
