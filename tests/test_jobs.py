"""Side effects of the batch jobs: saved versions, refusal to overwrite,
idempotent upserts and publish ledgers."""

import pytest
from pyspark.sql import functions as F

from recsmith.operators import ids
from recsmith.plans import  publish, upsert
from recsmith.sources import file_ledger, topics
from recsmith.sources.schemas import LOG_SCHEMA
from recsmith.sources.tables import read_log, read_table
from tests.helpers import data_dir, duck, spark_rows, duck_rows


def test_upsert_is_order_free_and_idempotent(spark, tmp_path):
    root = data_dir("sf0.001")
    lines = read_table(spark, root, "log_lines")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    upsert.init_table(spark, a, read_log(spark, root))
    upsert.init_table(spark, b, read_log(spark, root))
    upsert.apply_files(spark, a, lines)
    for name in reversed(files):
        upsert.apply_files(spark, b, lines.where(F.col("file_name") == name))
    once = spark_rows(upsert.apply_files(spark, a, lines))  # re-applying changes nothing
    assert once == spark_rows(upsert.apply_files(spark, b, lines))
    assert once == duck_rows(duck(root), upsert.RATING_UPSERT_SQL)


def test_daily_publish_skips_published_files(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.001"), "log_lines")
    ledger = str(tmp_path / "ledger")
    first = publish.publish_daily_files(spark, lines, ledger_path=ledger, topic_path=str(tmp_path / "topic"))
    n = first.count()
    assert n > 0
    again = publish.publish_daily_files(spark, lines, ledger_path=ledger, topic_path=str(tmp_path / "topic"))
    assert again.count() == 0
    assert spark.read.parquet(str(tmp_path / "topic")).count() == n


def raw_lines(spark, files):
    # Invented log lines, the last of each file broken on purpose.
    rows = [("i1\x01u1\x01click\x012026/5/1\x010:05", f, n) for f in files for n in range(2)] + [("i1\x01u1", f, 2) for f in files]
    return spark.createDataFrame(rows, "line string, file_name string, line_no long")


@pytest.mark.parametrize("sent", [False, True])
def test_publishing_that_breaks_off_repeats_one_file_at_most(spark, tmp_path, monkeypatch, sent):
    lines = raw_lines(spark, ["a", "b", "c"])
    paths = {name: str(tmp_path / name.split("_")[0]) for name in ("ledger_path", "quarantine_path", "topic_path")}
    write, calls = topics.write_topic, []

    def breaks(*args):
        calls.append(args)
        if len(calls) != 2 or sent:
            write(*args)
        if len(calls) == 2:
            raise ConnectionError

    monkeypatch.setattr(topics, "write_topic", breaks)
    with pytest.raises(ConnectionError):
        publish.publish_daily_files(spark, lines, **paths)
    rest = publish.publish_daily_files(spark, lines, **paths)
    assert sorted(r["file_name"] for r in rest.collect()) == ["b", "b", "c", "c"]
    assert topics.read_topic(spark, topics.DELIMITED_TOPIC, path=paths["topic_path"]).count() == (8 if sent else 6)
    rejected = file_ledger.recorded_rows(spark, paths["quarantine_path"], paths["ledger_path"])
    assert sorted(r["file_name"] for r in rejected.collect()) == ["a", "b", "c"]


def test_publishing_a_file_does_not_read_the_others(spark, tmp_path, monkeypatch):
    raw_lines(spark, ["a", "b", "c", "d"]).coalesce(1).write.parquet(str(tmp_path / "lines"))
    read, write_topic = [], topics.write_topic

    def watched(messages, *args):
        read.append({r[0].rpartition("/")[0] for r in messages.select(F.input_file_name()).collect()})
        write_topic(messages, *args)

    monkeypatch.setattr(topics, "write_topic", watched)
    publish.publish_daily_files(spark, spark.read.parquet(str(tmp_path / "lines")), topic_path=str(tmp_path / "topic"))
    assert len(read) == 4 and len(set.union(*read)) > 1 and all(len(folders) == 1 for folders in read)
    assert topics.read_topic(spark, topics.DELIMITED_TOPIC, path=str(tmp_path / "topic")).count() == 8


def test_saved_dictionary_only_grows(spark, tmp_path):
    path = str(tmp_path / "dictionary")
    old = spark.createDataFrame([("u1", "i1"), ("u2", "i1")], "user_id string, item_id string")
    ids.build_dictionary(old).write.parquet(path)
    before = spark_rows(spark.read.parquet(path))
    new = spark.createDataFrame([("u1", "i2"), ("u3", None)], "user_id string, item_id string")
    extended = ids.extend_saved(new, path)
    assert sorted((r["id"], r["idx"]) for r in extended.where("is_new").collect()) == [("i2", 1), ("u3", 2)]
    after = spark_rows(spark.read.parquet(path))
    assert len(after) == 5 and set(before) <= set(after) and extended.count() == 5
    assert ids.extend_saved(new, path).where("is_new").isEmpty()


def test_files_of_a_day_are_applied_together(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "tables")  # log files made up for the test
    spark.createDataFrame([("i1", "u1", "click", None, None)], LOG_SCHEMA).write.parquet(f"{root}/behavior_log.parquet")
    names = ["logs/dt=2026-05-01/part-0.txt", "logs/dt=2026-05-01/part-1.txt", "logs/dt=2026-05-02/part-0.txt"]
    lines = [("i1\x01u1\x01buy\x012026/5/1\x011:00", name, 1) for name in names]
    spark.createDataFrame(lines, "line string, file_name string, line_no long").write.parquet(f"{root}/log_lines.parquet")
    apply, calls = upsert.apply_files, []
    monkeypatch.setattr(upsert, "apply_files", lambda *args: calls.append(1) or apply(*args))
    table = str(tmp_path / "ratings")
    assert [tuple(r) for r in upsert.rating_upsert_daily(spark, root, table).collect()] == [("u1", "i1", 3.5, 4)]
    assert len(calls) == 2
    assert sorted(r["file_name"] for r in spark.read.parquet(f"{table}/deltas").collect()) == names
