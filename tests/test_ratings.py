"""Ratings under the three weightings, the split, and the log profiles."""

import pytest
from pyspark.sql import functions as F

from recsmith.operators import logs, ratings
from recsmith.plans import ratings as jobs
from recsmith.sources.schemas import LOG_SCHEMA
from tests.helpers import assert_same, data_dir, duck

# Invented log rows: repeats, all purchase spellings, an unknown and a null action.
LOG_ROWS = [
    ("i1", "u1", "click", "2020/3/5", "0:08"),
    ("i1", "u1", "click", "2020/3/5", "0:08"),
    ("i1", "u1", "pay", "2020/3/6", "9:30"),
    ("i2", "u1", "cart", "2020/3/6", "10:00"),
    ("i2", "u2", "collect", "2020/3/7", "11:15"),
    ("i2", "u2", "buy", "2020/3/7", "11:20"),
    ("i3", "u2", "alipay", "2020/3/10", "23:59"),
    ("i3", "u3", "share", "2020/3/11", "7:01"),
    ("i3", "u3", None, "2020/3/11", "7:02"),
    (None, "u4", "click", "2020/4/31", "25:61"),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG_ROWS, LOG_SCHEMA)


def sums(df):
    return {(r["user_id"], r["item_id"]): r["sum_rating"] for r in df.collect()}


def test_batch_weighting(log):
    got = sums(ratings.summed_ratings(log, "batch"))
    assert got == {("u1", "i1"): 2.0, ("u1", "i2"): 0.5, ("u2", "i2"): 1.5, ("u2", "i3"): 1.0, ("u3", "i3"): 1.0}


def test_stream_weighting_rejects_unknown(log):
    got = sums(ratings.summed_ratings(log, "stream"))
    assert got == {("u1", "i1"): 2.0, ("u1", "i2"): 0.5, ("u2", "i2"): 1.5, ("u2", "i3"): 1.0}
    _, rejected = ratings.split_rated(log, "stream")
    reasons = sorted((r["user_id"], r["reason"]) for r in rejected.collect())
    assert reasons == [("u3", "unknown_action"), ("u3", "unknown_action"), ("u4", "no_item")]


def test_graded_weighting(log):
    got = sums(ratings.summed_ratings(log, "graded"))
    assert got == {("u1", "i1"): 6.0, ("u1", "i2"): 3.0, ("u2", "i2"): 6.0, ("u2", "i3"): 4.0}


def test_split_depends_only_on_pair(log, spark):
    pairs = ratings.summed_ratings(log, "batch")
    one = {(r["user_id"], r["item_id"]): r["bucket"] for r in ratings.assign_split(pairs).collect()}
    alone = ratings.assign_split(pairs.where(F.col("user_id") == "u2").repartition(3)).collect()
    for r in alone:
        assert one[(r["user_id"], r["item_id"])] == r["bucket"]
    assert all(0 <= b < 100 for b in one.values())


def test_quality_report_counts(log):
    got = {r["check"]: r["n_rows"] for r in logs.quality_report(log).collect()}
    assert got == {
        "rows": 10,
        "null_item_id": 1,
        "null_user_id": 0,
        "unknown_action": 2,
        "bad_date": 1,
        "bad_time": 1,
        "repeated_rows": 1,
    }


def test_event_time_rejects_impossible_values(log):
    times = [r["event_time"] for r in logs.with_event_time(log).collect()]
    assert times[0] is not None and times[0].hour == 0 and times[0].minute == 8
    assert times[-1] is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.batch_ratings, jobs.BATCH_RATINGS_SQL),
        (jobs.stream_ratings, jobs.STREAM_RATINGS_SQL),
        (jobs.stream_rejects, jobs.STREAM_REJECTS_SQL),
        (jobs.graded_ratings, jobs.GRADED_RATINGS_SQL),
        (jobs.split_ratings, jobs.SPLIT_RATINGS_SQL),
        (jobs.action_vocabulary, jobs.ACTION_VOCABULARY_SQL),
        (jobs.quality_report, jobs.QUALITY_REPORT_SQL),
        (jobs.event_times, jobs.EVENT_TIMES_SQL),
        (jobs.mean_baseline, jobs.MEAN_BASELINE_SQL),
    ],
)
def test_jobs_match_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), sql)


def test_quality_report_groups_rows_in_bounded_parts(spark):
    rows = [(f"i{n % 50}", "u", "click", "2026/3/5", "0:08") for n in range(100)] + [(None,) * 5] * 3
    log = spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
    report = logs.quality_report(log, task_rows=10)
    assert {r["check"]: r["n_rows"] for r in report.collect()} == {
        "rows": 103, "null_item_id": 3, "null_user_id": 3, "unknown_action": 3, "bad_date": 3, "bad_time": 3, "repeated_rows": 52,
    }
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and ", 11" in plan
