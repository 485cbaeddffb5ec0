"""Rating jobs over the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.operators import logs, ratings
from recsmith.sources.tables import read_log

PAIR = ["user_id", "item_id"]


def batch_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Summed ratings per (user, item) under the offline weighting."""
    return ratings.summed_ratings(read_log(spark, root), "batch")


BATCH_RATINGS_SQL = """
SELECT user_id, item_id,
       CAST(SUM(CASE WHEN action IN ('pay', 'buy', 'alipay') THEN 1.0 ELSE 0.5 END) AS DOUBLE) AS sum_rating
FROM behavior_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
"""


def stream_ratings(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Summed ratings under the closed streaming vocabulary.

    Rows with no user, no item or an unknown action are rejected instead of
    failing the job; with ``rejects_path`` they are written there with the
    reason.
    """
    accepted, rejected = ratings.split_rated(read_log(spark, root), "stream")
    if rejects_path:
        rejected.write.mode("overwrite").parquet(rejects_path)
    return ratings.sum_ratings(accepted.select(*PAIR, "rating"))


STREAM_RATINGS_SQL = """
SELECT user_id, item_id,
       CAST(SUM(CASE WHEN action IN ('pay', 'buy', 'alipay') THEN 1.0 ELSE 0.5 END) AS DOUBLE) AS sum_rating
FROM behavior_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  AND action IN ('click', 'collect', 'cart', 'pay', 'buy', 'alipay')
GROUP BY user_id, item_id
"""


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The log rows the streaming vocabulary rejects, with the first reason."""
    _, rejected = ratings.split_rated(read_log(spark, root), "stream")
    return rejected


STREAM_REJECTS_SQL = """
SELECT item_id, user_id, action, v_date, v_time,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN item_id IS NULL THEN 'no_item'
            ELSE 'unknown_action' END AS reason
FROM behavior_log
WHERE user_id IS NULL OR item_id IS NULL
   OR action IS NULL OR action NOT IN ('click', 'collect', 'cart', 'pay', 'buy', 'alipay')
"""


def graded_ratings(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Summed ratings under the graded weighting (click 1 ... purchase 4);
    rejected rows are written to ``rejects_path`` with a reason if given."""
    accepted, rejected = ratings.split_rated(read_log(spark, root), "graded")
    if rejects_path:
        rejected.write.mode("overwrite").parquet(rejects_path)
    return ratings.sum_ratings(accepted.select(*PAIR, "rating"))


GRADED_RATINGS_SQL = """
SELECT user_id, item_id,
       CAST(SUM(CASE action WHEN 'click' THEN 1.0 WHEN 'collect' THEN 2.0 WHEN 'cart' THEN 3.0
                ELSE 4.0 END) AS DOUBLE) AS sum_rating
FROM behavior_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  AND action IN ('click', 'collect', 'cart', 'pay', 'buy', 'alipay')
GROUP BY user_id, item_id
"""


def split_ratings(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The batch rating pairs with their reproducible 80/20 assignment."""
    return ratings.assign_split(batch_ratings(spark, root), seed)


SPLIT_RATINGS_SQL = """
WITH pairs AS (""" + BATCH_RATINGS_SQL + """)
SELECT user_id, item_id, sum_rating,
       CAST(CAST('0x' || substr(md5('42|' || user_id || '|' || item_id), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CAST('0x' || substr(md5('42|' || user_id || '|' || item_id), 1, 8) AS BIGINT) % 100 < 80 AS is_train
FROM pairs
"""


def action_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every raw action value with its count and its three ratings."""
    return logs.action_vocabulary(read_log(spark, root).select("action"))


ACTION_VOCABULARY_SQL = """
SELECT action, COUNT(*) AS n_rows,
       CASE WHEN action IN ('pay', 'buy', 'alipay') THEN 1.0 ELSE 0.5 END::DOUBLE AS batch_rating,
       CASE WHEN action IN ('click', 'collect', 'cart') THEN 0.5
            WHEN action IN ('pay', 'buy', 'alipay') THEN 1.0 END::DOUBLE AS stream_rating,
       CASE action WHEN 'click' THEN 1.0 WHEN 'collect' THEN 2.0 WHEN 'cart' THEN 3.0
            WHEN 'pay' THEN 4.0 WHEN 'buy' THEN 4.0 WHEN 'alipay' THEN 4.0 END::DOUBLE AS graded_rating
FROM behavior_log
GROUP BY action
"""


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How many log rows fail each basic validation check."""
    return logs.quality_report(read_log(spark, root))


_DATE_OK = (
    "(regexp_full_match(v_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') AND "
    "try_strptime(v_date, '%Y/%-m/%-d') IS NOT NULL)"
)
_TIME_OK = (
    "(regexp_full_match(v_time, '[0-9]{1,2}:[0-9]{2}') AND "
    "CAST(split_part(v_time, ':', 1) AS INT) <= 23 AND CAST(split_part(v_time, ':', 2) AS INT) <= 59)"
)

QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE item_id IS NULL) AS null_item_id,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         COUNT(*) FILTER (WHERE action IS NULL OR action NOT IN ('click', 'collect', 'cart', 'pay', 'buy', 'alipay')) AS unknown_action,
         COUNT(*) FILTER (WHERE NOT coalesce({_DATE_OK}, false)) AS bad_date,
         COUNT(*) FILTER (WHERE NOT coalesce({_TIME_OK}, false)) AS bad_time
  FROM behavior_log
), d AS (
  SELECT COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM behavior_log)
)
SELECT * FROM (
  SELECT 'rows' AS "check", rows AS n_rows FROM t
  UNION ALL SELECT 'null_item_id', null_item_id FROM t
  UNION ALL SELECT 'null_user_id', null_user_id FROM t
  UNION ALL SELECT 'unknown_action', unknown_action FROM t
  UNION ALL SELECT 'bad_date', bad_date FROM t
  UNION ALL SELECT 'bad_time', bad_time FROM t
  UNION ALL SELECT 'repeated_rows', rows - n_distinct FROM t, d
)
"""


def event_times(spark: SparkSession, root: str) -> DataFrame:
    """Every log row with its parsed local event time (null if unreadable)."""
    return logs.with_event_time(read_log(spark, root))


EVENT_TIMES_SQL = f"""
SELECT item_id, user_id, action, v_date, v_time,
       CASE WHEN coalesce({_DATE_OK}, false) AND coalesce({_TIME_OK}, false)
            THEN strptime(v_date || ' ' || v_time, '%Y/%-m/%-d %-H:%M') END AS event_time
FROM behavior_log
"""


def mean_baseline(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Held-out error of predicting the training mean for every test pair.

    One aggregation pass: the squared error around the training mean m is
    expanded as m^2 - 2 m mean(r) + mean(r^2) over the test pairs, so no
    second pass or join is needed.
    """
    split = split_ratings(spark, root, seed)
    train = F.col("is_train")
    r = F.col("sum_rating")
    stats = split.agg(
        F.avg(F.when(train, r)).alias("train_mean"),
        F.count(F.when(train, 1)).alias("n_train"),
        F.count(F.when(~train, 1)).alias("n_test"),
        F.avg(F.when(~train, r)).alias("test_mean"),
        F.avg(F.when(~train, r * r)).alias("test_sq"),
    )
    m = F.col("train_mean")
    mse = m * m - F.lit(2.0) * m * F.col("test_mean") + F.col("test_sq")
    return stats.select(
        "train_mean",
        F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse"),
        "n_train",
        "n_test",
    )


MEAN_BASELINE_SQL = """
WITH s AS (""" + SPLIT_RATINGS_SQL + """),
m AS (SELECT AVG(sum_rating) FILTER (WHERE is_train) AS train_mean,
             COUNT(*) FILTER (WHERE is_train) AS n_train,
             COUNT(*) FILTER (WHERE NOT is_train) AS n_test FROM s)
SELECT m.train_mean,
       (SELECT sqrt(AVG(power(m.train_mean - sum_rating, 2))) FROM s WHERE NOT is_train) AS rmse,
       m.n_train, m.n_test
FROM m
"""
