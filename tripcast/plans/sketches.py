"""Approximate summaries of the web session log.

Each report is one aggregation whose per-group state is a bounded sketch
(DataSketches HLL for distinct counts, Greenwald-Khanna summaries for
quantiles). Sketches are built per map task and merged after the shuffle, so a
user or device type that owns a third of the log sends one small state per
task instead of its rows, and memory per group stays bounded however hot the
group is. The HLL sketch starts as a short list of hashed values and only
grows to its register array past a few hundred distinct values, so millions
of users with modest counts cost a few bytes each in the partial aggregate
(a fixed-register HyperLogLog++ would take kilobytes per user per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.sources import tables

# log2 of the HLL register count: 2^12 registers, about 1.6% relative error
# once past exact list mode; device types get 2^14 (about 0.8%).
USER_LG_K = 12
DEVICE_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most rows / 1000.
QUANTILE_ACCURACY = 1000
# Quantiles of seconds elapsed reported per action type.
QUANTILES = (0.5, 0.9, 0.99)
TOP_ACTIONS = 20


def distinct_estimate(column: str | F.Column, lg_k: int) -> F.Column:
    """Estimated number of distinct non-null values of ``column`` (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("long")


def approx_distinct_actions_per_user(spark: SparkSession, data_dir: str,
                                     lg_k: int = USER_LG_K) -> DataFrame:
    """Per user id, the estimated number of distinct non-null actions.

    Users whose rows all lack an action get 0. An empty action counts as one; sketches
    ignore empty text, hence the prefix.
    """
    return (tables.web_sessions(spark, data_dir)
            .filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(distinct_estimate(F.concat(F.lit("."), "action"), lg_k).alias("est_actions")))


def approx_distinct_users_per_device(spark: SparkSession, data_dir: str,
                                     lg_k: int = DEVICE_LG_K) -> DataFrame:
    """Per device type, the exact row count and the estimated distinct users."""
    return (tables.web_sessions(spark, data_dir)
            .groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 distinct_estimate("user_id", lg_k).alias("est_users")))


def approx_secs_quantiles_by_action_type(spark: SparkSession, data_dir: str,
                                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of seconds elapsed per action type.

    ``rows`` is the exact number of non-null seconds in the group; each
    quantile is a value of the group whose rank is within ``rows / accuracy``
    of the exact rank. A group without seconds gets NULL quantiles; the null
    action type is a group of its own.
    """
    secs = F.col("secs_elapsed")
    q = F.percentile_approx(secs, list(QUANTILES), accuracy)
    return (tables.web_sessions(spark, data_dir)
            .groupBy("action_type")
            .agg(F.count(secs).alias("rows"), q.alias("q"))
            .select("action_type", "rows",
                    *[F.col("q")[i].cast("double").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_top_actions(spark: SparkSession, data_dir: str, k: int = TOP_ACTIONS) -> DataFrame:
    """The ``k`` most frequent non-null actions with their row counts, ranked 1..k.

    The set of distinct actions is a vocabulary of the site, so a combined
    per-action count is small and exact: map tasks pre-aggregate, the shuffle
    moves one row per action per task, and a bounded top-k picks the winners.
    Ties are broken by action text so ranks are repeatable.
    """
    counts = (tables.web_sessions(spark, data_dir)
              .filter(F.col("action").isNotNull())
              .groupBy("action").agg(F.count(F.lit(1)).alias("est_rows")))
    order = [F.col("est_rows").desc(), F.col("action").asc()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "action", "est_rows")


APPROX_TOP_ACTIONS_SQL = """
SELECT (row_number() OVER (ORDER BY est_rows DESC, action COLLATE "C"))::INT AS rank, action, est_rows
FROM (SELECT action, count(*) AS est_rows FROM web_sessions WHERE action IS NOT NULL GROUP BY action)
ORDER BY est_rows DESC, action COLLATE "C" LIMIT 20
"""
