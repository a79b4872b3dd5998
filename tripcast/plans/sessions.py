"""Per-user summaries of the web session log.

The log is the fact table: it grows with traffic and one crawler-like user may
own a large share of it. The statistics are one ``groupBy('user_id').agg`` of
algebraic aggregates, so each map task combines its rows per user before the
shuffle and the hot user costs one partial row per task, not its raw rows.
Exact distinct counts run as a separate narrow plan (unpivot, deduplicate,
count) whose result is joined on ``user_id``: both sides are already
partitioned by user, and no user's value set is ever held in one buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.devices import DEVICE_PATTERNS, regex_flag
from tripcast.operators.aggregates import any_flags, distinct_counts_by, moments, non_null_counts
from tripcast.operators.reshape import pivot_stats
from tripcast.sources import tables

# Output name -> exact action_type value of the per-type statistics.
ACTION_TYPES = {
    "view": "view",
    "click": "click",
    "data": "data",
    "submit": "submit",
    "message_post": "message_post",
    "booking_request": "booking_request",
    "partner_callback": "partner_callback",
    "modify": "modify",
    "booking_response": "booking_response",
    "unknown": "-unknown-",
}

COUNTED_COLUMNS = ["action", "action_type", "action_detail", "device_type"]

MOMENT_NAMES = {"sum": "total_elapsed", "mean": "avg_elapsed", "std": "std_elapsed",
                "skew": "skew_elapsed", "kurt": "kurt_elapsed"}


def _known_users(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("user_id").isNotNull())


def moment_aggs(with_count: bool = False) -> list:
    return moments(F.col("secs_elapsed"), MOMENT_NAMES, "n_values" if with_count else None)


def type_stat_aggs(action_types: dict[str, str] = ACTION_TYPES) -> list:
    return pivot_stats(F.col("action_type"), F.col("secs_elapsed"), action_types,
                       ["sum", "mean", "std"], pattern="at_{stat}_{name}")


def _with_uniques(known: DataFrame, totals: DataFrame) -> DataFrame:
    """Join exact distinct counts to per-user totals; both sides are partitioned by user."""
    uniques = distinct_counts_by(known, "user_id", COUNTED_COLUMNS)
    names = [f"{c}_uniques" for c in COUNTED_COLUMNS]
    return totals.join(uniques, "user_id", "left").fillna(0, subset=names)


def device_flag_aggs(prefix: str = "S_", patterns: dict[str, str] = DEVICE_PATTERNS) -> list:
    flags = [regex_flag(F.col("device_type"), p) for p in patterns.values()]
    return any_flags(flags, [f"{prefix}{n}" for n in patterns])


def summarise_sessions(sessions: DataFrame, action_types: dict[str, str] = ACTION_TYPES,
                       device_patterns: dict[str, str] = DEVICE_PATTERNS) -> DataFrame:
    """One row per non-null user: moments, per-type stats, counts, distinct counts, flags."""
    known = _known_users(sessions)
    aggs = (moment_aggs() + type_stat_aggs(action_types) + non_null_counts(COUNTED_COLUMNS)
            + device_flag_aggs("S_", device_patterns))
    summary = _with_uniques(known, known.groupBy("user_id").agg(*aggs))
    flags = [f"S_{n}" for n in device_patterns]
    rest = [c for c in summary.columns if c not in flags]
    return summary.select(*rest, *flags)


def session_moments_of(sessions: DataFrame) -> DataFrame:
    return _known_users(sessions).groupBy("user_id").agg(*moment_aggs(with_count=True))


def session_counts_of(sessions: DataFrame) -> DataFrame:
    known = _known_users(sessions)
    return _with_uniques(known, known.groupBy("user_id").agg(*non_null_counts(COUNTED_COLUMNS)))


def session_device_flags_of(sessions: DataFrame) -> DataFrame:
    return _known_users(sessions).groupBy("user_id").agg(*device_flag_aggs())


def action_type_stats_of(sessions: DataFrame) -> DataFrame:
    """Long form of the per-type statistics: one row per (user, type) pair."""
    x = F.col("secs_elapsed")
    return (sessions.filter(F.col("user_id").isNotNull() & F.col("action_type").isNotNull())
            .groupBy("user_id", "action_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(x), F.lit(0.0)).alias("secs_sum"),
                 F.avg(x).alias("secs_mean"),
                 F.stddev_samp(x).alias("secs_std")))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user session summary: 5 moments, 30 per-type stats, 8 counts, 8 flags."""
    return summarise_sessions(tables.web_sessions(spark, data_dir))


def session_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: non-null count, sum, mean, sample std, skewness, kurtosis of secs."""
    return session_moments_of(tables.web_sessions(spark, data_dir))


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: non-null and exact distinct counts of four columns."""
    return session_counts_of(tables.web_sessions(spark, data_dir))


def session_device_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: whether any action came from each device family."""
    return session_device_flags_of(tables.web_sessions(spark, data_dir))


def action_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and action type: rows and sum, mean, sample std of secs."""
    return action_type_stats_of(tables.web_sessions(spark, data_dir))


def _skew_sql(x: str) -> str:
    return (f"CASE WHEN count({x}) < 3 THEN NULL WHEN stddev_samp({x}) = 0 THEN 0.0 "
            f"ELSE skewness({x}) END")


def _kurt_sql(x: str) -> str:
    return (f"CASE WHEN count({x}) < 4 THEN NULL WHEN stddev_samp({x}) = 0 THEN 0.0 "
            f"ELSE kurtosis({x}) END")


SESSION_MOMENTS_SQL = f"""
SELECT user_id,
       count(secs_elapsed) AS n_values,
       coalesce(sum(secs_elapsed), 0)::DOUBLE AS total_elapsed,
       avg(secs_elapsed) AS avg_elapsed,
       stddev_samp(secs_elapsed) AS std_elapsed,
       {_skew_sql('secs_elapsed')} AS skew_elapsed,
       {_kurt_sql('secs_elapsed')} AS kurt_elapsed
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

SESSION_COUNTS_SQL = """
SELECT user_id,
       count(action) AS action_totals, count(action_type) AS action_type_totals,
       count(action_detail) AS action_detail_totals, count(device_type) AS device_type_totals,
       count(DISTINCT action) AS action_uniques, count(DISTINCT action_type) AS action_type_uniques,
       count(DISTINCT action_detail) AS action_detail_uniques, count(DISTINCT device_type) AS device_type_uniques
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

_FLAG_SQL = ",\n       ".join(
    f"coalesce(max(CASE WHEN regexp_matches(device_type, '{p}') THEN 1 ELSE 0 END), 0)::INT AS S_{n}"
    for n, p in DEVICE_PATTERNS.items())

SESSION_DEVICE_FLAGS_SQL = f"""
SELECT user_id,
       {_FLAG_SQL}
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

ACTION_TYPE_STATS_SQL = """
SELECT user_id, action_type, count(*) AS rows,
       coalesce(sum(secs_elapsed), 0)::DOUBLE AS secs_sum,
       avg(secs_elapsed) AS secs_mean, stddev_samp(secs_elapsed) AS secs_std
FROM web_sessions WHERE user_id IS NOT NULL AND action_type IS NOT NULL
GROUP BY user_id, action_type
"""


def _type_sql() -> str:
    parts = []
    for name, value in ACTION_TYPES.items():
        parts.append(f"sum(CASE WHEN action_type = '{value}' THEN coalesce(secs_elapsed, 0) END)::DOUBLE "
                     f"AS at_sum_{name}")
    for name, value in ACTION_TYPES.items():
        parts.append(f"avg(CASE WHEN action_type = '{value}' THEN secs_elapsed END) AS at_mean_{name}")
    for name, value in ACTION_TYPES.items():
        parts.append(f"stddev_samp(CASE WHEN action_type = '{value}' THEN secs_elapsed END) AS at_std_{name}")
    return ",\n       ".join(parts)


SESSION_FEATURES_SQL = f"""
SELECT user_id,
       coalesce(sum(secs_elapsed), 0)::DOUBLE AS total_elapsed,
       avg(secs_elapsed) AS avg_elapsed,
       stddev_samp(secs_elapsed) AS std_elapsed,
       {_skew_sql('secs_elapsed')} AS skew_elapsed,
       {_kurt_sql('secs_elapsed')} AS kurt_elapsed,
       {_type_sql()},
       count(action) AS action_totals, count(action_type) AS action_type_totals,
       count(action_detail) AS action_detail_totals, count(device_type) AS device_type_totals,
       count(DISTINCT action) AS action_uniques, count(DISTINCT action_type) AS action_type_uniques,
       count(DISTINCT action_detail) AS action_detail_uniques, count(DISTINCT device_type) AS device_type_uniques,
       {_FLAG_SQL}
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""
