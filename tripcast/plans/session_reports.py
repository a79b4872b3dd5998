"""Reports over the web session log and its link to the user tables.

Joins between the log and the users always aggregate the log per user first
(partial aggregation in each map task), so the join sees one row per user and
a crawler-like account with a large share of the log costs no more than any
other user. Top-k reports use ``row_number() <= k`` or ``orderBy().limit(k)``,
which Spark plans as a per-partition group limit or a bounded top-k; no group
is ever sorted in full on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.operators.joins import join_fill_zero
from tripcast.operators.partitions import spread
from tripcast.sources import tables


def _secs() -> F.Column:
    return F.col("secs_elapsed")


def _rows() -> F.Column:
    return F.count(F.lit(1)).alias("rows")


def _secs_sum(name: str = "secs_sum") -> F.Column:
    return F.coalesce(F.sum(_secs()), F.lit(0.0)).alias(name)


def _users() -> F.Column:
    return F.count_distinct(F.col("user_id")).alias("users")


def device_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type: rows, distinct users, total and mean seconds."""
    return (tables.web_sessions(spark, data_dir).groupBy("device_type")
            .agg(_rows(), _users(), _secs_sum(), F.avg(_secs()).alias("secs_avg")))


DEVICE_SESSION_TIME_SQL = """
SELECT device_type, count(*) AS rows, count(DISTINCT user_id) AS users,
       coalesce(sum(secs_elapsed), 0)::DOUBLE AS secs_sum, avg(secs_elapsed) AS secs_avg
FROM web_sessions GROUP BY device_type
"""


def device_action_type_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (device type, action type): rows, total and mean seconds."""
    return (tables.web_sessions(spark, data_dir).groupBy("device_type", "action_type")
            .agg(_rows(), _secs_sum(), F.avg(_secs()).alias("secs_mean")))


DEVICE_ACTION_TYPE_TIME_SQL = """
SELECT device_type, action_type, count(*) AS rows,
       coalesce(sum(secs_elapsed), 0)::DOUBLE AS secs_sum, avg(secs_elapsed) AS secs_mean
FROM web_sessions GROUP BY device_type, action_type
"""


def action_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action: rows, distinct users, total seconds and rows without seconds."""
    return (tables.web_sessions(spark, data_dir).groupBy("action")
            .agg(_rows(), _users(), _secs_sum(),
                 F.count(F.when(_secs().isNull(), 1)).alias("secs_null_rows")))


ACTION_TIME_TOTALS_SQL = """
SELECT action, count(*) AS rows, count(DISTINCT user_id) AS users,
       coalesce(sum(secs_elapsed), 0)::DOUBLE AS secs_sum, count(*) - count(secs_elapsed) AS secs_null_rows
FROM web_sessions GROUP BY action
"""


def rows_per_user_of(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(_rows())


def rows_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and their rows per power-of-two bucket of rows per user."""
    per_user = rows_per_user_of(tables.web_sessions(spark, data_dir))
    # Bit length minus one is floor(log2(n)) without floating-point error.
    bucket = (F.length(F.bin(F.col("rows"))) - 1).cast("int")
    return (per_user.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("users"), F.sum("rows").alias("rows"))
            .select("bucket", F.expr("shiftleft(CAST(1 AS BIGINT), bucket)").alias("low"),
                    "users", "rows"))


ROWS_PER_USER_HISTOGRAM_SQL = """
WITH u AS (SELECT user_id, count(*) AS n FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT n, CAST(floor(log2(n) + 1e-9) AS INT) AS bucket FROM u)
SELECT bucket, (1::BIGINT << bucket) AS low, count(*) AS users, sum(n)::BIGINT AS rows FROM b GROUP BY bucket
"""


def heavy_session_users(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` users by session rows, with their share of the whole log."""
    log = tables.web_sessions(spark, data_dir)
    total = log.agg(F.count(F.lit(1))).scalar()
    ranked = rows_per_user_of(log).orderBy(F.desc("rows"), F.asc("user_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("user_id")))
    return ranked.select(rank.cast("int").alias("rank"), "user_id", "rows",
                         (F.col("rows") / total).alias("share"))


HEAVY_SESSION_USERS_SQL = """
WITH u AS (SELECT user_id, count(*) AS rows FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id COLLATE "C") AS INT) AS rank, user_id, rows,
       rows / (SELECT count(*) FROM web_sessions) AS share
FROM u ORDER BY rows DESC, user_id COLLATE "C" LIMIT 100
"""


def top_actions_per_user(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Each user's ``top`` most logged actions (ties broken by action text)."""
    counts = (tables.web_sessions(spark, data_dir)
              .filter(F.col("user_id").isNotNull() & F.col("action").isNotNull())
              .groupBy("user_id", "action").agg(_rows()))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("rows"), F.asc("action")))
    return (counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
            .select("user_id", "rank", "action", "rows"))


TOP_ACTIONS_PER_USER_SQL = """
WITH c AS (SELECT user_id, action, count(*) AS rows FROM web_sessions
           WHERE user_id IS NOT NULL AND action IS NOT NULL GROUP BY user_id, action),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rows DESC, action COLLATE "C") AS rank FROM c)
SELECT user_id, rank::INT AS rank, action, rows FROM r WHERE rank <= 3
"""

LOG_COLUMNS = ["user_id", "action", "action_type", "action_detail", "device_type", "secs_elapsed"]


#: Most log rows that a task counts on average. They are not sorted, so more fit than elsewhere; up to 200
#: partitions, Spark also writes the shuffle without sorting and spilling it first.
DISTINCT_ROWS = 5_000_000


def dedupe_sessions_of(sessions: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies.

    Most rows occur once, so counting before the shuffle would fill memory and disk without making them fewer.
    """
    return spread(sessions, sessions.count(), *LOG_COLUMNS, task_rows=DISTINCT_ROWS).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log row once, with how many copies the log holds."""
    return dedupe_sessions_of(tables.web_sessions(spark, data_dir))


DEDUPE_SESSIONS_SQL = """
SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed, count(*) AS copies
FROM web_sessions GROUP BY ALL
"""


def _user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.all_users(spark, data_dir).select("id", "is_train")


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session user ids that match no user, with their rows and seconds."""
    per_user = (tables.web_sessions(spark, data_dir).filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(_rows(), _secs_sum()))
    ids = _user_ids(spark, data_dir).select(F.col("id").alias("user_id"))
    return per_user.join(ids, "user_id", "left_anti")


ORPHAN_SESSIONS_SQL = """
SELECT user_id, count(*) AS rows, coalesce(sum(secs_elapsed), 0)::DOUBLE AS secs_sum
FROM web_sessions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM train_users UNION ALL SELECT id FROM test_users)
GROUP BY user_id
"""


def users_without_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of either table with no row in the session log."""
    seen = (tables.web_sessions(spark, data_dir).filter(F.col("user_id").isNotNull())
            .select(F.col("user_id").alias("id")).distinct())
    return _user_ids(spark, data_dir).join(seen, "id", "left_anti")


USERS_WITHOUT_SESSIONS_SQL = """
WITH u AS (SELECT id, true AS is_train FROM train_users UNION ALL SELECT id, false FROM test_users)
SELECT id, is_train FROM u
WHERE NOT EXISTS (SELECT 1 FROM web_sessions s WHERE s.user_id = u.id)
"""


def user_session_totals_of(users: DataFrame, sessions: DataFrame) -> DataFrame:
    per_user = (sessions.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(_rows(), _secs_sum("total_elapsed"),
                     F.count_distinct(F.col("action")).alias("action_uniques")))
    return join_fill_zero(users.select("id"), per_user, "id", "user_id")


def user_session_totals_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user of both tables: session rows, seconds and distinct actions (0 without sessions)."""
    return user_session_totals_of(tables.all_users(spark, data_dir), tables.web_sessions(spark, data_dir))


USER_SESSION_TOTALS_FILLED_SQL = """
WITH u AS (SELECT id FROM train_users UNION ALL SELECT id FROM test_users),
s AS (SELECT user_id, count(*) AS rows, coalesce(sum(secs_elapsed), 0)::DOUBLE AS total_elapsed,
             count(DISTINCT action) AS action_uniques
      FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT id, coalesce(rows, 0) AS rows, coalesce(total_elapsed, 0)::DOUBLE AS total_elapsed,
       coalesce(action_uniques, 0) AS action_uniques
FROM u LEFT JOIN s ON u.id = s.user_id
"""


def booking_request_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, labelled users with sessions and how many sent a booking request."""
    requested = (tables.web_sessions(spark, data_dir).filter(F.col("user_id").isNotNull())
                 .groupBy("user_id")
                 .agg(F.max(F.coalesce(F.col("action_type") == "booking_request", F.lit(False)))
                      .alias("requested")))
    train = tables.train_users(spark, data_dir).select(F.col("id").alias("user_id"), "country_destination")
    return (train.join(requested, "user_id", "inner")
            .groupBy("country_destination")
            .agg(F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("requested"), 1)).alias("requesters"))
            .withColumn("share", F.col("requesters") / F.col("users")))


BOOKING_REQUEST_BY_LABEL_SQL = """
WITH s AS (SELECT user_id, max(coalesce(action_type = 'booking_request', false)) AS requested
           FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT country_destination, count(*) AS users, count(CASE WHEN requested THEN 1 END) AS requesters,
       count(CASE WHEN requested THEN 1 END) / count(*) AS share
FROM train_users t JOIN s ON t.id = s.user_id GROUP BY country_destination
"""


def ingest_sessions_to(spark: SparkSession, data_dir: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Read the log with its declared schema (NaN seconds become NULL) and write it.

    Every row is kept as it is: repeats, rows without a user and rows of
    unknown users. The write is a map-only job, one file per input split.
    """
    tables.web_sessions(spark, data_dir, fmt).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table, written under the session's checkpoint folder."""
    from tripcast.session import work_dir
    return ingest_sessions_to(spark, data_dir, work_dir(spark, "sessions"))


INGEST_SESSIONS_SQL = """
SELECT user_id, action, action_type, action_detail, device_type,
       CASE WHEN isnan(secs_elapsed) THEN NULL ELSE secs_elapsed END AS secs_elapsed
FROM web_sessions
"""
