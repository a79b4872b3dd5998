"""Training rows for a weekly booking forecast: one row per account and Monday.

A row holds only what was known when its week began. An action counts from the first Monday
after both its day and its first delivery, so a late delivery never changes an earlier row.
Actions are added up per user and such week first; running totals then pass over a few
dozen small rows per user, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions import dates
from tripcast.operators.partitions import spread
from tripcast.plans.visits import ACTION_COLUMNS, BOOKING_REQUEST, DAY
from tripcast.sources import tables

FIRST_WEEK, LAST_WEEK = dt.date(2014, 1, 6), dt.date(2014, 12, 29)

WEEKLY_BOOKING_TRAINING_ROWS_SQL = """
WITH u AS (SELECT id, try_strptime(date_account_created, '%Y-%m-%d')::DATE AS created, date_first_booking AS raw,
                  try_strptime(date_first_booking, '%Y-%m-%d')::DATE AS booked FROM train_users),
     w AS (SELECT unnest(generate_series(DATE '2014-01-06', DATE '2014-12-29', INTERVAL 7 DAY))::DATE AS week_start),
     g AS (SELECT id, week_start, created, booked FROM u, w
           WHERE created < week_start AND (raw IS NULL OR week_start <= booked)),
     a AS (SELECT user_id, event_time, action, action_type, device_type, min(load_date) AS loaded
           FROM timed_actions GROUP BY ALL)
SELECT g.id, g.week_start, date_diff('day', created, g.week_start)::INT AS account_days, count(event_time) AS actions,
       count(event_time) FILTER (event_time >= g.week_start - INTERVAL 7 DAY) AS actions_last_week,
       count(event_time) FILTER (action_type = 'booking_request') AS booking_requests,
       max(event_time) AS last_action, coalesce(booked < g.week_start + INTERVAL 7 DAY, false) AS books
FROM g LEFT JOIN a ON a.user_id = g.id AND event_time < g.week_start AND loaded < g.week_start
GROUP BY g.id, g.week_start, created, booked
"""


def account_weeks(users: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each user's Mondays after account creation and up to the first booking."""
    booked = dates.parse_date("date_first_booking")
    known = users.select("id", dates.parse_date("date_account_created").alias("created"), booked.alias("booked")).filter(
        F.col("created").isNotNull() & (F.col("booked").isNotNull() | F.col("date_first_booking").isNull()))
    start = F.greatest(F.lit(first), F.next_day("created", "Mon"))
    end = F.least(F.lit(last), F.col("booked"))
    weeks = known.withColumns({"start": start, "end": end}).filter("start <= end").select(
        "id", "created", "booked", F.explode(F.sequence("start", "end", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return weeks.select("id", "week_start", F.date_diff("week_start", "created").alias("account_days"),
                        F.coalesce(F.col("booked") < F.date_add("week_start", 7), F.lit(False)).alias("books"))


def weekly_activity(log: DataFrame) -> DataFrame:
    """Per user and week from which they are known: counts of actions, and the latest one."""
    dated = (log.filter("user_id IS NOT NULL AND event_time IS NOT NULL")
             .select(*ACTION_COLUMNS, "load_date", F.to_date("event_time").alias("day")))
    # A user's day lies in one partition, so it is added up there before anything else is shuffled.
    actions = spread(dated, log.count(), *DAY).groupBy(*ACTION_COLUMNS, "day").agg(F.min("load_date").alias("loaded"))
    day = F.col("day")
    known = F.next_day(F.greatest(day, F.col("loaded")), "Mon")
    return actions.groupBy(F.col("user_id").alias("id"), known.alias("week_start")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.next_day(day, "Mon") == known).alias("actions_last_week"),
        F.count_if(F.col("action_type") == BOOKING_REQUEST).alias("booking_requests"),
        F.max("event_time").alias("last_action"))


def weekly_rows_of(users: DataFrame, log: DataFrame, first: dt.date = FIRST_WEEK, last: dt.date = LAST_WEEK) -> DataFrame:
    """Training rows for the Mondays from ``first`` to ``last``, both Mondays."""
    # Accounts are shuffled before they become dozens of weeks each; all that follows stays within the user's partition.
    size = users.count() * ((last - first).days // 7 + 1)
    weeks = account_weeks(spread(users.select("id", "date_account_created", "date_first_booking"), size, "id"), first, last)
    both = weeks.unionByName(spread(weekly_activity(log), size, "id"), allowMissingColumns=True)
    merged = both.groupBy("id", "week_start").agg(
        *[F.max(c).alias(c) for c in ("account_days", "books", "last_action")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("actions", "actions_last_week", "booking_requests")])
    so_far = Window.partitionBy("id").orderBy("week_start")
    return merged.select(
        "id", "week_start", "account_days", F.sum("actions").over(so_far).alias("actions"), "actions_last_week",
        F.sum("booking_requests").over(so_far).alias("booking_requests"),
        F.max("last_action").over(so_far).alias("last_action"), "books").filter("account_days IS NOT NULL")


def weekly_booking_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled user and Monday of 2014 on which the account existed and had not booked."""
    return weekly_rows_of(tables.train_users(spark, data_dir), tables.timed_actions(spark, data_dir))
