"""Jobs over the timed action log: reference SQL, repeated deliveries, and spread of a busy user."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripcast.plans import action_sketches
from tripcast.sources import tables
from tripcast.streaming import hourly_activity


def made_up_log(spark, rows):
    """A log invented for the test from ``(user, seconds after midnight of 1 March, action, type, load day)``."""
    start = dt.datetime(2014, 3, 1)
    return spark.createDataFrame(
        [(user, None if at is None else start + dt.timedelta(seconds=at), action, kind, "d", dt.date(2014, 3, day))
         for user, at, action, kind, day in rows], tables.TIMED_ACTIONS_SCHEMA)


def test_sketches_of_daily_loads(spark, sf_mid, tmp_path):
    log = tables.timed_actions(spark, sf_mid)
    truth = {r.user_id: r.n for r in log.filter("user_id IS NOT NULL").groupBy("user_id")
             .agg(F.count_distinct("action").alias("n")).collect()}
    found = action_sketches.approx_distinct_actions_per_user_rollup(spark, sf_mid, str(tmp_path / "all"))
    errors = {r.user_id: abs(r.est_actions - truth[r.user_id]) for r in found.collect()}
    assert errors.keys() == truth.keys()
    assert all(error <= max(1, 0.1 * truth[user]) for user, error in errors.items())
    assert sum(error <= max(1, 0.05 * truth[user]) for user, error in errors.items()) >= 0.95 * len(truth)


def test_a_load_can_be_added_and_processed_again(spark, tmp_path):
    store = str(tmp_path / "store")
    one = made_up_log(spark, [("u", 1, "a", None, 1), ("u", 2, "", None, 1), ("v", 3, None, None, 1)])
    two = made_up_log(spark, [("u", 9, "a", None, 2), ("u", 9, "b", None, 2), ("w", 9, "b", None, 2)])
    for load in (two, one, two):
        action_sketches.add_loads(load, store)
    counts = {r.user_id: r.est_actions for r in action_sketches.distinct_actions_from(spark, store).collect()}
    assert counts == {"u": 3, "v": 0, "w": 1}
    action_sketches.add_loads(two.filter("user_id = 'w'"), store)  # a corrected load replaces the earlier one
    assert {r.user_id: r.est_actions for r in action_sketches.distinct_actions_from(spark, store).collect()} == {
        "u": 2, "v": 0, "w": 1}


def test_hourly_stream_survives_stops_and_repeats(spark, tmp_path):
    day, source, root = 86400, str(tmp_path / "log"), str(tmp_path / "job")
    loads = [[("u", 10, "a", None, 1), ("u", 10, "a", None, 1), ("v", 4000, "a", None, 1), (None, None, "x", None, 1)],
             [("u", 10, "a", None, 2), (None, 20, "b", None, 2)],
             [("v", 10, "late but counted", None, 4), ("u", 10, "a", None, 4)],
             [("v", 10, "too late", None, 5), ("v", 10, "too late", None, 5), ("u", 9 * day, "a", None, 10)],
             [("u", 9 * day, "a", None, 12)]]
    everything = []
    for i, rows in enumerate(loads):
        everything += rows
        made_up_log(spark, rows).coalesce(1).write.parquet(os.path.join(source, f"load-{i}"))
        if i in (1, 2, 4):  # stops after these loads and goes on with the next
            found = hourly_activity.run_hourly_activity(spark, f"{source}/*", root, max_files_per_trigger=1)
    hours = {(str(r.hour_start), r.actions, r.users) for r in found.collect()}
    assert hours == {("2014-03-01 00:00:00", 3, 2), ("2014-03-01 01:00:00", 1, 1), ("2014-03-10 00:00:00", 1, 1)}
    late = spark.read.parquet(os.path.join(root, "late"))
    assert sorted(r.action for r in late.collect()) == ["too late", "too late", "x"]
