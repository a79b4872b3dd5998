"""A user owning a third of the log: results stay exact, and scans read only what they need."""

from __future__ import annotations

import math
import os
import random

import duckdb
import pandas as pd
import pytest
from tripcast.plans import session_reports, sessions, sketches, weekly_rows
from tests.oracle import assert_same_rows

ACTIONS = [f"act{i}" for i in range(40)]
TYPES = ["view", "click", "data", "submit", "-unknown-", None]
DEVICES = ["Mac Desktop", "Windows Desktop", "iPhone", "iPad Tablet", "Android Phone", "-unknown-"]


@pytest.fixture(scope="module")
def skewed_log(tmp_path_factory):
    """Made-up log: 'hot' has a third of 30,000 rows; the rest spread over 500 users."""
    rng = random.Random(11)
    rows = []
    for i in range(30_000):
        user = "hot" if i % 3 == 0 else f"user{rng.randrange(500)}"
        if i % 997 == 0:
            user = None
        rows.append((user, rng.choice(ACTIONS + [None]), rng.choice(TYPES), rng.choice(["a", "b", None]),
                     rng.choice(DEVICES), None if i % 50 == 0 else float(rng.randrange(100_000))))
    df = pd.DataFrame(rows, columns=["user_id", "action", "action_type", "action_detail",
                                     "device_type", "secs_elapsed"])
    folder = str(tmp_path_factory.mktemp("skew"))
    df.to_parquet(os.path.join(folder, "web_sessions.parquet"), index=False, row_group_size=2_000)
    return folder


def _duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    path = os.path.join(data_dir, "web_sessions.parquet")
    con.execute(f"CREATE VIEW web_sessions AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", ["session_features", "session_counts", "action_type_stats"])
def test_summaries_exact_under_skew(spark, skewed_log, name):
    got = getattr(sessions, name)(spark, skewed_log)
    assert_same_rows(got, _duck(skewed_log, getattr(sessions, f"{name.upper()}_SQL")))


def test_hot_user_distinct_actions(spark, skewed_log):
    got = {r.user_id: r.est_actions for r in sketches.approx_distinct_actions_per_user(spark, skewed_log).collect()}
    truth = _duck(skewed_log, "SELECT count(DISTINCT action) AS n FROM web_sessions WHERE user_id = 'hot'").n[0]
    assert abs(got["hot"] - truth) <= math.ceil(0.05 * truth)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, skewed_log):
    plan = _plan(sketches.approx_distinct_actions_per_user(spark, skewed_log))
    assert "ReadSchema: struct<user_id:string,action:string>" in plan
    assert "IsNotNull(user_id)" in plan
    plan = _plan(sketches.approx_top_actions(spark, skewed_log))
    assert "ReadSchema: struct<action:string>" in plan
    assert "TakeOrderedAndProject" in plan
    for df in (sketches.approx_distinct_actions_per_user(spark, skewed_log),
               sketches.approx_secs_quantiles_by_action_type(spark, skewed_log),
               sessions.session_features(spark, skewed_log)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_weeks_of_an_account_are_not_shuffled(spark):
    # Made-up accounts and actions.
    users = spark.range(200).selectExpr("concat('u', id) AS id", "'2014-01-01' AS date_account_created", "CAST(NULL AS string) AS date_first_booking")
    log = users.selectExpr("id AS user_id", "timestamp_ntz '2014-02-01 10:00:00' AS event_time", "'a' AS action", "'view' AS action_type",
                           "'Phone' AS device_type", "date '2014-02-02' AS load_date")
    rows = weekly_rows.weekly_rows_of(users, log)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate")]
    assert rows.count() == 200 * 52 and rows.agg({"actions": "max"}).first()[0] == 1


def test_distinct_rows_are_counted_after_the_shuffle_only(spark):
    # A made-up log: every row twice.
    log = spark.range(600).selectExpr("concat('u', id % 300) AS user_id", *[f"concat('v', id % {i}) AS {name}" for i, name in enumerate(
        ("action", "action_type", "action_detail", "device_type"), 2)], "CAST(id % 300 AS double) AS secs_elapsed")
    found = session_reports.dedupe_sessions_of(log)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert [tuple(row) for row in found.groupBy("copies").count().collect()] == [(2, 300)]
