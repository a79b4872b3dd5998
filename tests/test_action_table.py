"""The stored action table and the weekly training rows, against reference SQL and over odd deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_frame
from tests.test_timed_log import made_up_log
from tripcast.plans import action_table, weekly_rows
from tripcast.sources import tables

CASES = [(action_table, "ingest_timed_actions"), (weekly_rows, "weekly_booking_training_rows")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_root, module, name, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(getattr(module, name)(spark, data), duckdb_frame(data, getattr(module, f"{name.upper()}_SQL")))


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_any_order_of_loads_gives_one_table(spark, tmp_path):
    day = 86400
    loads = {1: [("u", 5, "a", None, 1), ("u", 5, "a", None, 1), (None, 5, "a", None, 1)],
             2: [("u", 5, "a", None, 2), ("v", day, "b", None, 2), ("v", None, "b", None, 2), ("v", None, "b", None, 2)],
             3: [("w", 2 * day, None, None, 3)]}
    results = set()
    for i, order in enumerate([(1, 2, 3), (3, 1, 2)]):
        for load in order:
            store = action_table.ActionStore(spark, str(tmp_path / f"s{i}"))  # opened anew, as by a new job
            store.add(made_up_log(spark, loads[load]))
        results.add((*rows_of(store.actions()), "quarantine", *rows_of(store.quarantine())))
    assert len(results) == 1
    counts = {(r.user_id, r.first_load.day): r.deliveries for r in store.actions().collect()}
    assert counts == {("u", 1): 3, ("v", 2): 1, ("w", 3): 1}
    assert store.quarantine().count() == 3


def test_a_load_is_replaced_and_other_days_stay(spark, tmp_path):
    day = 86400
    store = action_table.ActionStore(spark, str(tmp_path / "store"))
    store.add(made_up_log(spark, [("u", 5, "a", None, 1), ("u", day, "b", None, 1)]))
    store.add(made_up_log(spark, [("u", day, "b", None, 2), ("u", 2 * day, "c", None, 2)]))
    before = dict(store.days)
    store.add(made_up_log(spark, [("u", 3 * day, "d", None, 2)]))  # the repaired load lacks two actions
    assert {(r.action, r.deliveries) for r in store.actions().collect()} == {("a", 1), ("b", 1), ("d", 1)}
    assert store.days[dt.date(2014, 3, 1)] == before[dt.date(2014, 3, 1)]
    store.add(made_up_log(spark, []), [dt.date(2014, 3, 2)])
    assert {r.action for r in action_table.ActionStore(spark, store.root).actions().collect()} == {"a", "b"}


def test_late_rows_never_change_an_earlier_week(spark, sf_small):
    users, log = tables.train_users(spark, sf_small), tables.timed_actions(spark, sf_small)
    monday = dt.date(2014, 5, 5)
    full = weekly_rows.weekly_rows_of(users, log).filter(F.col("week_start") <= monday)
    early = weekly_rows.weekly_rows_of(users, log.filter(F.col("load_date") < monday)).filter(F.col("week_start") <= monday)
    assert rows_of(full) == rows_of(early)
