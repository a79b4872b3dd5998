"""Streaming jobs: the result equals the batch aggregation however the log is
split into micro-batches, including after a stop and a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest

from tripcast.sources.tables import WEB_SESSIONS_SCHEMA
from tripcast.streaming import session_stream as ss
from tests.oracle import assert_same_rows, duckdb_frame

# Made-up log rows for the test: repeats, null users, null actions, case and space variants.
ROWS = [
    ("u1", "show", "view", "d1", "Mac Desktop", 10.0),
    ("u1", "show", "view", "d1", "Mac Desktop", 10.0),
    ("u1", "Show", "click", None, "Mac Desktop", None),
    ("u1", "show ", None, "d2", "iPhone", 3.0),
    ("u2", None, "view", None, "-unknown-", 0.0),
    (None, "search", "click", "d3", "iPad Tablet", 7.0),
    ("u3", "book", "booking_request", "d4", "Windows Desktop", 1800000.0),
    ("u2", "show", "view", None, "-unknown-", None),
]


def _write_parts(spark, folder, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, WEB_SESSIONS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))


@pytest.fixture()
def layout(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "log")
    os.makedirs(src)
    return root, src


def _batch_sql(spark, src, sql):
    table = os.path.join(os.path.dirname(src), "flat")
    spark.read.parquet(os.path.join(src, "*")).coalesce(1).write.parquet(os.path.join(table, "web_sessions.parquet"))
    return duckdb_frame_one(table, sql)


def duckdb_frame_one(folder, sql):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW web_sessions AS SELECT * FROM read_parquet('{folder}/web_sessions.parquet/*.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("runner,sql", [
    (ss.run_action_type_counts, ss.ACTION_TYPE_COUNTS_STREAM_SQL),
    (ss.run_user_activity, ss.USER_ACTIVITY_STREAM_SQL),
])
def test_restart_matches_batch(spark, layout, runner, sql):
    root, src = layout
    result, checkpoint = os.path.join(root, "result"), os.path.join(root, "checkpoint")
    _write_parts(spark, src, [ROWS[:3], ROWS[3:5]])
    runner(spark, os.path.join(src, "*"), result, checkpoint, max_files_per_trigger=1)
    _write_parts_more(spark, src, [ROWS[5:], ROWS[:2]])
    got = runner(spark, os.path.join(src, "*"), result, checkpoint, max_files_per_trigger=1)
    again = runner(spark, os.path.join(src, "*"), result, checkpoint, max_files_per_trigger=1)
    expected = _batch_sql(spark, src, sql)
    assert_same_rows(got, expected)
    assert_same_rows(again, expected)


def _write_parts_more(spark, folder, parts):
    start = len(os.listdir(folder))
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, WEB_SESSIONS_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{start + i}"))


def test_dedupe_emits_each_row_once(spark, layout):
    root, src = layout
    result, checkpoint = os.path.join(root, "result"), os.path.join(root, "checkpoint")
    _write_parts(spark, src, [ROWS[:4], ROWS[:2]])
    ss.run_dedupe(spark, os.path.join(src, "*"), result, checkpoint, max_files_per_trigger=1)
    _write_parts_more(spark, src, [ROWS[4:], ROWS])
    got = ss.run_dedupe(spark, os.path.join(src, "*"), result, checkpoint, max_files_per_trigger=1)
    expected = _batch_sql(spark, src, ss.DEDUPE_SESSIONS_STREAM_SQL)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", ["action_type_counts_stream", "user_activity_stream", "dedupe_sessions_stream"])
def test_table_stream_matches_batch(spark, sf_small, name):
    got = getattr(ss, name)(spark, sf_small)
    assert_same_rows(got, duckdb_frame(sf_small, getattr(ss, f"{name.upper()}_SQL")))


def test_result_tables_are_compacted(spark, tmp_path):
    table = ss.UpsertTable(str(tmp_path / "result"), ["k"], compact_every=3)
    for batch in range(8):
        rows = [("a", batch), (f"only {batch}", batch)]
        for _ in range(1 + (batch == 5)):  # a batch may be written again after a failure
            table.write_batch(spark.createDataFrame(rows, "k string, n long"), batch)
    found = table.read(spark, "k string, n bigint")
    assert {r.k: r.n for r in found.collect()} == {"a": 7, **{f"only {i}": i for i in range(8)}}
    assert {file.split("batch_id=")[1][0] for file in found.inputFiles()} == {"5", "6", "7"}


def test_seen_rows_are_not_counted_unless_asked_for(spark):
    before = spark.conf.get(ss.COUNT_KEYS_CONF, None)
    try:
        spark.conf.unset(ss.COUNT_KEYS_CONF)
        ss.keep_state_on_disk(spark)
        assert spark.conf.get(ss.COUNT_KEYS_CONF) == "false"
        spark.conf.set(ss.COUNT_KEYS_CONF, "true")
        ss.keep_state_on_disk(spark)
        assert spark.conf.get(ss.COUNT_KEYS_CONF) == "true"
    finally:
        spark.conf.unset(ss.COUNT_KEYS_CONF)
        if before is not None:
            spark.conf.set(ss.COUNT_KEYS_CONF, before)
