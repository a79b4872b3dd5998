"""Approximate session summaries against exact brute-force answers, plus ingest round trips."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from tripcast.plans import session_reports, sketches, user_reports
from tripcast.sources import tables
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.fixture(scope="module")
def small_log(tmp_path_factory):
    """A hand-built log with odd rows: null ids, null actions, NaN seconds, repeats."""
    rows = []
    for i in range(300):
        rows.append((f"u{i % 7}", f"a{i % 23}", f"t{i % 3}", "d", "Mac Desktop", float(i)))
    rows += [
        (None, "a1", None, None, "iPhone", None),
        ("u0", None, "t1", None, "iPhone", float("nan")),
        ("lonely", None, None, None, "Windows Desktop", 5.0),
        ("u1", "a1", "t1", "d", "Mac Desktop", 1.0),
        ("u1", "a1", "t1", "d", "Mac Desktop", 1.0),
        ("u2", "ä", "t0", "d", "Mac Desktop", 2.0),
        ("u2", "A", "t0", "d", "Mac Desktop", 2.0),
    ]
    df = pd.DataFrame(rows, columns=["user_id", "action", "action_type", "action_detail",
                                     "device_type", "secs_elapsed"])
    folder = tmp_path_factory.mktemp("log")
    df.to_parquet(os.path.join(folder, "web_sessions.parquet"), index=False)
    return str(folder)


def _pick(which: str, small_log: str, sf_mid: str, data_root: str) -> str:
    return {"small": small_log, "mid": sf_mid, "odd": os.path.join(data_root, "odd")}[which]


def _duck(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    path = os.path.join(data_dir, "web_sessions.parquet")
    con.execute(f"CREATE VIEW web_sessions AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("which", ["small", "mid", "odd"])
def test_distinct_actions_per_user(spark, small_log, sf_mid, data_root, which):
    data_dir = _pick(which, small_log, sf_mid, data_root)
    got = {r.user_id: r.est_actions for r in
           sketches.approx_distinct_actions_per_user(spark, data_dir).collect()}
    truth = _duck(data_dir, "SELECT user_id, count(DISTINCT action) AS n FROM web_sessions "
                            "WHERE user_id IS NOT NULL GROUP BY user_id")
    want = dict(zip(truth.user_id, truth.n))
    assert set(got) == set(want)
    close = 0
    for user, n in want.items():
        err = abs(got[user] - n)
        if n == 0:
            assert got[user] == 0
        assert err <= math.ceil(0.10 * n)
        close += err <= math.ceil(0.05 * n)
    assert close >= 0.95 * len(want)


@pytest.mark.parametrize("which", ["small", "mid", "odd"])
def test_distinct_users_per_device(spark, small_log, sf_mid, data_root, which):
    data_dir = _pick(which, small_log, sf_mid, data_root)
    got = {r.device_type: (r.rows, r.est_users) for r in
           sketches.approx_distinct_users_per_device(spark, data_dir).collect()}
    truth = _duck(data_dir, "SELECT device_type, count(*) AS rows, count(DISTINCT user_id) AS users "
                            "FROM web_sessions GROUP BY device_type")
    assert set(got) == set(truth.device_type)
    for device, rows, users in truth.itertuples(index=False):
        assert got[device][0] == rows
        bound = 0.05 * users if users >= 1000 else 50
        assert abs(got[device][1] - users) <= bound


@pytest.mark.parametrize("which", ["small", "mid", "odd"])
def test_secs_quantiles(spark, small_log, sf_mid, data_root, which):
    data_dir = _pick(which, small_log, sf_mid, data_root)
    got = {r.action_type: r for r in sketches.approx_secs_quantiles_by_action_type(spark, data_dir).collect()}
    log = tables.web_sessions(spark, data_dir).toPandas()
    groups = {k: g for k, g in log.groupby("action_type", dropna=False)}
    assert len(got) == len(groups)
    for key, g in groups.items():
        key = None if isinstance(key, float) and math.isnan(key) else key
        values = sorted(g.secs_elapsed.dropna())
        row = got[key]
        assert row.rows == len(values)
        if not values:
            assert row.p50 is None and row.p90 is None and row.p99 is None
            continue
        assert row.p50 <= row.p90 <= row.p99
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(values))
            lo = values.index(est) + 1
            hi = len(values) - values[::-1].index(est)
            slack = 0.01 * len(values)
            assert lo - slack <= target <= hi + slack, (key, q, est)


def test_top_actions_exact(spark, sf_mid):
    got = sketches.approx_top_actions(spark, sf_mid)
    assert_same_rows(got, duckdb_frame(sf_mid, sketches.APPROX_TOP_ACTIONS_SQL))
    ranks = [r["rank"] for r in got.collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_top_actions_small(spark, small_log):
    got = sketches.approx_top_actions(spark, small_log, k=3).collect()
    # a1 has 14 + 3 rows; every other a<n> has 13 or 14.
    assert [(r["rank"], r.action) for r in got][0] == (1, "a1")
    assert len(got) == 3


def test_ingest_sessions_keeps_every_row(spark, small_log, tmp_path):
    out = session_reports.ingest_sessions_to(spark, small_log, str(tmp_path / "sessions"))
    assert_same_rows(out, _duck(small_log, session_reports.INGEST_SESSIONS_SQL))
    assert out.filter("secs_elapsed IS NULL").count() == 2


def test_one_hot_users(spark, sf_small):
    encoded = user_reports.one_hot_users(spark, sf_small)
    users = tables.all_users(spark, sf_small)
    assert encoded.count() == users.count()
    row_sums = encoded.select(*[c for c in encoded.columns if c.startswith("signup_method_")]).toPandas().sum(axis=1)
    assert (row_sums == 1).all()
    genders = {c for c in encoded.columns if c.startswith("gender_")}
    assert genders == {f"gender_{g.lower()}" for g in
                       users.select("gender").distinct().toPandas().gender.dropna()}


def test_one_hot_names_survive_dots_and_collisions(spark):
    from pyspark.ml.feature import VectorAssembler

    from tripcast.operators.reshape import one_hot_encode
    df = spark.createDataFrame([("a", "Browser 2.0"), ("b", "Browser 2_0"), ("c", None)], "id string, b string")
    out = one_hot_encode(df, {"b": ["Browser 2.0", "Browser 2_0"]})
    assert out.columns == ["id", "b_Browser 2_0", "b_Browser 2_0__1"]
    rows = {r.id: tuple(r)[1:] for r in out.collect()}
    assert rows == {"a": (1, 0), "b": (0, 1), "c": (0, 0)}
    packed = VectorAssembler(inputCols=out.columns[1:], outputCol="v").transform(out)
    assert packed.count() == 3
