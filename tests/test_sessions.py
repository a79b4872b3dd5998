"""Session summaries against reference SQL and hand-computed edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripcast.plans import sessions
from tripcast.sources import tables
from tripcast.sources.tables import WEB_SESSIONS_SCHEMA
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("name", ["session_moments", "session_counts", "session_device_flags",
                                  "action_type_stats", "session_features"])
def test_matches_reference_sql(spark, sf_mid, name):
    got = getattr(sessions, name)(spark, sf_mid)
    sql = getattr(sessions, f"{name.upper()}_SQL")
    assert_same_rows(got, duckdb_frame(sf_mid, sql))


def _log(spark, rows):
    return spark.createDataFrame(rows, WEB_SESSIONS_SCHEMA)


def test_moment_edge_cases(spark):
    groups = {"nulls": [None, None], "one": [7.0], "two": [1.0, 3.0], "three": [1.0, 2.0, 6.0],
              "const": [5.0] * 4, "mixed": [1.0, 2.0, 3.0, 4.0, 10.0, None]}
    rows = [(u, "a", "view", "d", "Mac Desktop", x) for u, xs in groups.items() for x in xs]
    rows.append((None, "a", "view", "d", "Mac Desktop", 99.0))
    got = {r.user_id: r for r in sessions.session_moments_of(_log(spark, rows)).collect()}
    assert set(got) == set(groups)
    assert got["nulls"].total_elapsed == 0 and got["nulls"].avg_elapsed is None
    assert got["one"].std_elapsed is None and got["one"].skew_elapsed is None
    assert got["two"].std_elapsed == pytest.approx(1.414214, abs=1e-6)
    assert got["two"].skew_elapsed is None
    assert got["three"].skew_elapsed == pytest.approx(1.457863, abs=1e-6)
    assert got["three"].kurt_elapsed is None
    assert (got["const"].std_elapsed, got["const"].skew_elapsed, got["const"].kurt_elapsed) == (0, 0, 0)
    assert got["mixed"].skew_elapsed == pytest.approx(1.697056, abs=1e-6)
    assert got["mixed"].kurt_elapsed == pytest.approx(3.152, abs=1e-6)
    assert got["mixed"].n_values == 5


def test_pivot_cells(spark):
    rows = [("a", "x", "view", None, "iPad", 1.0), ("a", "x", "view", None, "iPad", 3.0),
            ("a", "x", "click", None, "iPad", None), ("b", "x", "view", None, "iPad", 5.0),
            ("c", "x", None, None, "iPad", 9.0), (None, "x", "view", None, "iPad", 2.0)]
    got = {r.user_id: r for r in sessions.summarise_sessions(_log(spark, rows)).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"].at_sum_click == 0 and got["a"].at_mean_click is None
    assert got["a"].at_sum_view == 4 and got["a"].at_mean_view == 2
    assert got["a"].at_std_view == pytest.approx(1.414214, abs=1e-6)
    assert got["b"].at_sum_click is None and got["b"].at_std_view is None
    assert got["c"].at_sum_view is None


def test_device_flags_and_counts(spark):
    rows = [("u", "show", "view", "-unknown-", "Mac Desktop", 1.0),
            ("u", "Show", "view", None, "Other/Unknown", 1.0),
            ("u", "show ", None, None, "-unknown-", 1.0),
            ("v", None, None, None, "unknown", None)]
    got = {r.user_id: r for r in sessions.summarise_sessions(_log(spark, rows)).collect()}
    u, v = got["u"], got["v"]
    assert (u.S_Desktop, u.S_iOS, u.S_Dev_Unknown, u.S_Phone, u.S_Tablet) == (1, 1, 1, 0, 0)
    assert (v.S_Desktop, v.S_Dev_Unknown, v.S_Others) == (0, 0, 0)
    assert (u.action_totals, u.action_uniques, u.action_detail_totals, u.action_detail_uniques) == (3, 3, 1, 1)
    assert (v.action_totals, v.action_uniques) == (0, 0)


def test_single_exchange_and_no_python(spark, sf_small):
    plan = sessions.session_moments(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_independent_of_partitioning(spark, sf_small):
    log = tables.web_sessions(spark, sf_small)
    a = sorted(sessions.session_moments_of(log).collect())
    b = sorted(sessions.session_moments_of(log.repartition(13, F.rand(7))).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.user_id == y.user_id and x.n_values == y.n_values
        assert x.total_elapsed == pytest.approx(y.total_elapsed)
