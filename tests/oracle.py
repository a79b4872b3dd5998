"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["train_users", "test_users", "web_sessions", "timed_actions", "countries", "age_gender_bkts", "documents"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a).removesuffix(" 00:00:00") == str(b).removesuffix(" 00:00:00")
    return a == b


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Same columns (names and order) and the same multiset of rows, with tolerance."""
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    exp_rows = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    got_rows.sort(key=_sort_key)
    exp_rows.sort(key=_sort_key)
    for g, e in zip(got_rows, exp_rows):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
