"""Queries against their reference SQL over the test tables, plus rule edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripcast.functions import age as age_rules
from tripcast.functions import dates
from tripcast.plans import dimensions, session_reports, user_reports, users
from tests.oracle import assert_same_rows, duckdb_frame


def _sql_queries(module):
    return [(module, name[:-4].lower()) for name in dir(module)
            if name.endswith("_SQL") and not name.startswith("_") and getattr(module, name)]


CASES = (_sql_queries(users) + _sql_queries(user_reports) + _sql_queries(session_reports)
         + _sql_queries(dimensions))


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, sf_mid, module, name):
    got = getattr(module, name)(spark, sf_mid)
    assert_same_rows(got, duckdb_frame(sf_mid, getattr(module, f"{name.upper()}_SQL")))


@pytest.mark.parametrize("name", ["label_distribution", "gender_counts", "null_profile",
                                  "category_vocabulary", "age_repair_summary"])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    got = getattr(user_reports, name)(spark, odd)
    assert_same_rows(got, duckdb_frame(odd, getattr(user_reports, f"{name.upper()}_SQL")))


def test_age_rules(spark):
    raw = [9, 10, 100, 101, 119, 120, 121, 150, 500, 997, 998, 1000, 1001, 1985, 2009, 2010, 2011, None]
    want = [None, 10, 100, None, None, 120, 93, 64, -286, -783, 998, 1000, 1013, 29, 5, 2010, None, None]
    df = spark.createDataFrame([(float(a) if a is not None else None,) for a in raw], "age double")
    got = [r[0] for r in df.select(age_rules.clean_age(F.col("age"), F.lit(2014))).collect()]
    assert got == [float(w) if w is not None else None for w in want]
    usable = [r[0] for r in df.select(age_rules.usable_age(F.col("age"), F.lit(2014))).collect()]
    assert usable == [w if w is not None and 10 <= w <= 100 else None for w in got]


def test_dates(spark):
    df = spark.createDataFrame([(20140101235959, "2012-01-01"), (20141301000000, "2013-12-30"),
                                (20140101246000, "2013-02-31")], "ts long, d string")
    rows = df.select(dates.packed_timestamp_date("ts").alias("fa"),
                     dates.packed_timestamp_valid("ts").alias("ok"),
                     dates.iso_week(dates.parse_date("d")).alias("w"),
                     dates.monday_weekday(dates.parse_date("d")).alias("wd")).collect()
    assert str(rows[0].fa) == "2014-01-01" and rows[1].fa is None
    assert [r.ok for r in rows] == [True, False, False]
    assert (rows[0].w, rows[0].wd, rows[1].w, rows[1].wd) == (52, 6, 1, 0)
    assert rows[2].w is None


def test_split_is_repeatable(spark, sf_small):
    a = user_reports.three_way_split(spark, sf_small)
    b = user_reports.three_way_split(spark, sf_small)
    b = b.repartition(7, F.rand(3))
    assert sorted(a.collect()) == sorted(b.collect())
    one = a.filter(F.col("id") == a.first().id).collect()
    assert len(one) == 1
