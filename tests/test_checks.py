"""Checks that must stop a job before it writes anything, and small answers at the edges."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tripcast.operators.checks import DataCheckError, check_row_count, row_count_report
from tripcast.operators.vocabulary import fit_vocabularies
from tripcast.plans import sketches
from tripcast.sources import tables


@pytest.mark.parametrize("change", [lambda df: df.withColumn("referrer", F.lit("x")),
                                    lambda df: df.withColumn("age", F.col("age").cast("string"))])
def test_new_or_retyped_scoring_column_stops_the_union(spark, sf_small, tmp_path, change):
    shutil.copy(f"{sf_small}/train_users.parquet", tmp_path / "train_users.parquet")
    change(spark.read.parquet(f"{sf_small}/test_users.parquet")).write.parquet(str(tmp_path / "test_users.parquet"))
    with pytest.raises(DataCheckError):
        tables.all_users(spark, str(tmp_path))


@pytest.mark.parametrize("ids", [["a"], ["a", "b", "b"], ["a", "a"]])
def test_lost_or_multiplied_users_stop_the_enrichment(spark, ids):
    users = spark.createDataFrame([("a",), ("b",)], "id string")
    enriched = spark.createDataFrame([(i,) for i in ids], "id string")
    with pytest.raises(DataCheckError):
        check_row_count(row_count_report(users, enriched))


def test_an_empty_action_counts_as_an_action(spark, tmp_path):
    rows = [("u", ""), ("v", None), ("w", ""), ("w", "show")]
    log = spark.createDataFrame([(u, a, None, None, "web", 1.0) for u, a in rows], tables.WEB_SESSIONS_SCHEMA)
    log.write.parquet(str(tmp_path / "web_sessions.parquet"))
    found = sketches.approx_distinct_actions_per_user(spark, str(tmp_path)).collect()
    assert {r.user_id: r.est_actions for r in found} == {"u": 1, "v": 0, "w": 2}


def test_vocabularies_have_no_size_limit(spark):
    levels = spark.range(3000).select(F.col("id").cast("string").alias("provider"))
    assert len(fit_vocabularies(levels, ["provider"])["provider"]) == 3000
