"""Distinct actions per user from stored daily summaries.

Every daily load of the timed log is reduced to one small sketch per user and kept in a
table partitioned by load date. The report merges the sketches of all loads, so a new day
costs one day's rows. Processing a load again replaces its partition, and an action seen
on many days counts once, because sketches merge like sets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.session import work_dir
from tripcast.sources import tables

# log2 of the registers of a sketch: about 1.6% error, exact for short lists of actions.
LG_K = 12
SCHEMA = "user_id string, sketch binary, load_date date"


def sketches_of(loads: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """One mergeable sketch of the non-null actions per load and user.

    Sketches skip empty texts, so every action is entered with a mark before it.
    """
    return loads.filter("user_id IS NOT NULL").groupBy("load_date", "user_id").agg(
        F.hll_sketch_agg(F.concat(F.lit("="), "action"), lg_k).alias("sketch")).select("user_id", "sketch", "load_date")


def add_loads(loads: DataFrame, store: str, lg_k: int = LG_K) -> None:
    """Store the sketches of one or more whole daily loads under ``store``, replacing earlier ones of the same days."""
    (sketches_of(loads, lg_k).hint("rebalance", "load_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(store))


def distinct_actions_from(spark: SparkSession, store: str) -> DataFrame:
    """Estimated distinct actions per user over all stored loads."""
    merged = spark.read.schema(SCHEMA).parquet(store).groupBy("user_id").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("user_id", F.round(F.hll_sketch_estimate("sketch")).cast("long").alias("est_actions"))


def approx_distinct_actions_per_user_rollup(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the sketches of every load of the timed log, then merge them per user."""
    store = store or os.path.join(work_dir(spark, "action-sketches"), "daily")
    add_loads(tables.timed_actions(spark, data_dir), store)
    return distinct_actions_from(spark, store)
