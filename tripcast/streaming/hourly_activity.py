"""Actions and users per hour of event time, from the timed log read as a stream.

Loads arrive in order of their date. Rows that come more than ``LATE_DAYS`` after their
event day, or without a time, go to a side table; the others count once, however often
they are delivered. Deliveries of one action that still count lie at most ``LATE_DAYS`` apart, so the
state that recognises them is dropped once the load date has moved on that far.

The stream keeps one count per hour, device and user. The hourly table adds these up when
it is read, which spreads a busy hour over many keys while it is being counted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.session import work_dir
from tripcast.sources import tables
from tripcast.streaming.session_stream import UpsertTable, keep_state_on_disk, run_available, stream_path

LATE_DAYS = 3
COUNTS_SCHEMA = "hour_start timestamp_ntz, device_type string, user_id string, actions bigint"


def action_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The timed log under ``source`` as a stream, with a flag for rows that no longer count."""
    reader = spark.readStream.schema(tables.TIMED_ACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    days = F.datediff("load_date", F.to_date("event_time"))
    return reader.parquet(stream_path(spark, source)).withColumn("late", F.coalesce(days > LATE_DAYS, F.lit(True)))


def counts_per_user(log: DataFrame) -> DataFrame:
    """Running counts of distinct actions per hour, device and user."""
    keys = [c for c in tables.TIMED_ACTIONS_SCHEMA.names if c != "load_date"]
    once = (log.filter("NOT late").withColumn("loaded", F.col("load_date").cast("timestamp"))
            .withWatermark("loaded", f"{LATE_DAYS + 1} days").dropDuplicatesWithinWatermark(keys))
    hour = F.make_timestamp_ntz(F.year("event_time"), F.month("event_time"), F.dayofmonth("event_time"),
                                F.hour("event_time"), F.lit(0), F.lit(0))
    return once.groupBy(hour.alias("hour_start"), "device_type", "user_id").agg(F.count(F.lit(1)).alias("actions"))


def write_side_table(log: DataFrame, result: str, checkpoint: str) -> None:
    """Append late and undated rows to a Parquet table, each as often as it occurs."""
    query = (log.filter("late").drop("late").writeStream.outputMode("append").format("parquet").option("path", result)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_hourly_activity(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Advance the hourly counts over everything now in ``source``; returns the current table.

    ``root`` holds the counts, the side table ``late`` and the progress of both, so the next call continues there.
    """
    keep_state_on_disk(spark)
    log = action_stream(spark, source, max_files_per_trigger)
    counts = UpsertTable(os.path.join(root, "counts"), ["hour_start", "device_type", "user_id"])
    run_available(counts_per_user(log), counts, os.path.join(root, "counts-progress"))
    write_side_table(log, os.path.join(root, "late"), os.path.join(root, "late-progress"))
    return counts.read(spark, COUNTS_SCHEMA).groupBy("hour_start", "device_type").agg(
        F.sum("actions").alias("actions"), F.count("user_id").alias("users"))


def hourly_activity_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly actions and users per device over the whole timed log, read as a stream."""
    return run_hourly_activity(spark, tables.table_path(data_dir, "timed_actions"), root or work_dir(spark, "hourly-activity"))


HOURLY_ACTIVITY_STREAM_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, device_type, count(*) AS actions, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT user_id, event_time, action, action_type, device_type FROM timed_actions
      WHERE date_diff('day', event_time::DATE, load_date) <= 3)
GROUP BY ALL
"""
