"""Structured Streaming jobs over the web session log.

The log is read as a file stream with the declared schema; progress lives in a
checkpoint, so a stopped job resumes where it left off without losing or
double-counting rows.

Exact distinct counts in a stream: a streaming ``dropDuplicates`` on
``(key, value)`` keeps the seen pairs in Spark's checkpointed state store and
emits each pair once; those first occurrences are unioned with the raw rows and
one stateful aggregation counts both. The running result is emitted in update
mode; ``foreachBatch`` writes each batch's updated rows under its batch id
(overwriting on replay, so a retried batch is written once), and the current
table is the latest row per key. At intervals a batch writes the whole current table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripcast.session import work_dir
from tripcast.sources import tables

LOG_COLUMNS = ["user_id", "action", "action_type", "action_detail", "device_type", "secs_elapsed"]
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Counting the keys of the store takes an extra lookup for every key written, and only feeds progress metrics.
COUNT_KEYS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    The seen (key, value) pairs grow with the log and have no event time to
    expire them, so they belong on executor disk rather than in the heap.
    """
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    if spark.conf.get(COUNT_KEYS_CONF, None) is None:
        spark.conf.set(COUNT_KEYS_CONF, "false")


def stream_path(spark: SparkSession, source: str) -> str:
    """A file stream watches folders or globs; a single file becomes a one-name glob."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return f"{path.getParent().toString()}/{{{path.getName()}}}"
    return source


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the micro-batches that were written under ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []
    return [int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")]


def session_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The session log under ``source`` (a Parquet file, folder or glob) as a stream."""
    reader = spark.readStream.schema(tables.WEB_SESSIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return tables.nan_to_null(reader.parquet(stream_path(spark, source)))


class UpsertTable:
    """A result table fed by update-mode micro-batches, keyed by ``keys``.

    Every ``compact_every``-th batch writes the whole current table instead of its updates,
    so a read never goes further back than that.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int = 20):
        self.path = path
        self.keys = keys
        self.compact_every = compact_every

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={batch_id}")

    def _latest(self, updates: DataFrame) -> DataFrame:
        values = [c for c in updates.columns if c not in (*self.keys, "batch_id")]
        newest = updates.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
        return newest.select(*self.keys, *[F.col("newest")[c].alias(c) for c in values])

    def _updates(self, spark: SparkSession, upto: int) -> DataFrame | None:
        """All updates since the last whole table, up to and with batch ``upto``."""
        first = max(0, (upto + 1) // self.compact_every * self.compact_every - 1)
        folders = [self._folder(i) for i in range(first, upto + 1)]
        written = [folder for folder in folders if path_exists(spark, os.path.join(folder, "_SUCCESS"))]
        return spark.read.option("basePath", self.path).parquet(*written) if written else None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % self.compact_every == 0:
            before = self._updates(batch.sparkSession, batch_id - 1)
            if before is not None:
                updates = batch.withColumn("batch_id", F.lit(batch_id))
                batch = self._latest(before.unionByName(updates)).select(*batch.columns)
        batch.write.mode("overwrite").parquet(self._folder(batch_id))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The current row of every key (``schema`` is a DDL string)."""
        columns = [part.split()[0] for part in schema.split(",")]
        last = max(batch_ids(spark, self.path), default=-1)
        updates = self._updates(spark, last)
        return spark.createDataFrame([], schema) if updates is None else self._latest(updates).select(*columns)


def run_available(df: DataFrame, table: UpsertTable, checkpoint: str, mode: str = "update") -> StreamingQuery:
    """Process everything available now from the checkpointed position, then stop."""
    keep_state_on_disk(df.sparkSession)
    q = (df.writeStream.outputMode(mode).foreachBatch(table.write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def _with_first_seen(log: DataFrame, key: str, value: str) -> DataFrame:
    """Raw rows (kind 0) plus the first occurrence of each non-null (key, value) (kind 1)."""
    raw = log.withColumn("__kind", F.lit(0))
    seen = (log.filter(F.col(value).isNotNull()).dropDuplicates([key, value]).withColumn("__kind", F.lit(1)))
    return raw.unionByName(seen)


def _raw(c: Column) -> Column:
    return F.when(F.col("__kind") == 0, c)


def action_type_counts_of(log: DataFrame) -> DataFrame:
    """Streaming per-type rows, distinct users and seconds."""
    rows = _with_first_seen(log, "action_type", "user_id")
    return rows.groupBy("action_type").agg(
        F.count(_raw(F.lit(1))).alias("rows"),
        F.count(F.when(F.col("__kind") == 1, 1)).alias("users"),
        F.coalesce(F.sum(_raw(F.col("secs_elapsed"))), F.lit(0.0)).alias("secs_sum"))


def user_activity_of(log: DataFrame) -> DataFrame:
    """Streaming per-user rows, seconds, longest action and distinct actions."""
    rows = _with_first_seen(log.filter(F.col("user_id").isNotNull()), "user_id", "action")
    return rows.groupBy("user_id").agg(
        F.count(_raw(F.lit(1))).alias("rows"),
        F.coalesce(F.sum(_raw(F.col("secs_elapsed"))), F.lit(0.0)).alias("total_elapsed"),
        F.max(_raw(F.col("secs_elapsed"))).alias("max_elapsed"),
        F.count(F.when(F.col("__kind") == 1, 1)).alias("action_uniques"))


ACTION_TYPE_COUNT_SCHEMA = "action_type string, rows bigint, users bigint, secs_sum double"
USER_ACTIVITY_SCHEMA = "user_id string, rows bigint, total_elapsed double, max_elapsed double, action_uniques bigint"


def run_action_type_counts(spark: SparkSession, source: str, result: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Advance the per-type counts over everything now in ``source``; return the current table."""
    table = UpsertTable(result, ["action_type"])
    run_available(action_type_counts_of(session_stream(spark, source, max_files_per_trigger)), table, checkpoint)
    return table.read(spark, ACTION_TYPE_COUNT_SCHEMA)


def run_user_activity(spark: SparkSession, source: str, result: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Advance the per-user activity totals over everything now in ``source``."""
    table = UpsertTable(result, ["user_id"])
    run_available(user_activity_of(session_stream(spark, source, max_files_per_trigger)), table, checkpoint)
    return table.read(spark, USER_ACTIVITY_SCHEMA)


def run_dedupe(spark: SparkSession, source: str, result: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct log row once to a Parquet table (exactly once across restarts)."""
    keep_state_on_disk(spark)
    distinct = session_stream(spark, source, max_files_per_trigger).dropDuplicates(LOG_COLUMNS)
    q = (distinct.writeStream.outputMode("append").format("parquet").option("path", result)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(tables.WEB_SESSIONS_SCHEMA).parquet(result)


def _job_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return os.path.join(root, "result"), os.path.join(root, "checkpoint")


def action_type_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action type: rows, distinct users and seconds, kept by a streaming job."""
    result, checkpoint = _job_paths(spark, "action_type_counts")
    return run_action_type_counts(spark, tables.table_path(data_dir, "web_sessions"), result, checkpoint)


def user_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, seconds, longest action and distinct actions, kept by a streaming job."""
    result, checkpoint = _job_paths(spark, "user_activity")
    return run_user_activity(spark, tables.table_path(data_dir, "web_sessions"), result, checkpoint)


def dedupe_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log row once, emitted by a streaming deduplication."""
    result, checkpoint = _job_paths(spark, "dedupe_stream")
    return run_dedupe(spark, tables.table_path(data_dir, "web_sessions"), result, checkpoint)


ACTION_TYPE_COUNTS_STREAM_SQL = """
SELECT action_type, count(*) AS rows, count(DISTINCT user_id) AS users,
       coalesce(sum(secs_elapsed), 0)::DOUBLE AS secs_sum
FROM web_sessions GROUP BY action_type
"""

USER_ACTIVITY_STREAM_SQL = """
SELECT user_id, count(*) AS rows, coalesce(sum(secs_elapsed), 0)::DOUBLE AS total_elapsed,
       max(secs_elapsed) AS max_elapsed, count(DISTINCT action) AS action_uniques
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

DEDUPE_SESSIONS_STREAM_SQL = """
SELECT DISTINCT user_id, action, action_type, action_detail, device_type, secs_elapsed FROM web_sessions
"""
