"""The action table: the timed log without repeated deliveries, kept up to date load by load.

Each daily load is stored by itself, with repeats counted. Adding a load rebuilds the event
days that it brings or brought before, from all loads that know something of those days,
and leaves the others alone. So late rows correct earlier days, a load can be added again
after a repair, and the order of loads does not matter.

Nothing is overwritten. A batch writes new files, and one small record in ``batches`` makes
them count; a job that dies before that has changed nothing. Below a store folder lie

* ``loads/load_date=/batch=``: the actions of one load, each once, with its number of rows;
* ``quarantine/load_date=/batch=``: its rows without a user or a time;
* ``actions/event_date=/batch=``: the action table;
* ``batches``: what each batch brought. A store takes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.plans.visits import ACTION_COLUMNS
from tripcast.session import work_dir
from tripcast.sources import tables
from tripcast.streaming.session_stream import path_exists

ACTIONS = "user_id string, event_time timestamp_ntz, action string, action_type string, device_type string"
LOADS_SCHEMA = f"{ACTIONS}, event_date date, deliveries bigint, load_date date, batch string"
QUARANTINE_SCHEMA = f"{ACTIONS}, load_date date, batch string"
TABLE_SCHEMA = f"{ACTIONS}, first_load date, deliveries bigint, event_date date, batch string"
BATCH_SCHEMA = "number int, batch string, load_date date, days array<date>, quarantined bigint"
COLUMNS = [*ACTION_COLUMNS, "event_date", "first_load", "deliveries"]

INGEST_TIMED_ACTIONS_SQL = """
SELECT user_id, event_time, action, action_type, device_type, event_time::DATE AS event_date,
       min(load_date) AS first_load, count(*) AS deliveries
FROM timed_actions WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id, event_time, action, action_type, device_type
"""


@dataclass
class Load:
    batch: str
    days: set[dt.date]
    quarantined: int


@dataclass
class ActionStore:
    """An action table in a folder; ``loads`` and ``days`` say which batch holds the present state of each.

    Both grow with the calendar, not with the log.
    """

    spark: SparkSession
    root: str
    batches: int = 0
    loads: dict[dt.date, Load] = field(default_factory=dict)
    days: dict[dt.date, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if path_exists(self.spark, self._path("batches")):
            for row in self.spark.read.schema(BATCH_SCHEMA).parquet(self._path("batches")).orderBy("number").collect():
                self._count(row.number, row.load_date, Load(row.batch, set(row.days), row.quarantined))

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _count(self, number: int, load_date: dt.date, load: Load) -> None:
        before = self.loads.get(load_date)
        self.batches, self.loads[load_date] = number, load
        for day in load.days | (before.days if before else set()):
            self.days[day] = load.batch

    def _read(self, name: str, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = self._path(name)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[os.path.join(base, f) for f in folders])

    def _write(self, rows: DataFrame, name: str, by: str) -> None:
        rows.hint("rebalance", by).write.mode("append").partitionBy(by, "batch").parquet(self._path(name))

    def add(self, rows: DataFrame, load_dates: list[dt.date] | None = None) -> None:
        """Add whole daily loads, replacing what loads of the same days brought before.

        ``load_dates`` names loads that may have become empty.
        """
        batch = f"b{uuid.uuid4().hex[:12]}"
        complete = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
        rows = rows.select(*ACTION_COLUMNS, "load_date", F.to_date("event_time").alias("event_date"), F.lit(batch).alias("batch"))
        found = {r.load_date: Load(batch, set(r.days), r.quarantined) for r in rows.groupBy("load_date").agg(
            F.collect_set(F.when(complete, F.col("event_date"))).alias("days"), F.count_if(~complete).alias("quarantined")).collect()}
        new = {day: Load(batch, set(), 0) for day in load_dates or []} | found
        if not new:
            return
        self._write(rows.filter(complete).groupBy(*ACTION_COLUMNS, "event_date", "load_date", "batch")
                    .agg(F.count(F.lit(1)).alias("deliveries")), "loads", "load_date")
        self._write(rows.filter(~complete).drop("event_date"), "quarantine", "load_date")

        touched = set().union(*(load.days for load in new.values()), *(self.loads[d].days for d in new if d in self.loads))
        sources = [f"load_date={day}/batch={load.batch}" for day, load in (self.loads | new).items() if load.days & touched]
        merged = (self._read("loads", LOADS_SCHEMA, sources).filter(F.col("event_date").isin(sorted(touched)))
                  .groupBy(*ACTION_COLUMNS, "event_date")
                  .agg(F.min("load_date").alias("first_load"), F.sum("deliveries").alias("deliveries")))
        self._write(merged.withColumn("batch", F.lit(batch)), "actions", "event_date")

        number = self.batches + 1
        self.spark.createDataFrame([(number, batch, day, sorted(load.days), load.quarantined) for day, load in new.items()],
                                   BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(self._path("batches"))
        for day, load in new.items():
            self._count(number, day, load)

    def actions(self) -> DataFrame:
        """One row per action, with its first load and number of deliveries."""
        held = set().union(*(load.days for load in self.loads.values()))
        return self._read("actions", TABLE_SCHEMA, [f"event_date={day}/batch={batch}" for day, batch in self.days.items()
                                                    if day in held]).select(*COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rows without a user or a time, as often as they were delivered."""
        return self._read("quarantine", QUARANTINE_SCHEMA, [f"load_date={day}/batch={load.batch}" for day, load in self.loads.items()
                                                            if load.quarantined]).drop("batch")


def ingest_timed_actions(spark: SparkSession, data_dir: str, store: str | None = None, daily: int = 3) -> DataFrame:
    """Load the timed log into an action table under ``store``, by default in the work folder.

    The history goes in as one batch and the latest ``daily`` loads one by one, as they would arrive.
    Loads that the store has already are replaced.
    """
    log = tables.timed_actions(spark, data_dir)
    table = ActionStore(spark, store or work_dir(spark, "action-table"))
    latest = [r.load_date for r in log.select("load_date").distinct().orderBy(F.desc("load_date")).limit(daily).collect()]
    table.add(log.filter(~F.col("load_date").isin(latest)))
    for day in reversed(latest):
        table.add(log.filter(F.col("load_date") == day))
    return table.actions()
