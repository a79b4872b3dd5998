"""Spark session helpers: a tuned session builder and the shared work folder.

Jobs that cut lineage, keep streaming progress or write intermediate tables put
them under the folder the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a fresh private folder, so tests and
single-machine runs work without configuration.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming deduplication keeps every distinct key it has seen; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tripcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    ``conf`` entries override the defaults; ``master`` is left to the launcher
    when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


PACKAGE = "tripcast"
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, as ``--py-files`` would.

    Models that train at the same time all ask for it; Spark refuses a second file of the same name.
    """
    context = spark.sparkContext
    with _SHIPPING:
        if not any(file.endswith(f"/{PACKAGE}.zip") for file in context.listFiles):
            root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
            target = os.path.join(tempfile.mkdtemp(prefix=f"{PACKAGE}-"), PACKAGE)
            context.addPyFile(shutil.make_archive(target, "zip", root, PACKAGE))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set and Spark runs in local mode, a new private folder is created
    and registered; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tripcast-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
