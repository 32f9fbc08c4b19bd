"""Spark session settings and the shared folders a job may write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every session of the warehouse wants: adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting), ANSI semantics
# (overflow and impossible dates fail instead of turning into NULL), UTC, and
# streams that keep their state on disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tierhouse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: the session's checkpoint directory,
    as the cluster configures it (``spark.checkpoint.dir``).  Only when none
    is configured is one set, under the session's warehouse folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(_strip_scheme(warehouse_root(spark)), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored layers: ``tierhouse.warehouse.dir`` when set,
    else a ``tierhouse`` folder under ``spark.sql.warehouse.dir``.  On a
    cluster, Spark's default for that may be a folder that only the driver
    sees, so the layers then go beside the checkpoints, which all machines
    share.  Without these, one of the two settings is needed."""
    explicit = spark.conf.get("tierhouse.warehouse.dir", None)
    if explicit:
        return explicit
    base = spark.conf.get("spark.sql.warehouse.dir")
    master = spark.sparkContext.master
    if is_default_folder(base) and has_executors(master):
        checkpoints = spark.sparkContext.getCheckpointDir()  # each session has a folder of its own in the shared one
        shared = os.path.dirname(checkpoints.rstrip("/")) if checkpoints else spark.conf.get("spark.checkpoint.dir", None)
        if not shared and not master.startswith("local"):
            raise ValueError(f"{base} may be a local folder of the driver; set tierhouse.warehouse.dir, "
                             "spark.sql.warehouse.dir or spark.checkpoint.dir to shared storage")
        base = shared or base
    return base.rstrip("/") + "/tierhouse"


def has_executors(master: str) -> bool:
    """Whether tasks run outside the driver's process, maybe with other disks:
    always, except with the masters ``local`` and ``local[...]``."""
    return not master.startswith("local") or master.startswith("local-cluster")


def is_default_folder(path: str) -> bool:
    """Whether ``path`` is the warehouse folder Spark takes when none is set."""
    return os.path.abspath(_strip_scheme(path)) == os.path.abspath("spark-warehouse")


def new_run_id() -> str:
    """A fresh, sortable identifier for one load run."""
    import time
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
