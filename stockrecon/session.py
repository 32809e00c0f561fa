"""Spark session settings and the shared working folder.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach; the jobs
keep their stage tables, intermediate tables that cut lineage, and streaming checkpoints
there. Only a local session without the
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import SparkSession

# Settings for the reconciliation jobs: adaptive execution re-plans joins and coalesces
# small shuffle partitions at run time, and splits skewed join partitions (busy items).
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (unit ids seen, extract keys) in RocksDB: off the JVM heap and
    # spilled to local disk, so state larger than executor memory still works.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "stockrecon") -> SparkSession:
    """A session with :data:`JOB_SETTINGS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets one temporary folder for its lifetime; any
    other session must name a folder every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if sc.applicationId not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="stockrecon-")
    return _LOCAL_ROOTS[sc.applicationId]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, for stage tables, results and streaming
    checkpoints of the jobs (the same in every application using that folder)."""
    return posixpath.join(shared_root(spark), "stockrecon", *parts)
