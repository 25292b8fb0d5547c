"""Session settings and the shared folder where jobs keep tables, checkpoints and quarantines."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library's jobs are written for. Adaptive execution re-plans joins from measured
# sizes (a side is broadcast only once its real size is known to be small), merges small shuffle
# partitions and splits skewed ones; RocksDB keeps streaming state off the JVM heap. A table with thousands
# of day folders is listed by a few dozen tasks, not by one for each folder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


# Folders given to local-mode applications that have no spark.checkpoint.dir, by application id.
_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor reaches. Only a local-mode session
    with no setting gets a fresh folder of its own, the same one for the application's lifetime
    (the setting itself cannot change once the application runs).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if sc.applicationId not in _local_dirs:
        _local_dirs[sc.applicationId] = tempfile.mkdtemp(prefix="mirrorline-")
    return _local_dirs[sc.applicationId]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder and return that folder."""
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{folder}/rdd-checkpoints")
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/mirrorline/{job}/{uuid.uuid4().hex}"
