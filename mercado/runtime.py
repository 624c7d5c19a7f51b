"""Session settings and shared work folders.

Jobs stage intermediate results and published tables below the folder that
the cluster names in ``spark.checkpoint.dir``, which must be shared storage
(HDFS, object store, NFS) so that any executor can read what another wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that the jobs rely on at scale: adaptive execution re-plans joins
# from measured sizes, splits skewed join partitions (one customer can place
# a large share of all orders) and coalesces small shuffle partitions; the
# RocksDB state store keeps streaming state (seen change numbers, running
# totals) on local disk instead of the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the jobs are tuned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session's checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    (tests, a laptop) without one gets a fresh private folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="mercado-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/mercado-runs/{name}-{uuid.uuid4().hex}"
