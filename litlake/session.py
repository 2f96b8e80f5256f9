"""Shared working storage for jobs that write tables or stream checkpoints.

Jobs that persist intermediate tables or keep streaming state put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor can read them and they survive the loss of any one executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings for running the lake jobs on a large cluster. Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions (one
# municipality may hold a third of all students) and turns a sort-merge join
# into a broadcast when a side proves small at run time. Large scan splits and
# shuffle partitions sized by bytes keep tasks in the hundreds of megabytes.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure_for_cluster(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply ``CLUSTER_CONF`` (and any overrides) to a session builder."""
    for key, value in {**CLUSTER_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    When the setting is absent on a local session (tests, notebooks) a private
    folder is created and registered; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} must name a shared folder when running on {master}"
        )
    root = tempfile.mkdtemp(prefix="litlake-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/litlake/{label}-{uuid.uuid4().hex[:12]}"
