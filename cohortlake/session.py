"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.cohortlake.warehouse.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "cohortlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse jobs expect.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones; the session time zone is UTC so
    dates never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (spark.checkpoint.dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for written warehouse tables.

    Uses spark.cohortlake.warehouse.dir when set, else a folder under the
    shared checkpoint directory.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/cohortlake-warehouse"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the warehouse root for one run."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cluster_settings(input_bytes: int, executors: int, cores_per_executor: int,
                     target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Suggested settings for a large run, sized from the bytes the load reads.

    Scan splits and shuffle partitions aim at ``target_partition_bytes`` each
    so tasks fit executor memory without spilling much; adaptive execution then
    coalesces small partitions and splits skewed ones at runtime.
    """
    slots = max(1, executors * cores_per_executor)
    partitions = max(slots * 2, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }
