"""Spark session settings and shared storage locations.

``build_session`` creates a session with the settings the jobs rely on: UTC
session time, adaptive query execution with skew-join splitting, scan and
shuffle partition sizes, and a shuffle partition count sized for the input
(``shuffle_partitions_for``). On a cluster, pass the shared checkpoint
folder through ``spark.checkpoint.dir``; jobs write intermediate tables and
their default outputs below it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions that AQE coalesces towards, and the split size of
    # Parquet scans: large enough that a 100 TB scan is not a million tasks,
    # small enough that a task's input fits comfortably in executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # For streams of your own that keep state: RocksDB holds it on the
    # executors' disks and checkpoints only changelogs. The provider and the
    # number of state partitions are fixed by a query's first run.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Bytes of raw input per initial shuffle partition that ``shuffle_partitions_for`` aims at.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 1024 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, total_cores: int) -> int:
    """An initial ``spark.sql.shuffle.partitions`` for jobs over ``input_bytes`` of raw tables.

    Scans prune columns and most shuffles carry partial aggregates, so one
    partition per GiB of raw input keeps shuffle partitions near the
    advisory size, and AQE coalesces the small ones. The count stays between
    two and a hundred waves of the cluster's cores, so small inputs still use
    every core and huge ones do not multiply shuffle blocks without bound:
    100 TB on 8,000 cores gives about 93,000 partitions.
    """
    wanted = -(-int(input_bytes) // INPUT_BYTES_PER_SHUFFLE_PARTITION)
    return min(max(wanted, 2 * total_cores), 100 * total_cores)


def build_session(
    app_name: str = "ledgerwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    Raises when neither is set: intermediate tables must live on storage every
    executor can reach.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")


def new_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run's output of ``purpose``."""
    return f"{checkpoint_root(spark)}/ledgerwise/{purpose}/{uuid.uuid4().hex}"
