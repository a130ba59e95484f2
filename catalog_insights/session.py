"""Spark session settings the jobs are tuned for.

Jobs never create their own session: a caller (a cluster launcher, a notebook,
a test) hands one in.  ``recommended_conf`` lists the settings the plans assume
(adaptive execution with skew splitting and runtime broadcast conversion, UTC,
ANSI mode), and ``build_session`` applies them for local runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the query plans are written against.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state lives on the executors' disks, not in their heaps.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """The settings the jobs are written against, optionally with a shuffle partition count."""
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MIN_SPLIT_BYTES = 128 * 1024 * 1024
MAX_SPLIT_BYTES = 1024 * 1024 * 1024


def sizing_conf(
    input_bytes: int,
    total_cores: int,
    shuffle_fraction: float = 0.1,
    partition_bytes: int = TARGET_PARTITION_BYTES,
) -> dict[str, str]:
    """Partition settings for a given input size and cluster.

    Scans split files so that every core gets a few splits (between 128 MB and
    1 GB each).  The jobs project a few columns and aggregate map-side before
    they shuffle, so a shuffle moves a fraction of the input
    (``shuffle_fraction``); shuffles start with about ``partition_bytes`` of it
    per partition, in whole waves over the cores, and adaptive execution merges small partitions
    and splits skewed ones (above twice the target).
    """
    cores = max(1, total_cores)
    split = min(MAX_SPLIT_BYTES, max(MIN_SPLIT_BYTES, input_bytes // (cores * 4)))
    shuffle_bytes = int(input_bytes * shuffle_fraction)
    waves = max(1, -(-shuffle_bytes // (partition_bytes * cores)))
    partitions = max(cores, waves * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
    }


def build_session(
    master: str = "local[*]",
    app_name: str = "catalog_insights",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``), also set as its checkpoint folder.

    Only a local session without one gets a temporary folder; on a cluster a
    machine's own folder would be out of the executors' reach, so that is an error.
    """
    if not checkpoint_root(spark) and spark.sparkContext.master.startswith("local["):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="catalog-insights-"))
    root = require_checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run's files, below the shared folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def require_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; an error when the session names none."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs and lineage cuts need "
            "a shared folder every executor can reach"
        )
    return root.rstrip("/")
