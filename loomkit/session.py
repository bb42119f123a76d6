"""Session settings and the shared work folder.

Jobs that must cut lineage or stage an intermediate result write it under the
folder that the cluster names in ``spark.checkpoint.dir``.  The setting is read
from the running session; only a local session without it gets a fresh
temporary folder, so that tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: UTC wall clock, adaptive
# execution with skew-join splitting and partition coalescing, broadcasts
# decided on measured sizes only.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Broadcast only on measured sizes: no static estimate, but adaptive
    # execution may broadcast a shuffled side whose real size is small.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}

BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "loomkit") -> SparkSession:
    """A local session for tests and small runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs assume (time zone, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Hand rows to Python in batches of at most about ``most`` bytes.

    Ten thousand long texts, Spark's usual batch, would take tens or hundreds of
    megabytes in each running task, several times over.  A limit that the
    session already has is kept.
    """
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, str(most))


def size_for_input(spark: SparkSession, input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> int:
    """Size shuffles and scan splits for a job reading ``input_bytes``.

    Starts shuffles with about one partition per ``target_partition_bytes``
    of input (at least two per core) and lets adaptive execution coalesce
    the small ones, so a 100 TB job begins with ~400,000 shuffle partitions
    instead of 200 that would each spill hundreds of gigabytes.  Returns the
    initial partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes // 2))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_partition_bytes))
    return partitions


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses the session's checkpoint folder or ``spark.checkpoint.dir``.  When
    neither is set and the master is local, a fresh temporary folder is made
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="loomkit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/loomkit/{name}-{uuid.uuid4().hex[:12]}"
