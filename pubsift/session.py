"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC timestamps and adaptive execution, which
# re-plans joins by measured sizes and splits skewed shuffle partitions.
# Checkpoints are removed once nothing refers to them.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def sizing(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for a run over ``input_bytes`` of input.

    The shuffle gets enough partitions for about ``partition_bytes`` each,
    and never fewer than three per core; adaptive execution then merges
    partitions that turn out small and splits skewed ones, so the number is
    an upper bound rather than a guess that must be right.  Scans split
    Parquet into 128 MB pieces.
    """
    if input_bytes < 0 or total_cores <= 0 or partition_bytes <= 0:
        raise ValueError("input_bytes must be >= 0, total_cores and partition_bytes > 0")
    partitions = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "pubsift", **conf: str) -> SparkSession:
    """A session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream checkpoints and new store
    versions below it, so that every executor sees them.  On a cluster the
    setting belongs to the cluster and a missing one is an error.  A
    ``local[...]`` session, where driver and executors share one machine,
    gets a fresh folder of its own when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their output")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pubsift-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
