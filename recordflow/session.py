"""Where jobs keep intermediate and checkpointed data.

Jobs that must materialise data (checkpoints, streaming state, staged outputs) use the
shared folder named by the session's `spark.checkpoint.dir`. On a cluster that setting is
required, since a machine-local folder would be lost with its executor. Only in local mode
(tests, notebooks) is a fresh temporary folder chosen when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running recordflow jobs")
    root = tempfile.mkdtemp(prefix="recordflow-")
    sc.setCheckpointDir(root)
    return root


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the scratch root, unique to this call."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Session settings for a run over `input_bytes` of input on a large cluster.

    Shuffle partitions are sized so each holds about `target_partition_bytes` before
    adaptive execution coalesces small ones; scans split files at half that size; skewed
    join partitions (a key with a large share of the rows) are split at runtime. Apply
    with `SparkSession.builder.config(map=cluster_settings(n))`.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
    }
