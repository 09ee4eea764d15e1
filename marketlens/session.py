"""Session settings for running the jobs on a cluster.

The jobs themselves set nothing global; these are the settings they are planned for.  Adaptive execution
re-plans each stage from measured sizes: it coalesces small shuffle partitions, splits skewed join
partitions and turns joins with a small measured side into broadcast joins, so the code never forces a
broadcast of a table whose size it cannot bound.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_conf(input_bytes: int, partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings sized for reading about ``input_bytes`` of Parquet.

    Scan splits and the advisory shuffle partition size are ``partition_bytes``; the initial shuffle
    partition count covers the whole input at that size and adaptive execution coalesces it to
    what the actual shuffle volume needs.
    """
    shuffle_partitions = max(200, input_bytes // partition_bytes + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for k, v in conf.items():
        spark.conf.set(k, v)


def launch_conf() -> dict[str, str]:
    """Settings that must be given when the application starts (``spark-submit --conf`` or the
    session builder), not at runtime.

    Checkpoints written by the jobs (reduced instants of the as-of count, term frequencies) are
    removed once nothing references them.  ``spark.checkpoint.dir`` itself must also be set here, to a
    folder every executor can reach.
    """
    return {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
