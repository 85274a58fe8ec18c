"""Session settings the jobs are designed for.

Adaptive execution re-plans joins from runtime sizes (turning small shuffle
joins into broadcasts and splitting skewed partitions, for instance when one
correction file holds a large share of all records), and runtime bloom
filters cut the large side of a selective join before it is shuffled.
Shuffle partitions are sized for roughly 128 MB each.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def recommended_conf(input_bytes: int | None = None, cores: int | None = None) -> dict[str, str]:
    """Settings for a correction workload reading about `input_bytes`."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
    }
    if input_bytes is not None:
        parts = max(1, input_bytes // TARGET_PARTITION_BYTES)
        if cores:
            parts = max(parts, 2 * cores)
        conf["spark.sql.shuffle.partitions"] = str(parts)
    return conf


def configure(builder: SparkSession.Builder, input_bytes: int | None = None,
              cores: int | None = None) -> SparkSession.Builder:
    for key, value in recommended_conf(input_bytes, cores).items():
        builder = builder.config(key, value)
    return builder
