"""Session settings that suit case builds on a cluster.

The library never changes a session's settings itself; these are the values a
deployment passes to ``SparkSession.builder`` (or ``spark-submit --conf``).
"""

from __future__ import annotations


def cluster_conf(input_bytes: int, cores: int, target_partition_bytes: int = 1 << 30) -> dict[str, str]:
    """Recommended settings for a case whose raw exports total ``input_bytes`` on ``cores`` executor cores.

    * Shuffle partitions: enough that each holds about ``target_partition_bytes``
      before adaptive execution merges the small ones, and at least twice the cores.
    * Adaptive execution with skew-join splitting: one exchange wallet or one
      batch transaction can hold a large share of all legs.
    * Broadcast threshold kept at Spark's default scale: only small dimension
      tables (manifest, offsets, aggregates of aggregates) should ever qualify.
    """
    partitions = max(2 * cores, -(-input_bytes * 3 // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 128 * 1024 * 1024)),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
