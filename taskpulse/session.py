"""Session settings that let the jobs scale from a laptop to a large cluster.

The jobs themselves set nothing on the session; these are the settings they
are designed for, derived from the input volume.
"""

from __future__ import annotations

import math

MiB = 1 << 20


def recommended_conf(input_bytes: int, total_cores: int,
                     partition_bytes: int = 128 * MiB) -> dict[str, str]:
    """Spark settings for jobs reading about ``input_bytes`` of Parquet on ``total_cores`` cores.

    * Shuffle partitions: enough for ``partition_bytes`` per partition at the
      size of the largest shuffle (the change log and its replay rows are
      about as large as the input), and at least two waves of tasks.
    * Adaptive execution coalesces small shuffle partitions, splits skewed
      join partitions (a hot cell or task) and turns joins with a small
      runtime side into broadcast joins.
    * Scan splits of ``partition_bytes`` keep map tasks within executor memory.
    """
    shuffle = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_conf(builder, conf: dict[str, str]):
    """Apply settings to a ``SparkSession.Builder`` and return it."""
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder
