"""Session settings sized for the data a job reads.

The jobs rely on adaptive execution: it coalesces small shuffle partitions,
splits skewed join partitions and turns joins into broadcasts once their
real sizes are known. ``tuned_conf`` returns those settings plus shuffle and
file-split sizes derived from the input volume, for a builder or
``spark.conf.set``.
"""

from __future__ import annotations

import math

# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 128 * 1024 * 1024


def tuned_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions start at about one per 128 MiB of input, at least two
    per core, and adaptive execution merges the ones that turn out small.
    """
    by_size = math.ceil(input_bytes / PARTITION_BYTES)
    partitions = max(2 * total_cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        # A dimension is broadcast only while its measured size stays below this.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def apply(spark, conf: dict[str, str]) -> None:
    """Set each runtime setting on a running session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
