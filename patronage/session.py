"""Session settings the jobs are designed for.

The library never changes a caller's session; these are the settings to put
on the session builder (or cluster defaults) when running the jobs at scale.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes (broadcasting only a
# side under the threshold), coalesces small shuffle partitions and splits
# skewed ones; RocksDB keeps large streaming state off the JVM heap.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions_for(total_input_bytes: int, target_bytes: int = 128 * 1024 * 1024, cores: int = 8) -> int:
    """An initial shuffle partition count: enough for ~target_bytes each, at least 2 per core.

    Adaptive execution coalesces from there, so erring high is cheap.
    """
    return max(2 * cores, -(-total_input_bytes // target_bytes))


def build_session(app: str = "patronage", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, for command-line runs."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
