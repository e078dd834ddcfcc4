"""Session settings the jobs are tuned for.

On a cluster the session comes from the platform; `tune(spark)` only sets
what the jobs rely on. `local_session()` is for running jobs on one machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions, and pick broadcast joins from measured (not estimated) sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Post-shuffle partitions of about this size; larger ones are split when skewed.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Bloom filters built from the small side of a selective join prune the
    # large side (receipts against online receipt ids) before it is shuffled.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Streaming state (earliest arrival per buyer) grows with the buyer set;
    # RocksDB keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Timestamps are TIMESTAMP_NTZ throughout; pin the zone anyway so any
    # zone-aware value a caller passes in means the same on every executor.
    "spark.sql.session.timeZone": "UTC",
}


def initial_partitions(
    input_bytes: int, input_per_partition: int = 1 << 30, minimum: int = 200, maximum: int = 100_000
) -> int:
    """Shuffle partitions to start from for a job reading `input_bytes`.

    The jobs shuffle a few key columns, far less than they read, so one
    partition per GiB of input is generous. Adaptive execution coalesces
    partitions that turn out small, so starting high costs little, while
    starting low makes every task spill.
    """
    return min(maximum, max(minimum, -(-input_bytes // input_per_partition)))


def tune(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Applies JOB_SETTINGS; with the input size, also the initial shuffle partition count."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    if input_bytes:
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_partitions(input_bytes))
        )
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "cohortcast") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
