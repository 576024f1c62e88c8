"""Session settings recommended for large runs.

The caller owns the session; the command line applies these settings, and any caller can
pass them to ``SparkSession.builder.config(map=RECOMMENDED_SETTINGS)``. Settings the
session was launched with (for example by ``spark-submit``) are never overridden.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS: dict[str, str] = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Start wide and let adaptive execution coalesce; aim for ~128 MB per shuffle partition.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
    # Coalesce to the advisory size rather than to the default parallelism, so rebalanced
    # sinks (rejected rows) are written as files of about that size.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "134217728",
    # Timestamps without a zone are compared and formatted as UTC text.
    "spark.sql.session.timeZone": "UTC",
    # Keep streaming state (seen rows, running totals) in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Arrow batches for the few vectorised Python helpers.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_missing(spark: SparkSession) -> list[str]:
    """Set each recommended setting the session was not started with; returns those set.

    Settings given at launch (``spark-submit --conf`` or the builder) are left alone.
    """
    launched = spark.sparkContext.getConf()
    applied = []
    for k, v in RECOMMENDED_SETTINGS.items():
        if launched.contains(k):
            continue
        try:
            spark.conf.set(k, v)
            applied.append(k)
        except Exception:  # a setting that can only be given at start-up
            continue
    return applied
