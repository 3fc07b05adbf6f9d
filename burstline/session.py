"""Session settings the jobs are tuned for."""

from __future__ import annotations


def recommended_conf() -> dict[str, str]:
    """Settings for an application running burstline jobs.

    Adaptive execution coalesces small shuffle partitions, splits skewed ones
    and rebalances table writes. RocksDB keeps streaming state off the heap, and
    the UTC session time zone only affects how timestamps display.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
