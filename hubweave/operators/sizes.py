"""Estimate a DataFrame's input size from plan statistics, without running a job.

PySpark has no public API for this, so all calls into Spark's planner are isolated in this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark reports about 2**63 bytes for a source of unknown size.
UNKNOWN_SIZE = 2**62


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the sources that `df` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within Spark's broadcast threshold."""
    return input_bytes(df) <= _broadcast_threshold(df)


def is_statically_broadcastable(df: DataFrame) -> bool:
    """Return whether both the input size and the plan-time estimate fit the broadcast threshold."""
    if not is_small(df):
        return False
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _broadcast_threshold(df)


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
