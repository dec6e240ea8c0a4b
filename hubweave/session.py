"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect job results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs hundreds of distinct stages; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Write row counts arrive as listener events, which are dropped if the queue fills up.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


class SimulatedCrash(BaseException):
    """Simulates a killed process for fault injection, bypassing the job's error handling."""


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the jobs. If `master` is omitted, `spark-submit` sets it."""
    builder = SparkSession.builder.appName("hubweave")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, so cancellation propagates."""

    def __init__(self, spark: SparkSession, threads: int = MAX_CONCURRENT_JOBS):
        super().__init__(max_workers=threads)
        self._spark = spark

    def submit[T](self, job: Callable[..., T], /, *args, **kwargs) -> Future[T]:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )


def run_in_parallel[T](spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle."""
    with JobPool(spark) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [future.result() for future in futures]
