"""Run independent Spark actions concurrently so that small stages can share the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from statistics import median_low

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run actions in threads that inherit the caller's job group and tags. Return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory that executors can use for caching."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    memory_sizes = [
        executor.totalOnHeapStorageMemory() for executor in executor_infos
    ] or [0]
    # All executors are the same size. The list includes the driver, which runs tasks only if it is the sole entry.
    return median_low(memory_sizes) * max(1, len(memory_sizes) - 1)
