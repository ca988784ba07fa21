"""Submit independent Spark actions concurrently, so that short ones overlap with long-running ones."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def start[T](spark: SparkSession, action: Callable[[], T]) -> Future[T]:
    """Run the action in a separate thread that inherits the caller's job group."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently and return their results in order. All run to completion, even if one fails."""
    futures = [start(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
