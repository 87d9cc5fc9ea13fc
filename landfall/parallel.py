"""Run independent Spark jobs concurrently, so that small tables don't wait for large ones."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16


def run_in_parallel[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    Worker threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
