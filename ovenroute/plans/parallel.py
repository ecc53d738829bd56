"""Submit independent Spark jobs concurrently, so that small jobs do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 6


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run the jobs in threads and return the results in order. If one fails, the rest still finish.

    Jobs inherit the caller's job group and scheduler pool, so they can be cancelled with the group.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
