"""Run independent steps of a job concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_STEPS = 6


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently, so small ones can use cores left idle by large ones, and return results in order.

    Steps inherit the caller's job group and tags. Exceptions are raised only after all steps have finished.
    """
    return [future.result() for future in run_as_futures(spark, *steps)]


def run_as_futures(spark: SparkSession, *steps: Callable[[], Any]) -> list[Future]:
    """Like `run_concurrently`, but return each step's completed future so the caller can tell which one failed."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        return [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
