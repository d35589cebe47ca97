"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 16

K = TypeVar("K")
V = TypeVar("V")


def run_together(
    spark: SparkSession,
    actions: Mapping[K, Callable[[], V]],
    at_once: int = MAX_THREADS,
) -> dict[K, V]:
    """Run the actions in a thread pool and return their results under the same keys.

    The threads inherit the caller's job group and tags, so cancelling those cancels the actions.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}


def run_all(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently with ``run_together`` and return results in argument order."""
    return list(run_together(spark, dict(enumerate(actions))).values())
