"""Concurrency helpers for improving executor utilisation."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


class locked_cached_property(cached_property):
    """A thread-safe cached property. The first caller computes the value while other threads block."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the task count for a step that is far more expensive than its input size suggests."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent `steps` in a thread pool and return their results in order.

    Small queries and iterative fits, which run many short Spark jobs, leave most executors idle and so benefit from
    running concurrently. Threads inherit the caller's job group and tags, which can be used for cancellation. If a
    step fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item using `run_concurrently` and return the results in order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
