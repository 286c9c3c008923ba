"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS_SETTING = "spark.tablecraft.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 10


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Each fold, candidate or column needs a sequence of short Spark jobs. Running these concurrently
    keeps executors busy between stages. Threads inherit the caller's job group and scheduler pool.
    On failure or interrupt, items that have not started are cancelled.
    """
    max_workers = int(
        spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap per item so that each thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class ResourceLimiter:
    """A weighted semaphore that limits concurrent use of a resource, such as driver memory."""

    def __init__(self) -> None:
        self._in_use = 0
        self._changed = threading.Condition()

    @contextmanager
    def reserve(self, amount: int, limit: int) -> Iterator[None]:
        """Block until ``amount`` fits within ``limit``. An oversized request runs exclusively."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._in_use or self._in_use + amount <= limit
            )
            self._in_use += amount
        try:
            yield
        finally:
            with self._changed:
                self._in_use -= amount
                self._changed.notify_all()
