"""Run independent Spark actions concurrently, as Spark ML's `CrossValidator` does."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply `action` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group and scheduler pool. `max_workers` defaults to one thread per item.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max_workers or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
