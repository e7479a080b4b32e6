"""Submit independent Spark jobs concurrently, so that small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


class OnceCache:
    """Thread-safe cache that computes the value for each key only once."""

    def __init__(self) -> None:
        self._built: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, Lock] = {}

    def get(self, key: Hashable, factory: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, Lock()):
            if key not in self._built:
                self._built[key] = factory()
            return self._built[key]


def try_map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Future[Result]]:
    """Run ``func`` on every item and return the completed futures, including failed ones.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        return {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Map every item to ``func(item)``, raising the first failure after all calls complete."""
    futures = try_map_concurrently(spark, func, items, max_workers)
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run the callables concurrently and return their results in input order."""
    return list(
        map_concurrently(
            spark, lambda index: funcs[index](), range(len(funcs))
        ).values()
    )
