"""Run independent Spark jobs concurrently from driver threads."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

Task = TypeVar("Task")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Task], Result],
    tasks: Sequence[Task],
    max_workers: int = CONCURRENT_JOBS,
) -> dict[Task, Result]:
    """Apply ``func`` to each task in a thread pool, raising any failure after all tasks finish."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), task) for task in tasks
        ]
    return {task: future.result() for task, future in zip(tasks, futures)}


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run the callables with :func:`map_concurrently` and return their results in input order."""
    return list(
        map_concurrently(
            spark, lambda index: funcs[index](), range(len(funcs))
        ).values()
    )
