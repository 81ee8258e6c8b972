"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run `tasks` concurrently, so that small jobs can use the cores a large job leaves idle.

    Returns results in task order. A failing task does not cancel the others; the first error is
    raised after all tasks have finished. Tasks inherit the caller's job group and tags.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, _inherit_thread_properties(spark, task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def _inherit_thread_properties(
    spark: SparkSession, task: Callable[[], T]
) -> Callable[[], T]:
    return inheritable_thread_target(spark)(task)
