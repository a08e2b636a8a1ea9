"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from typing import TypeVar

from pyspark import InheritableThread
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run ``steps`` concurrently, so small stages do not leave executors idle, and return their results in order.

    Waits for all steps to finish before raising any exception. Steps inherit the caller's job group and tags.
    """

    def run_step(step: Callable[[], T], future: Future[T]) -> None:
        try:
            future.set_result(step())
        except BaseException as error:
            future.set_exception(error)

    futures: list[Future[T]] = [Future() for _ in steps]
    threads = [
        InheritableThread(run_step, args=args, session=spark)
        for args in zip(steps, futures)
    ]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return [future.result(timeout=0) for future in futures]
