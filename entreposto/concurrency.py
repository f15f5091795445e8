"""Submitting independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` at the same time, so that one's stragglers do not idle the cluster.

    Returns their results in order. If any fails, its error is raised once all have ended.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        # Each thread gets its own copy of the caller's context, in Python and in Spark.
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [step.result() for step in running]


def shared_property(compute: Callable[[Any], Any]) -> property:
    """A property that is computed once, however many threads ask. They share its error too."""

    @wraps(compute)
    def get(instance: Any) -> Any:
        attempt = Future()
        outcome = vars(instance).setdefault(f"_{compute.__name__}_outcome", attempt)
        if outcome is attempt:
            try:
                outcome.set_result(compute(instance))
            except BaseException as error:
                outcome.set_exception(error)
        return outcome.result()

    return property(get)
