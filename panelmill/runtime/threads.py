"""Concurrent submission of independent Spark jobs, so that one job's stragglers don't leave the cluster idle."""

import functools
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run jobs concurrently in the caller's job group. Return their results in order, or raise the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def computed_once(method: Callable) -> property:
    """Create a thread-safe ``cached_property``: concurrent callers wait for a single computation."""
    lock_attr = f"_{method.__name__}_lock"
    value_attr = f"_{method.__name__}_value"

    @functools.wraps(method)
    def getter(self):
        with vars(self).setdefault(lock_attr, threading.Lock()):
            if value_attr not in vars(self):
                vars(self)[value_attr] = method(self)
            return vars(self)[value_attr]

    return property(getter)
