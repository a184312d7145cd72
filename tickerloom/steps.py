"""Concurrent execution and failure isolation for independent job steps."""

import logging
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 12


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run the steps concurrently in the caller's Spark job group and return their results by name."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def attempt(description: str, step: Callable[..., Result], *args) -> Result | None:
    """Run an optional step. On failure, log the exception and return None."""
    try:
        return step(*args)
    except Exception:
        log.exception("Could not %s; going on with the other steps.", description)
        return None
