"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item], limit: int = 12
) -> dict[Item, Result]:
    """Run ``job(item)`` for every item, at most ``limit`` at a time, in the caller's job group and context.

    On failure, pending jobs are cancelled, running jobs are allowed to finish, and the error is re-raised.
    """
    items = list(items)
    if min(limit, len(items)) <= 1:
        return {item: job(item) for item in items}
    spark = SparkSession.active()
    with ThreadPoolExecutor(limit) as pool:
        # Wrap once per item so that every thread gets its own copy of the caller's Spark local properties.
        jobs = {item: inheritable_thread_target(spark)(job) for item in items}
        futures = {
            item: pool.submit(copy_context().run, jobs[item], item) for item in items
        }
        wait(futures.values(), return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return {item: future.result() for item, future in futures.items()}
