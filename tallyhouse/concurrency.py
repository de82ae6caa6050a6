"""Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallyhouse.settings import CONCURRENT_JOBS

Item = TypeVar("Item")
Result = TypeVar("Result")


class JobPool(ThreadPoolExecutor):
    """A thread pool whose jobs inherit the caller's job group and tags, so they can be cancelled by group or tag."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            max_workers=CONCURRENT_JOBS.of(spark), thread_name_prefix="tallyhouse"
        )
        self._spark = spark

    def submit(self, job, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on all items concurrently and return the results in input order."""
    with JobPool(spark) as pool:
        return list(pool.map(job, items))
