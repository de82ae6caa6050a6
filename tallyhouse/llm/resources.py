"""Limit executor memory and disk usage when several operators run in one application. Results are unaffected."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import java_method, lit

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size.

    The JVM and the Python worker each hold several off-heap copies of a batch and retain that memory afterwards.
    The setting is not restored, because operator results are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4m")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it.

    Use this for steps that each write to a table. Otherwise their shuffle files accumulate until garbage collection.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def release_executor_memory(spark: SparkSession) -> None:
    """Request executor GC to release heap allocated during large shuffles, freeing memory for Python workers.

    Without memory pressure, a JVM retains its whole heap. This runs one GC task per core, with placement left to Spark.
    """
    n_cores = spark.sparkContext.defaultParallelism
    gc_call = java_method(lit("java.lang.System"), lit("gc"))
    spark.range(n_cores, numPartitions=n_cores).select(gc_call).write.format(
        "noop"
    ).mode("append").save()
