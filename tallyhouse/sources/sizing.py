"""Size Spark tasks based on the size of their input tables. This never affects results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import FORCE_SKEW_SPLIT
from tallyhouse.settings import TASK_BYTES

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_GROWTH = 2


def stored_bytes(scanned: DataFrame) -> int:
    """Return the total size in bytes of a scan's input files, based on Spark's file listing."""
    return int(str(scanned._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def bounded_tasks(spark: SparkSession, tables: Iterable[DataFrame]) -> Iterator[None]:
    """Temporarily cap partition sizes so that larger `tables` get more tasks rather than larger ones.

    Session settings that already produce smaller partitions are preserved.

    Spark sizes tasks by compressed bytes, up to a fixed number of shuffle partitions. IDs and amounts take 10-20x
    that space in sorts and hash tables. Joins also preserve their partitioning here, which avoids extra shuffles.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    max_task_bytes = TASK_BYTES.of(spark)
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_ADVISORY_PARTITION_BYTES_KEY)
        )
    )
    num_partitions = sum(map(stored_bytes, tables)) * _SHUFFLE_GROWTH // max_task_bytes
    overrides = {
        _MAX_PARTITION_BYTES_KEY: min(
            sql_conf.filesMaxPartitionBytes(), max_task_bytes
        ),
        _ADVISORY_PARTITION_BYTES_KEY: min(advisory_bytes, max_task_bytes),
        _INITIAL_PARTITIONS_KEY: max(sql_conf.numShufflePartitions(), num_partitions),
        FORCE_SKEW_SPLIT: "true",
    }
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
