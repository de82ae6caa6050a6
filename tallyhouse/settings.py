"""The default reporting date and the tuning settings read from the Spark session config."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

# As-of date for queries that do not specify one. Reports never read the system clock.
DEFAULT_AS_OF = date(2025, 7, 1)


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with a default. Settings affect how work is distributed, never the results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum number of rows per slice when splitting an ordered group.
MIN_SLICE_ROWS = Setting("spark.tallyhouse.minSliceRows", 100_000)

# Number of independent Spark jobs (models, feeds) submitted concurrently.
CONCURRENT_JOBS = Setting("spark.tallyhouse.concurrentJobs", 8)

# Approximate maximum bytes of file or shuffle input per task when building a model.
TASK_BYTES = Setting("spark.tallyhouse.taskBytes", 16 << 20)

# Approximate maximum purchases per customer block. One task holds a whole block while learning preferences.
BLOCK_PURCHASES = Setting("spark.tallyhouse.blockPurchases", 1 << 24)
