"""Registry of the streaming jobs that consume landed rows, and the input tables each one reads."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.sources.warehouse import Warehouse, input_path
from tallyhouse.streaming import alerts, customers, items, orders

# State that grows with the data is stored in RocksDB instead of on the executor heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
LARGE_STATE_CONF = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}

# For state bounded by the time range. Use few partitions, as every batch opens and commits a state store for each.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class StreamingJob:
    """A job whose `start` takes a warehouse and one stream per table in `reads`. `settings` tunes its Spark config."""

    start: Callable[..., StreamingQuery]
    reads: tuple[str, ...]
    settings: Mapping[str, str] = field(default_factory=dict)

    def follow(
        self, warehouse: Warehouse, data_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the job on the input table folders under `data_dir`, to which a loader keeps adding Parquet files."""
        return self.follow_paths(
            warehouse, [input_path(data_dir, name) for name in self.reads], every
        )

    def follow_paths(
        self, warehouse: Warehouse, paths: list[str], every: str | None = None
    ) -> StreamingQuery:
        session = _create_isolated_session(warehouse.spark, self.settings)
        streams = (
            session.readStream.schema(INPUT_TABLES[name]).parquet(path)
            for name, path in zip(self.reads, paths)
        )
        return self.start(warehouse, *streams, every=every)


def _create_isolated_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of `spark` plus `conf_overrides`, which must not leak to other threads."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **conf_overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


# Each job is named after the table that it maintains under `live/`.
STREAMING_JOBS = {
    "orders": StreamingJob(orders.upsert_orders, ("orders_raw",)),
    "daily_sales": StreamingJob(orders.track_daily_sales, ("orders_raw",)),
    "distinct_customers": StreamingJob(
        customers.deduplicate_customers, ("customers_raw",), LARGE_STATE_CONF
    ),
    "item_matches": StreamingJob(
        items.match_items_to_orders, ("order_items_raw", "orders_raw")
    ),
    "hourly_item_quality": StreamingJob(
        items.monitor_quality, ("order_items_raw",), SMALL_STATE_CONF
    ),
    "run_alerts": StreamingJob(alerts.alert_on_failures, ("run_log",)),
}
