"""Queries that run the streaming jobs over the landing tables, the log and the archived files in `data_dir`.

Each query replays its full input in several rounds, stopping the job after each, and returns the job's final table.
Tables, checkpoints and the inbox are stored in `output_dir`. A rerun on the same directory processes only new input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.ingest.load import DeliveryRefusedError
from tallyhouse.schemas import FEEDS
from tallyhouse.sources.archive import archive_file_name, restore_files
from tallyhouse.sources.deliveries import CSV
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import Warehouse, input_path
from tallyhouse.streaming import alerts, customers, files, items, orders
from tallyhouse.streaming.jobs import STREAMING_JOBS
from tallyhouse.streaming.replay import replay_files, replay_tables


def _replay(name: str, warehouse: Warehouse, data_dir: str) -> Warehouse:
    job = STREAMING_JOBS[name]
    input_dfs = [read_input(warehouse.spark, data_dir, table) for table in job.reads]
    replay_tables(
        warehouse.folder / f"inbox/{name}",
        input_dfs,
        partial(job.follow_paths, warehouse),
    )
    return warehouse


def _replay_deliveries(
    start_queries: Callable, warehouse: Warehouse, data_dir: str
) -> None:
    inbox = warehouse.folder / "inbox/deliveries"
    archive_df = read_input(warehouse.spark, data_dir, "stage_lines")
    with restore_files(archive_df.filter(col("file_format") == CSV)) as restored_dir:
        replay_files(inbox, restored_dir, partial(start_queries, warehouse, inbox))


def stream_files_to_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming CSV files into the four base tables, writing only new or changed rows, and return all rows."""
    warehouse = Warehouse(spark, output_dir).adopt_base_tables(data_dir)
    _replay_deliveries(files.merge_deliveries, warehouse, data_dir)
    if rejections := files.describe_rejected_deliveries(warehouse):
        raise DeliveryRefusedError("; ".join(rejections))
    base_dfs = (
        warehouse.base(feed).read().withColumn("feed", lit(feed.name)) for feed in FEEDS
    )
    columns = dict.fromkeys(name for feed in FEEDS for name in feed.columns)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), base_dfs
    ).select("feed", *columns, "batch_id")


def stream_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV file exactly once into its feed's landing table and return per-file load statistics."""
    warehouse = Warehouse(spark, output_dir)
    _replay_deliveries(files.watch_deliveries, warehouse, data_dir)
    return (
        files.read_loaded_files(warehouse)
        .groupBy(archive_file_name("file_name").alias("file_name"), "feed", "drop_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("loaded", "rejected", "null_keys")),
            F.min("min_key").alias("min_key"),
            F.max("max_key").alias("max_key"),
        )
    )


def stream_orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each order into the orders table, handling out-of-order arrivals."""
    warehouse = Warehouse(spark, output_dir)
    orders.live_orders(warehouse).settled.adopt(input_path(data_dir, "shop_orders"))
    return (
        orders.live_orders(_replay("orders", warehouse, data_dir))
        .read()
        .drop("landed_at")
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by day and payment method, adjusting the totals when orders are updated or returned."""
    return orders.daily_sales(
        _replay("daily_sales", Warehouse(spark, output_dir), data_dir)
    )


def stream_customer_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the customer stream, emitting each distinct record once even if the source resends it."""
    warehouse = _replay("distinct_customers", Warehouse(spark, output_dir), data_dir)
    return customers.distinct_customers_table(warehouse).read()


def stream_order_item_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the item and order streams, and report items whose order did not land within a day."""
    return items.item_matches(
        _replay("item_matches", Warehouse(spark, output_dir), data_dir)
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor item data quality by hour and alert when too many items fail the staging checks."""
    warehouse = _replay("hourly_item_quality", Warehouse(spark, output_dir), data_dir)
    return items.hourly_quality_table(warehouse).read()


def stream_run_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the stream of logged failures into one alert per incident."""
    warehouse = _replay("run_alerts", Warehouse(spark, output_dir), data_dir)
    return alerts.alerts_table(warehouse).read()
