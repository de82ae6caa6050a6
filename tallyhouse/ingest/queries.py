"""Loads and change reports over the tables in `data_dir`.

The loads restore their files from the `stage_lines` archive and start from the `shop_` tables, which are never
modified: all output goes to `output_dir`. Rerunning a load with the same `output_dir` is idempotent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.concurrency import run_concurrently
from tallyhouse.ingest import changes, history, recovery
from tallyhouse.ingest.arrivals import compute_daily_volumes, summarize_late_arrivals
from tallyhouse.ingest.load import load_feed, raise_on_refusal
from tallyhouse.schemas import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from tallyhouse.sources.archive import filter_record_lines, restore_files
from tallyhouse.sources.deliveries import CSV, JSON
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.records import parse_csv, parse_json
from tallyhouse.sources.warehouse import Warehouse

_REJECT_COLUMNS = [
    "line_id",
    "file_name",
    "feed",
    "line_no",
    "line",
    "reason",
    "bad_column",
]


def _read_archived_lines(
    feed: Feed, file_format: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    archive_df = read_input(spark, data_dir, "stage_lines")
    return archive_df.filter(
        (col("feed") == feed.name) & (col("file_format") == file_format)
    )


def _read_base_and_landing(
    feed: Feed, spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, feed.base_table), read_input(
        spark, data_dir, feed.landing_table
    )


def _load(
    feed: Feed,
    file_format: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir).adopt_base_tables(data_dir, feed)
    with restore_files(
        _read_archived_lines(feed, file_format, spark, data_dir)
    ) as restored_dir:
        raise_on_refusal(load_feed(warehouse, restored_dir, feed, file_format).values())
    return warehouse.base(feed).read()


def load_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily order CSV files, one transaction per delivery, and return the table."""
    return _load(ORDERS, CSV, spark, data_dir, output_dir)


def load_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily order item CSV files, one transaction per delivery, and return the table."""
    return _load(ORDER_ITEMS, CSV, spark, data_dir, output_dir)


def load_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily customer CSV files, one transaction per delivery, and return the table."""
    return _load(CUSTOMERS, CSV, spark, data_dir, output_dir)


def load_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily product CSV files, one transaction per delivery, and return the table."""
    return _load(PRODUCTS, CSV, spark, data_dir, output_dir)


def load_orders_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily order JSON files, one transaction per delivery, and return the table."""
    return _load(ORDERS, JSON, spark, data_dir, output_dir)


def recover_rolled_back_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and reload the rolled-back CSV deliveries, and return the action taken for each record."""
    warehouse = Warehouse(spark, output_dir)

    def load_and_recover(feed: Feed) -> DataFrame:
        _load(feed, CSV, spark, data_dir, str(warehouse.folder))
        recovery.recover_feed(
            warehouse, feed, _read_archived_lines(feed, CSV, spark, data_dir)
        )
        return recovery.read_recovered_records(warehouse, feed)

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, load_and_recover, FEEDS)
    )


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV records from the archive for repair, with their location and rejection reason."""
    parsed_dfs = (
        parse_csv(
            filter_record_lines(_read_archived_lines(feed, CSV, spark, data_dir)), feed
        )
        for feed in FEEDS
    )
    records_df = reduce(
        DataFrame.unionByName, (df.select(_REJECT_COLUMNS) for df in parsed_dfs)
    )
    return (
        Warehouse(spark, output_dir)
        .table("quarantine/csv_rejects")
        .replace(records_df.filter("reason IS NOT NULL"))
    )


def json_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed JSON orders from the archive for repair, with their location and rejection reason."""
    parsed_df = parse_json(
        filter_record_lines(_read_archived_lines(ORDERS, JSON, spark, data_dir)), ORDERS
    )
    rejects_df = parsed_df.select(_REJECT_COLUMNS).filter("reason IS NOT NULL")
    return (
        Warehouse(spark, output_dir)
        .table("quarantine/json_rejects")
        .replace(rejects_df)
    )


def upsert_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ambiguous merge keys: those that exist in the base table and are duplicated in a day's landed rows."""

    def find_conflicts(feed: Feed) -> DataFrame:
        return changes.find_ambiguous_updates(
            feed, *_read_base_and_landing(feed, spark, data_dir)
        )

    return reduce(DataFrame.unionByName, run_concurrently(spark, find_conflicts, FEEDS))


def detect_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed orders that are new or changed since the previous day, with the columns that changed."""
    return changes.detect_daily_changes(
        ORDERS, *_read_base_and_landing(ORDERS, spark, data_dir)
    )


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed records per feed, column and day, to help detect a source that rewrites a column."""
    count_dfs = (
        changes.count_changes_by_column(
            feed, *_read_base_and_landing(feed, spark, data_dir)
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, count_dfs)


def merge_changed_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = "batch-landing",
) -> DataFrame:
    """Merge only new or modified order items and return the table. Unchanged rows keep their batch id."""
    table = (
        Warehouse(spark, output_dir)
        .adopt_base_tables(data_dir, ORDER_ITEMS)
        .base(ORDER_ITEMS)
    )
    changes.merge_changes(
        table,
        ORDER_ITEMS,
        read_input(spark, data_dir, ORDER_ITEMS.landing_table),
        batch_id,
    )
    return table.read()


def customer_history_scd2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of customer details, with version numbers and validity intervals."""
    base_df, landing_df = _read_base_and_landing(CUSTOMERS, spark, data_dir)
    return history.write_scd2_history(
        Warehouse(spark, output_dir), CUSTOMERS, base_df, landing_df
    )


def product_history_scd2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of products and their prices, with version numbers and validity intervals."""
    base_df, landing_df = _read_base_and_landing(PRODUCTS, spark, data_dir)
    return history.write_scd2_history(
        Warehouse(spark, output_dir), PRODUCTS, base_df, landing_df
    )


def item_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price charged for each landed item alongside the list price in effect when it landed."""
    base_df, landing_df = _read_base_and_landing(PRODUCTS, spark, data_dir)
    return history.join_prices_as_of(
        read_input(spark, data_dir, ORDER_ITEMS.landing_table), landing_df, base_df
    )


def feed_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily landed row counts per feed, flagging days with no data or anomalous volume."""
    return compute_daily_volumes(
        {feed: read_input(spark, data_dir, feed.landing_table) for feed in FEEDS}
    )


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delay of new orders and the revenue they add to previously reported months."""
    return summarize_late_arrivals(*_read_base_and_landing(ORDERS, spark, data_dir))
