"""Streaming jobs over order versions, which arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.numbers import as_double, sum_or_zero
from tallyhouse.models.staging import COMPLETED
from tallyhouse.operators.versions import latest_versions
from tallyhouse.schemas import BIGINT, DATE, ORDERS, STRING, TIMESTAMP, build_schema
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.newest import LatestVersionStore
from tallyhouse.streaming.runner import Batch, make_overwrite_change, start_job

_SALES_TOTALS_SCHEMA = build_schema(
    order_date=DATE,
    payment_method=STRING,
    orders=BIGINT,
    priced_orders=BIGINT,
    revenue=DecimalType(38, 4),
)
_ORDER_STATE_SCHEMA = StructType(
    [
        field
        for field in ORDERS.landing_schema
        if field.name not in ("customer_id", "shipping_address")
    ]
)


def live_orders(warehouse: Warehouse) -> LatestVersionStore:
    """Return the live orders store. Rows include landing metadata so that stale versions can be ignored."""
    schema = build_schema(ORDERS.base_schema, landing_id=BIGINT, landed_at=TIMESTAMP)
    return LatestVersionStore(warehouse, "live/orders", schema, ORDERS.key)


def counted_orders(warehouse: Warehouse) -> LatestVersionStore:
    """Return the state store holding the version of each order that `track_daily_sales` has aggregated."""
    return LatestVersionStore(
        warehouse, "state/counted_orders", _ORDER_STATE_SCHEMA, ORDERS.key
    )


def upsert_orders(
    warehouse: Warehouse, versions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each landed order into `live_orders`. Rows with a null ID are always appended."""
    order_store = live_orders(warehouse)
    stream_df = versions.withColumn(
        "batch_id", concat(lit("batch-"), utc_date("landed_at").cast("string"))
    )

    def process_batch(batch: Batch) -> None:
        batch.apply(order_store.adding(batch.rows))
        order_store.settle_if_due()

    return start_job("upsert_orders", stream_df, warehouse, process_batch, every)


def track_daily_sales(
    warehouse: Warehouse, versions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate sales by day and payment method, using only the latest version of each order.

    Each batch retracts the contributions of the versions it supersedes, so totals never need a full recompute.
    """
    totals_table = _sales_table(warehouse)
    state_store = counted_orders(warehouse)

    def process_batch(batch: Batch) -> None:
        previous_df = state_store.of_keys(batch.rows.select("order_id"))
        latest_df = latest_versions(previous_df.unionByName(batch.rows), "order_id")
        updated_totals_df = (
            totals_table.read()
            .unionByName(_compute_sales_deltas(previous_df, -1))
            .unionByName(_compute_sales_deltas(latest_df, 1))
            .groupBy("order_date", "payment_method")
            .agg(
                *(
                    sum_or_zero(name).alias(name)
                    for name in ("orders", "priced_orders", "revenue")
                )
            )
            .filter("orders > 0")
        )
        batch.apply(
            make_overwrite_change(totals_table, updated_totals_df),
            state_store.adding(batch.rows),
        )
        state_store.settle_if_due()

    stream_df = versions.filter("order_id IS NOT NULL").select(
        _ORDER_STATE_SCHEMA.names
    )
    return start_job("daily_sales", stream_df, warehouse, process_batch, every)


def daily_sales(warehouse: Warehouse) -> DataFrame:
    """Return the current output of `track_daily_sales`. Revenue is null for groups where no order has an amount."""
    revenue = when(col("priced_orders") > 0, as_double("revenue"))
    totals_df = (
        _sales_table(warehouse).read().withColumnRenamed("orders", "total_orders")
    )
    return totals_df.select(
        "order_date", "payment_method", "total_orders", revenue.alias("total_revenue")
    )


def _sales_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/daily_sales", _SALES_TOTALS_SCHEMA)


def _compute_sales_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return versions.filter(col("order_status") == COMPLETED).select(
        "order_date",
        "payment_method",
        lit(sign).alias("orders"),
        when(isnotnull("total_amount"), sign).alias("priced_orders"),
        (col("total_amount") * sign).alias("revenue"),
    )
