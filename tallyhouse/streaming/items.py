"""Streaming jobs for order items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import MICROS_PER_HOUR
from tallyhouse.functions.money import net_amount
from tallyhouse.functions.numbers import as_double
from tallyhouse.operators.joins import having_key, anti_join, range_join
from tallyhouse.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, build_schema
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    RETAINED_VERSIONS,
    Batch,
    make_append_change,
    start_job,
)

_MATCH_SCHEMA = build_schema(
    item_landing_id=BIGINT,
    order_landing_id=BIGINT,
    order_item_id=BIGINT,
    order_id=BIGINT,
    net_amount=DOUBLE,
    customer_id=BIGINT,
    order_status=STRING,
)
_ITEM_COLUMNS = ["order_id", "micros", "item_landing_id", "order_item_id", "net_amount"]
_ORDER_COLUMNS = [
    "order_id",
    "micros",
    "order_landing_id",
    "customer_id",
    "order_status",
]

# Conditions under which an incoming item fails the staging checks.
_DEFECT_CONDITIONS = {
    "null_keys": "order_item_id IS NULL",
    "null_quantities": "quantity IS NULL",
    "invalid_quantities": "quantity NOT BETWEEN 1 AND 1000",
    "invalid_prices": "unit_price <= 0",
}
_HOURLY_QUALITY_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    **dict.fromkeys(["item_rows", *_DEFECT_CONDITIONS, "bad_rows"], BIGINT),
    alert=BOOLEAN,
)


def match_items_to_orders(
    warehouse: Warehouse,
    items: DataFrame,
    orders: DataFrame,
    within_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Join each item to versions of its order that landed within `within_hours`, appending to `live/item_matches`.

    Either side may arrive arbitrarily late, so all arrivals are stored in a table partitioned by day. Each batch
    reads only the days in its join range, filtered to its own order IDs. Unlike a stream-stream join, this can
    spread a skewed order ID across many tasks.
    """
    matches = _matches_table(warehouse)
    arrivals = arrivals_table(warehouse)
    tolerance_micros = within_hours * MICROS_PER_HOUR
    micros = unix_micros("landed_at")
    items = items.withColumns({"micros": micros, "net_amount": as_double(net_amount())})
    items = items.withColumnRenamed("landing_id", "item_landing_id").select(
        _ITEM_COLUMNS
    )
    orders = orders.filter("order_id IS NOT NULL").withColumn("micros", micros)
    orders = orders.withColumnRenamed("landing_id", "order_landing_id").select(
        _ORDER_COLUMNS
    )
    stream_df = items.unionByName(orders, allowMissingColumns=True).withColumn(
        "day", _epoch_day(col("micros"))
    )

    def join_items_to_orders(
        item_source_df: DataFrame, order_source_df: DataFrame
    ) -> DataFrame:
        items_df = item_source_df.filter("item_landing_id IS NOT NULL").select(
            _ITEM_COLUMNS
        )
        orders_df = order_source_df.filter("order_landing_id IS NOT NULL").select(
            _ORDER_COLUMNS
        )
        return range_join(items_df, orders_df, "order_id", "micros", tolerance_micros)

    def process_batch(batch: Batch) -> None:
        batch_df = batch.rows
        stored_df = find_candidate_arrivals(arrivals, batch_df, tolerance_micros)
        matched_df = join_items_to_orders(stored_df, batch_df).unionByName(
            join_items_to_orders(batch_df, stored_df.unionByName(batch_df))
        )
        batch.apply(
            make_append_change(matches, matched_df),
            make_append_change(arrivals, batch_df),
        )

    return start_job("item_matches", stream_df, warehouse, process_batch, every)


def find_candidate_arrivals(
    arrivals: Table, batch_df: DataFrame, reach: int
) -> DataFrame:
    """Return stored arrivals with an order ID in `batch_df`, from the days within `reach` microseconds of its rows."""
    day_col = explode(
        sequence(_epoch_day(col("micros") - reach), _epoch_day(col("micros") + reach))
    )
    # Safe to collect: there is at most one row per calendar day.
    candidate_days = [day for (day,) in batch_df.select(day_col).distinct().collect()]
    return having_key(arrivals.with_keys(candidate_days), batch_df.select("order_id"))


def _epoch_day(micros: Column) -> Column:
    return call_function("div", micros, lit(24 * MICROS_PER_HOUR))


def item_matches(warehouse: Warehouse) -> DataFrame:
    """Return the item-order matches so far, plus the unmatched items with null order columns."""
    matched_df = _matches_table(warehouse).read()
    items_df = (
        arrivals_table(warehouse)
        .read()
        .filter("item_landing_id IS NOT NULL")
        .select(_MATCH_SCHEMA.names)
    )
    return matched_df.unionByName(
        anti_join(items_df, matched_df.select("item_landing_id"))
    )


def _matches_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/item_matches", _MATCH_SCHEMA)


def arrivals_table(warehouse: Warehouse) -> Table:
    schema = build_schema(_MATCH_SCHEMA, micros=BIGINT, day=BIGINT)
    return Table(
        warehouse.folder / "state/item_and_order_arrivals",
        schema,
        "day",
        file_per_key=True,
    )


def hourly_quality_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/hourly_item_quality", _HOURLY_QUALITY_SCHEMA)


def monitor_quality(
    warehouse: Warehouse,
    items: DataFrame,
    alert_percent: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of invalid items per UTC hour, flagging hours where they exceed `alert_percent` of the rows.

    The state is only one row per hour, so all windows stay open for late data and each batch rewrites all of them.
    """
    table = hourly_quality_table(warehouse)
    hourly_df = (
        items.groupBy(window("landed_at", "1 hour"))
        .agg(
            count("*").alias("item_rows"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in _DEFECT_CONDITIONS.items()
            ),
            count_if(expr(" OR ".join(_DEFECT_CONDITIONS.values()))).alias("bad_rows"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn("alert", col("bad_rows") * 100 > col("item_rows") * alert_percent)
        .select(_HOURLY_QUALITY_SCHEMA.names)
    )

    def process_batch(batch: Batch) -> None:
        table.replace(batch.rows)
        table.drop_replaced(RETAINED_VERSIONS)

    return start_job(
        "item_quality", hourly_df, warehouse, process_batch, every, "complete"
    )
