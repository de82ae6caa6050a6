"""Incrementally refresh marts between full builds.

`landing_df` holds every order version not yet merged into the warehouse's orders table. The latest version of an
order replaces each of its stored rows. Only the affected mart rows are recomputed, in a single commit, and the result
matches a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import as_double, sum_or_zero
from tallyhouse.models.customers import customer_order_summary
from tallyhouse.models.sales import monthly_sales_summary
from tallyhouse.models.staging import COMPLETED, completed_orders
from tallyhouse.operators.joins import skew_join, having_key, anti_join
from tallyhouse.operators.versions import LANDING_ORDER, latest_versions
from tallyhouse.schemas import DATE, ORDERS, build_schema
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

_SALE_COLUMNS = ["order_date", "customer_id", "total_amount"]


def refresh_monthly_sales(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Recompute the months that incoming orders move into, move out of or update; return all months with deltas."""
    spark = warehouse.spark
    orders_df = warehouse.base(ORDERS).read()
    mart = _get_or_build_mart(warehouse, monthly_sales_summary, orders_df)
    changes_df = _get_sale_changes(orders_df, landing_df)

    # Collects at most one row per month. Previously restated months are included in case their orders have reverted.
    deltas_df = _changes_by_month(changes_df)
    delta_rows = [row.asDict() for row in deltas_df.collect()]
    previously_restated = {
        iso_date and date.fromisoformat(iso_date)
        for iso_date in mart.note("restated") or ()
    }
    months = {row["month"] for row in delta_rows} | previously_restated
    if months:
        sales_df = _current_sales(orders_df, changes_df).filter(_in_months(months))
        keys_df = create_report_df(
            spark, ({"month": month} for month in months), build_schema(month=DATE)
        )
        staged = mart.draft_for_keys(keys_df, monthly_sales_summary(sales_df))
        staged.commit(
            {
                "restated": [
                    row["month"] and row["month"].isoformat() for row in delta_rows
                ]
            }
        )

    deltas_df = create_report_df(spark, delta_rows, deltas_df.schema).withColumnRenamed(
        "month", "changed_month"
    )
    return (
        mart.read()
        .join(deltas_df, expr("month <=> changed_month"), "full")
        .withColumn("month", coalesce("month", "changed_month"))
        .drop("changed_month")
        .fillna(
            0, ["total_orders", "unique_customers", "orders_change", "spent_change"]
        )
    )


def refresh_customer_orders(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Recompute the customers currently or previously linked to an incoming order, and return the full mart."""
    orders_df = warehouse.base(ORDERS).read()
    mart = _get_or_build_mart(warehouse, customer_order_summary, orders_df)
    changes_df = _get_sale_changes(orders_df, landing_df)

    old_keys_df = changes_df.filter("before IS NOT NULL").select("before.customer_id")
    keys_df = materialize(
        old_keys_df.union(
            completed_orders(landing_df).select("customer_id")
        ).distinct(),
        "customers",
    )
    sales_df = having_key(
        _current_sales(orders_df, changes_df), keys_df, nulls_match=True
    )
    mart.draft_for_keys(keys_df, customer_order_summary(sales_df)).commit()
    return mart.read()


def _get_or_build_mart(
    warehouse: Warehouse,
    model_fn: Callable[[DataFrame], DataFrame],
    orders_df: DataFrame,
) -> Table:
    """Return the mart's table, running a full build from the completed orders if it does not exist yet."""
    mart = warehouse.model(model_fn.__name__)
    if not mart.exists():
        mart.replace(model_fn(completed_orders(orders_df)))
    return mart


def _current_sales(orders_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the completed orders with the incoming changes applied."""
    unchanged_df = anti_join(completed_orders(orders_df), changes_df.select("order_id"))
    return unchanged_df.select(_SALE_COLUMNS).unionByName(
        changes_df.filter("after IS NOT NULL").select("after.*")
    )


def _get_sale_changes(orders_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Return `before` and `after` sale structs per updated or inserted order row; each is null unless completed."""
    sale = when(col("order_status") == COMPLETED, struct(*_SALE_COLUMNS))
    latest_df = latest_versions(
        landing_df.select("order_id", *LANDING_ORDER, sale.alias("after")), "order_id"
    )
    latest_df = materialize(latest_df.drop(*LANDING_ORDER), "latest-orders")
    updates_df = skew_join(
        orders_df.select("order_id", sale.alias("before")), latest_df, "order_id"
    )
    updates_df = materialize(updates_df, "overwritten-orders")
    return updates_df.unionByName(
        anti_join(latest_df, updates_df.select("order_id")), allowMissingColumns=True
    )


def _changes_by_month(changes_df: DataFrame) -> DataFrame:
    """Aggregate the `before` and `after` sales into order count and spend deltas per affected month."""
    signed_df = changes_df.filter("NOT before <=> after").selectExpr(
        "stack(2, -1, before, 1, after) AS (sign, sale)"
    )
    return (
        signed_df.filter("sale IS NOT NULL")
        .groupBy(month_start("sale.order_date").alias("month"))
        .agg(
            F.sum("sign").alias("orders_change"),
            as_double(sum_or_zero(expr("sign * sale.total_amount"))).alias(
                "spent_change"
            ),
        )
    )


def _in_months(months: Collection[date | None]) -> Column:
    """Build an `order_date` predicate for `months`. Its lower bound lets the scan skip files of older orders."""
    # Use strings: PySpark cannot create date literals before the year 1000, which are common as placeholders.
    iso_months = sorted(month.isoformat() for month in months if month)
    predicate = lit(False)
    if iso_months:
        predicate = (col("order_date") >= to_date(lit(iso_months[0]))) & month_start(
            "order_date"
        ).cast("string").isin(iso_months)
    return predicate | isnull("order_date") if None in months else predicate
