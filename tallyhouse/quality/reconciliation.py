"""Reconcile totals across marts built from the same orders."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tallyhouse.functions.numbers import as_double, decimal_amount, sum_or_zero

# Revenue column of each mart that aggregates all orders.
REVENUE_COLUMNS = {
    "monthly_sales_summary": "total_spent",
    "payment_method_analysis": "total_revenue",
    "customer_order_summary": "total_spent",
    "geographical_performance": "total_revenue",
    "customer_metrics": "total_spent",
}

# These marts count an order once per matching staged customer row, so the join can drop or duplicate orders.
_JOINED_TO_CUSTOMERS = ("geographical_performance", "customer_metrics")

_DIFFERENCE_COLUMN_TYPES = {
    "dropped_orders": "long",
    "dropped_revenue": "double",
    "repeated_orders": "long",
    "repeated_revenue": "double",
}


def reconcile_marts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile each mart's order count and revenue against the staged orders.

    Orders with no matching customer are reported as `dropped`, and join fan-out from duplicate customers as
    `repeated`. Any remaining difference is `unexplained` and means the mart is stale or incorrect.
    """
    staged = _staged_totals(relations["stg_orders"], relations["stg_customers"])

    def reconcile_mart(model: str, revenue_column: str) -> DataFrame:
        adjustments = {
            name: lit(staged[name] if model in _JOINED_TO_CUSTOMERS else 0)
            for name in _DIFFERENCE_COLUMN_TYPES
        }
        orders = sum_or_zero("total_orders")
        revenue = sum_or_zero(decimal_amount(revenue_column))
        expected_orders = (
            lit(staged.orders)
            - adjustments["dropped_orders"]
            + adjustments["repeated_orders"]
        )
        expected_revenue = (
            lit(staged.revenue)
            - adjustments["dropped_revenue"]
            + adjustments["repeated_revenue"]
        )
        return relations[model].agg(
            lit(model).alias("model"),
            orders.alias("total_orders"),
            as_double(revenue).alias("total_revenue"),
            *(
                adjustments[name].cast(data_type).alias(name)
                for name, data_type in _DIFFERENCE_COLUMN_TYPES.items()
            ),
            (orders - expected_orders).alias("unexplained_orders"),
            as_double(revenue - expected_revenue).alias("unexplained_revenue"),
        )

    return reduce(
        DataFrame.unionByName,
        (reconcile_mart(*mart) for mart in REVENUE_COLUMNS.items()),
    )


def _staged_totals(orders: DataFrame, customers: DataFrame) -> Row:
    """Return the staged order count and revenue, and how much of each a join to customers drops or duplicates."""
    customer_totals = orders.groupBy("customer_id").agg(
        count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    duplicate_counts = customers.groupBy("customer_id").agg(
        (count("*") - 1).alias("extra_rows")
    )
    agg_exprs = []
    for measure in ("orders", "revenue"):
        agg_exprs += [
            sum_or_zero(measure).alias(measure),
            sum_or_zero(when(isnull("extra_rows"), col(measure))).alias(
                f"dropped_{measure}"
            ),
            sum_or_zero(col(measure) * col("extra_rows")).alias(f"repeated_{measure}"),
        ]
    return (
        customer_totals.join(duplicate_counts, "customer_id", "left")
        .agg(*agg_exprs)
        .first()
    )
