"""Order and item datasets shared by the reports. Unlike in the marts, duplicate IDs do not cause join fan-out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyhouse.models.staging import completed_orders, filter_items_with_id
from tallyhouse.operators.joins import skew_join, having_key


def purchases(orders: DataFrame, before: date | None = None) -> DataFrame:
    """Return completed orders with a non-null customer ID and date, optionally only those `before` a cutoff date."""
    date_filter = col("order_date") < before if before else isnotnull("order_date")
    return completed_orders(orders).filter(isnotnull("customer_id") & date_filter)


def get_sold_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the line items of completed orders."""
    return having_key(
        filter_items_with_id(items), completed_orders(orders).select("order_id")
    )


def get_sold_items_with_date(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the line items of completed orders with their order's earliest `order_date`, excluding undated orders."""
    order_dates = (
        completed_orders(orders)
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"))
    )
    return skew_join(
        filter_items_with_id(items),
        order_dates.filter("order_date IS NOT NULL"),
        "order_id",
    )


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return one category per product, choosing the first in code-point order if its rows conflict."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))
