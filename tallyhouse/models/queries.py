"""Build and publish a single model directly from the base tables in `data_dir`.

Staging models are registered as session-scoped temporary views. Other models atomically overwrite their table in
`output_dir`, which is then read back and returned. Use `plans.build` to build and test several models together.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import customers, staging
from tallyhouse.models.project import (
    MODELS,
    RunContext,
    derive_models,
    get_upstream_feeds,
)
from tallyhouse.settings import DEFAULT_AS_OF
from tallyhouse.sources.inputs import read_base_tables, read_input
from tallyhouse.sources.sizing import bounded_tasks
from tallyhouse.sources.warehouse import Warehouse


def publish_model(
    name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    tables = read_base_tables(spark, data_dir, get_upstream_feeds(name))
    with bounded_tasks(spark, tables.values()):
        df = derive_models([name], tables, RunContext(as_of))[name]
        if MODELS[name].is_view:
            df.createOrReplaceTempView(name)
            return spark.table(name)
        return (
            Warehouse(spark, output_dir)
            .model(name)
            .replace(df, {"as_of": str(as_of), "build": None})
        )


def stg_customers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Stage deduplicated customers with valid registration dates, adding name, email, age and completeness columns."""
    return publish_model("stg_customers", spark, data_dir, as_of=as_of)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage completed orders with a negative amount flag and date part columns."""
    return publish_model("stg_orders", spark, data_dir)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order items with gross, discount and net amounts, and flags for invalid quantities and prices."""
    return publish_model("stg_order_items", spark, data_dir)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product catalog with the column names used by the marts."""
    return publish_model("stg_products", spark, data_dir)


def int_customer_order_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish all staged customers joined to their completed orders and item totals."""
    return publish_model(
        "int_customer_order_summary", spark, data_dir, output_dir, as_of
    )


def customer_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish spend, order frequency, preferred payment method, value segment and lifecycle stage per buyer."""
    return publish_model("customer_metrics", spark, data_dir, output_dir, as_of)


def customers_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the customer directory: title-cased names, email domain, normalized gender, age and tenure in days."""
    return publish_model("customers_summary", spark, data_dir, output_dir, as_of)


def customer_order_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish order count, spend, average order value and first and last order dates per customer."""
    return publish_model("customer_order_summary", spark, data_dir, output_dir)


def customer_retention_churn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish new and retained customer counts per month, with the previous month's active customer count."""
    return publish_model("customer_retention_churn", spark, data_dir, output_dir)


def geographical_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish order count, revenue, average order value and distinct buyers per country and city."""
    return publish_model("geographical_performance", spark, data_dir, output_dir)


def monthly_sales_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish order count, revenue, average order value and distinct buyers per month."""
    return publish_model("monthly_sales_summary", spark, data_dir, output_dir)


def order_items_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish units, item revenue, discounts and distinct item count per day."""
    return publish_model("order_items_summary", spark, data_dir, output_dir)


def payment_method_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish order count and revenue per payment method."""
    return publish_model("payment_method_analysis", spark, data_dir, output_dir)


def products_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish units, gross and net revenue, discounts, order count and average price per product sold."""
    return publish_model("products_performance", spark, data_dir, output_dir)


def order_items_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item count, units, value and average discount per completed order, even for unmatched customers."""
    return customers.order_items_rollup(
        staging.completed_orders(read_input(spark, data_dir, "shop_orders")),
        staging.filter_items_with_id(read_input(spark, data_dir, "shop_order_items")),
    )


def preferred_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent payment method per customer id across completed orders."""
    return customers.preferred_payment(
        staging.completed_orders(read_input(spark, data_dir, "shop_orders"))
    )
