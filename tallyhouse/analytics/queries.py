"""Dashboard and marketing reports on the base tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, estimates, products, retention, sales
from tallyhouse.models.project import RunContext, derive_models, get_upstream_feeds
from tallyhouse.operators.sketches import heavy_hitters
from tallyhouse.settings import DEFAULT_AS_OF
from tallyhouse.sources.inputs import read_base_tables, read_input
from tallyhouse.sources.warehouse import Warehouse


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "shop_orders")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "shop_order_items")


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "shop_customers")


def monthly_churn(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new, churned and reactivated customers per month. Churn means three months without an order."""
    return retention.compute_monthly_churn(_orders(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per customer by first-order cohort and months since that order."""
    return retention.compute_cohort_retention(_orders(spark, data_dir))


def lifecycle_transitions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count customers who moved between lifecycle stages, or stayed in the same one, in each past month."""
    return retention.compute_lifecycle_transitions(_orders(spark, data_dir), as_of)


def customer_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and cancellation metrics per customer; the customer mart covers only completed orders."""
    return customers.compute_return_rates(_orders(spark, data_dir))


def segment_lifecycle_matrix(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize marketing audience size and spend by country, value segment and lifecycle stage."""
    base_tables = read_base_tables(
        spark, data_dir, get_upstream_feeds("customer_metrics")
    )
    return customers.summarize_audiences(
        derive_models(["customer_metrics"], base_tables, RunContext(as_of))[
            "customer_metrics"
        ]
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, relative to other buyers."""
    return customers.compute_rfm_scores(_orders(spark, data_dir), as_of)


def demographic_sales(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate customers, buyers and revenue by age band and normalized gender."""
    return customers.aggregate_sales_by_demographic(
        _customers(spark, data_dir), _orders(spark, data_dir), as_of
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs by person, matching on email or on full name and date of birth."""
    return customers.resolve_customer_identities(_customers(spark, data_dir))


def monthly_metrics_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, buyers, units, return rate, growth and year-to-date revenue per month."""
    return sales.build_monthly_dashboard(
        _orders(spark, data_dir), _items(spark, data_dir)
    )


def daily_sales_trend(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build a gap-filled daily sales series with moving averages and weekly active buyers."""
    return sales.compute_daily_trend(_orders(spark, data_dir), as_of)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and buyers by month, country and payment method, with all subtotals."""
    return sales.build_sales_cube(_orders(spark, data_dir), _customers(spark, data_dir))


def product_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product revenue with discounts applied as rates; the product mart subtracts them as amounts."""
    return products.net_revenue(_items(spark, data_dir), _orders(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by net revenue for each month and category."""
    catalog = read_input(spark, data_dir, "shop_products")
    return products.rank_products_by_category(
        _items(spark, data_dir), _orders(spark, data_dir), catalog
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by net revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(
        _items(spark, data_dir), _orders(spark, data_dir)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in orders, with confidence and lift, for cross-selling."""
    return products.find_product_pairs(
        _items(spark, data_dir), _orders(spark, data_dir)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as candidates for bundles."""
    return products.frequent_sets(_items(spark, data_dir), _orders(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers over rolling 30-, 90- and 365-day windows from stored daily sketches."""
    table = Warehouse(spark, output_dir).table("sketches/daily_buyers")
    return estimates.estimate_active_buyers(
        table.replace(estimates.build_daily_buyer_sketches(_orders(spark, data_dir)))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and payment method."""
    return estimates.estimate_order_value_quantiles(_orders(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products (at least 0.2% of item rows), which skew joins, without counting every product."""
    return heavy_hitters(
        _items(spark, data_dir), "product_id", min_share=0.002, max_error=0.0004
    )
