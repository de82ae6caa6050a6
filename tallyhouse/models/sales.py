"""Sales marts by period, location, payment method and product. Input DataFrames are staging views.

Duplicate order or customer ids cause join fan-out. The duplicate count is used as a weight instead, which gives
the same totals without the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    expr,
    shiftright,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import (
    discount_points,
    from_points,
    gross_points,
    rate_points,
)
from tallyhouse.functions.numbers import as_double, mean, safe_divide, share_or_zero
from tallyhouse.operators.joins import skew_join, right_skewed_left_join


def _weighted_sum(value: Column) -> Column:
    return F.sum(value * col("copies"))


def _count_copies(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def monthly_sales_summary(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, average order value and distinct buyers per month. Null dates map to a null month."""
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        count("*").alias("total_orders"),
        as_double(F.sum("total_amount")).alias("total_spent"),
        mean("total_amount").alias("avg_order_value"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def payment_method_analysis(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per payment method. Values are not normalized, and null is its own group."""
    return orders.groupBy("payment_method").agg(
        count("*").alias("total_orders"),
        as_double(F.sum("total_amount")).alias("total_revenue"),
    )


def geographical_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, average order value and buyers per country and city, for known customers only."""
    customer_totals = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        count("total_amount").alias("priced_orders"),
        F.sum("total_amount").alias("spent"),
    )
    revenue = _weighted_sum(col("spent"))
    return (
        skew_join(
            _count_copies(customers, "customer_id", "country", "city"),
            customer_totals,
            "customer_id",
        )
        .groupBy("country", "city")
        .agg(
            _weighted_sum(col("orders")).alias("total_orders"),
            as_double(revenue).alias("total_revenue"),
            safe_divide(revenue, _weighted_sum(col("priced_orders"))).alias(
                "average_order_value"
            ),
            count("*").alias("unique_customers"),
        )
    )


def order_items_summary(
    items: DataFrame, orders: DataFrame, discount_as_rate: bool = False
) -> DataFrame:
    """Aggregate units, gross revenue, discounts and distinct item count per order date.

    The default matches the existing mart and sums raw discount rates. `discount_as_rate` sums the discount amounts.
    """
    # Item ids cluster by day, so count distinct ids with bitmaps: each bucket of 64 ids is shuffled as a single row.
    id_bucket = shiftright("order_item_id", 6)
    id_bitmask = expr("shiftleft(1L, int(order_item_id & 63))")
    return (
        skew_join(items, _count_copies(orders, "order_id", "order_date"), "order_id")
        .groupBy("order_date", id_bucket)
        .agg(
            _weighted_sum(col("quantity")).alias("units"),
            _weighted_sum(gross_points()).alias("gross"),
            _weighted_sum(_discount(discount_as_rate)).alias("discounts"),
            bit_or(id_bitmask).alias("ids"),
        )
        .groupBy(col("order_date").alias("order_day"))
        .agg(
            F.sum("units").alias("total_quantity"),
            from_points(F.sum("gross")).alias("total_revenue"),
            from_points(F.sum("discounts")).alias("total_discount"),
            F.sum(bit_count("ids")).alias("total_order_items"),
        )
    )


def products_performance(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    discount_as_rate: bool = False,
) -> DataFrame:
    """Aggregate units, revenue, discounts, orders and average price per product sold, with one row per catalog row.

    Products missing from the catalog are kept with a null id and name. The default matches the existing mart and
    treats a discount of 0.10 as ten cents; `discount_as_rate` treats it as ten percent.
    """
    discount = _discount(discount_as_rate)
    sales = (
        skew_join(items, _count_copies(orders, "order_id"), "order_id")
        .groupBy("product_id")
        .agg(
            _weighted_sum(col("quantity")).alias("total_units_sold"),
            from_points(_weighted_sum(gross_points())).alias("gross_revenue"),
            from_points(_weighted_sum(gross_points() - discount)).alias("net_revenue"),
            from_points(_weighted_sum(discount)).alias("total_discount_given"),
            count_distinct("order_id").alias("total_orders_containing_product"),
        )
        .filter("total_units_sold > 0")
        .withColumn(
            "average_unit_price", safe_divide("gross_revenue", "total_units_sold")
        )
        .withColumn(
            "average_discount_rate_on_product",
            share_or_zero("total_discount_given", "gross_revenue"),
        )
    )
    product_columns = ["product_name", "category", "brand"]
    catalog = products.select(
        "product_id", col("product_id").alias("listed_id"), *product_columns
    )
    joined = right_skewed_left_join(sales, catalog, "product_id")
    return joined.select(
        col("listed_id").alias("product_id"), *product_columns, *sales.columns[1:]
    )


def _discount(as_rate: bool) -> Column:
    return discount_points() if as_rate else rate_points()
