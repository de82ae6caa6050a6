"""Product sales and market basket analysis. Discounts are treated as rates, as defined by the staging view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    size,
    when,
)

from tallyhouse.analytics.facts import (
    get_sold_items_with_date,
    get_product_categories,
    get_sold_items,
)
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import (
    discount_points,
    from_points,
    gross_points,
    net_amount,
)
from tallyhouse.functions.numbers import (
    as_double,
    safe_divide,
    share_or_zero,
    sum_or_zero,
)
from tallyhouse.operators.itemsets import Baskets
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import in_order, total
from tallyhouse.sources.scratch import materialize_with_metric

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_PERCENTS = {"A": 80, "B": 95, "C": 100}


def net_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate units, revenue and discounts per product.

    Items with a null quantity, price or discount are included in the row counts but excluded from the sums.
    """
    is_complete = expr(
        "quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL"
    )

    def sum_if_complete(value: Column) -> Column:
        return sum_or_zero(when(is_complete, value))

    gross = sum_if_complete(gross_points())
    discounts = sum_if_complete(discount_points())
    return (
        get_sold_items(items, orders)
        .groupBy("product_id")
        .agg(
            count("*").alias("item_rows"),
            count_if(~is_complete).alias("incomplete_rows"),
            sum_if_complete(col("quantity")).alias("units"),
            from_points(gross).alias("gross_revenue"),
            from_points(discounts).alias("discount_amount"),
            from_points(sum_if_complete(gross_points() - discount_points())).alias(
                "net_revenue"
            ),
            share_or_zero(discounts, gross).alias("discount_rate"),
        )
    )


def rank_products_by_category(
    items: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by net revenue for each month and category, breaking ties by lowest product ID."""
    monthly_sales = (
        get_sold_items_with_date(
            items.dropna(subset=["product_id", "quantity", "unit_price", "discount"]),
            orders,
        )
        .groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(F.sum(net_amount()).alias("net"), F.sum("quantity").alias("units"))
    )
    # Spark optimizes a filter on row_number into a window group limit that each task applies before the shuffle.
    rank_window = Window.partitionBy("month", "category").orderBy(
        desc("net"), "product_id"
    )
    return (
        monthly_sales.join(get_product_categories(products), "product_id", "left")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "month",
            "category",
            "position",
            "product_id",
            as_double("net").alias("net_revenue"),
            "units",
        )
    )


def assign_abc_classes(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes by cumulative revenue share."""
    revenue = (
        get_sold_items(items.filter("product_id IS NOT NULL"), orders)
        .groupBy("product_id")
        .agg(F.sum(net_amount()).alias("net"))
        .filter("net > 0")
    )
    revenue, row_count = materialize_with_metric(revenue, "product-revenue", count("*"))
    ranked = in_order(
        revenue.withColumn("descending", -col("net")),
        [],
        ["descending", "product_id"],
        row_count,
    ).fold(
        earlier={"products_before": total(lit(1)), "before": total(col("net"))},
        later={"after": total(col("net"))},
    )
    total_revenue = expr("before + net + after")
    classes = (
        when(col("before") * 100 < total_revenue * percent, name)
        for name, percent in ABC_PERCENTS.items()
    )
    return ranked.rows.select(
        "product_id",
        as_double("net").alias("net_revenue"),
        (col("products_before") + 1).alias("position"),
        safe_divide(expr("before + net"), total_revenue).alias("cumulative_share"),
        coalesce(*classes).alias("abc_class"),
    )


def _build_order_baskets(items: DataFrame, orders: DataFrame) -> Baskets:
    return Baskets(
        get_sold_items(items, orders).selectExpr(
            "order_id AS basket", "product_id AS item"
        )
    )


def find_product_pairs(
    items: DataFrame, orders: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` completed orders, with confidence and lift."""
    baskets = _build_order_baskets(items, orders)
    pairs = baskets.frequent_sets(min_baskets, max_size=2)
    pairs = pairs.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets"
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            baskets.item_counts().toDF(f"product_{side}", f"with_{side}"),
            f"product_{side}",
        )
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        safe_divide("baskets", "with_a").alias("confidence_a_to_b"),
        safe_divide("baskets", "with_b").alias("confidence_b_to_a"),
        safe_divide(
            as_double("baskets") * baskets.count, as_double("with_a") * col("with_b")
        ).alias("lift"),
    )


def frequent_sets(
    items: DataFrame,
    orders: DataFrame,
    max_size: int = 4,
    min_baskets: int = 10,
    support_divisor: int = 1_000_000,
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` products.

    An itemset must occur in at least `min_baskets` orders and have a support of at least 1 / `support_divisor`.
    """
    baskets = _build_order_baskets(items, orders)
    return baskets.frequent_sets(
        max(min_baskets, -(-baskets.count // support_divisor)), max_size
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", lit(baskets.count)).alias("support"),
    )
