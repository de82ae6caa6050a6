"""Time series and rollups for the sales dashboards."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    when,
    year,
)

from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.numbers import (
    as_double,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tallyhouse.models.staging import (
    COMPLETED,
    RETURNED,
    completed_orders,
    filter_items_with_id,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.series import fill_calendar, lag_by_periods

# The bit set in the `rolled_up` grouping ID when each cube dimension is rolled up.
_GROUPING_ID_BITS = {"month": 4, "country": 2, "payment_method": 1}


def build_monthly_dashboard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute completed orders, revenue, buyers, units, return rate, growth and year-to-date revenue per month."""
    valid_orders = orders.filter(
        "order_id IS NOT NULL AND order_date IS NOT NULL"
    ).withColumn("month", month_start("order_date"))
    is_sale = col("order_status") == COMPLETED

    # Aggregate to one row per customer and month first, so window partition size is bounded by the number of months.
    is_buyer = isnotnull("customer_id") & (col("sales") > 0)
    monthly_sales = (
        valid_orders.groupBy("month", "customer_id")
        .agg(
            count("*").alias("attempts"),
            count_if(is_sale).alias("sales"),
            count_if(col("order_status") == RETURNED).alias("returns"),
            F.sum(when(is_sale, col("total_amount"))).alias("spent"),
        )
        .withColumn(
            "first_month",
            F.min(when(is_buyer, col("month"))).over(Window.partitionBy("customer_id")),
        )
        .groupBy("month")
        .agg(
            F.sum("sales").alias("orders"),
            sum_or_zero("spent").alias("spent"),
            count_if(is_buyer).alias("buyers"),
            count_if(col("month") == col("first_month")).alias("new_buyers"),
            safe_divide(F.sum("returns"), F.sum("attempts")).alias("return_rate"),
        )
    )
    monthly_units = (
        filter_items_with_id(items)
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("units"))
        .join(
            valid_orders.filter(is_sale).select("order_id", "month").distinct(),
            "order_id",
        )
        .groupBy("month")
        .agg(F.sum("units").alias("units"))
    )
    month_window = Window.orderBy(month_index("month"))
    return monthly_sales.join(monthly_units, "month", "left").select(
        "month",
        "orders",
        as_double("spent").alias("revenue"),
        "buyers",
        "new_buyers",
        zero_if_null("units").alias("units"),
        "return_rate",
        safe_divide("spent", lag_by_periods("spent", 1, month_window)).alias(
            "mom_ratio"
        ),
        safe_divide("spent", lag_by_periods("spent", 12, month_window)).alias(
            "yoy_ratio"
        ),
        as_double(
            F.sum("spent").over(Window.partitionBy(year("month")).orderBy("month"))
        ).alias("ytd_revenue"),
    )


def compute_daily_trend(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute gap-filled daily sales before `as_of`, with moving averages and rolling 7-day distinct buyers.

    The buyer count is a running sum of deltas: +1 when a customer orders after a week of inactivity, and -1 a week
    after an order with no follow-up in that period. This avoids replicating each order across seven windows.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_day")

    def flag_activity_gap(adjacent_day: Column) -> Column:
        is_within_week = (
            F.abs(datediff("order_day", adjacent_day.over(customer_window))) < 7
        )
        return (isnotnull("customer_id") & ~is_within_week.eqNullSafe(True)).cast("int")

    daily_sales = (
        completed_orders(orders)
        .filter(col("order_date") < as_of)
        .groupBy("customer_id", col("order_date").alias("order_day"))
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("spent"))
        .withColumns(
            {
                "enters": flag_activity_gap(lag("order_day")),
                "leaves": flag_activity_gap(lead("order_day")),
            }
        )
        .selectExpr(
            """stack(2, order_day, orders, spent, enters, order_day + 7, NULL, NULL, -leaves)
               AS (order_day, orders, spent, buyers_change)"""
        )
        .groupBy("order_day")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("orders", "spent", "buyers_change")
            )
        )
    )
    day_window = Window.orderBy("order_day")
    return fill_calendar(
        daily_sales, "order_day", "day", as_of - timedelta(days=1)
    ).select(
        "order_day",
        "orders",
        as_double("spent").alias("revenue"),
        *(
            (
                as_double(F.sum("spent").over(day_window.rowsBetween(1 - days, 0)))
                / days
            ).alias(f"revenue_avg_{days}")
            for days in (7, 28)
        ),
        F.sum("buyers_change").over(day_window).alias("buyers_7"),
        safe_divide("spent", lag("spent", 7).over(day_window)).alias("week_ratio"),
    )


def build_sales_cube(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and exact distinct buyers by month, country and payment method, with all subtotals.

    `cube` would shuffle every order eight times for the distinct count. Each customer has one country, so buyer
    counts are additive across countries: only the four grouping sets that include country need customer-level data,
    and the rest are rolled up from that small result.
    """

    def expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
        """Replicate each row for every subset of `dimensions`, setting the rolled-up dimensions to null."""
        for dimension in dimensions:
            df = df.withColumn(
                "step", explode(lit([0, _GROUPING_ID_BITS[dimension]]))
            ).withColumns(
                {
                    dimension: when(col("step") == 0, col(dimension)),
                    "rolled_up": expr("rolled_up + step"),
                }
            )
        return df

    group_cols = ["rolled_up", *_GROUPING_ID_BITS]
    agg_exprs = [F.sum("orders").alias("orders"), sum_or_zero("spent").alias("spent")]
    spending = (
        completed_orders(orders)
        .groupBy(
            "customer_id", month_start("order_date").alias("month"), "payment_method"
        )
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("spent"))
    )
    countries = customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    spending_with_country = skew_join(
        spending, countries, "customer_id", "left"
    ).withColumn("rolled_up", lit(0))
    by_country = (
        expand_grouping_sets(spending_with_country, "month", "payment_method")
        .groupBy(group_cols)
        .agg(*agg_exprs, count_distinct("customer_id").alias("buyers"))
    )
    return (
        expand_grouping_sets(by_country, "country")
        .groupBy(group_cols)
        .agg(
            F.sum("orders").alias("total_orders"),
            as_double(F.sum("spent")).alias("total_revenue"),
            F.sum("buyers").alias("unique_customers"),
        )
    )
