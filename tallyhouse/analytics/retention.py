"""Customer churn, cohort retention and lifecycle transitions.

Each report first aggregates to one row per customer and active month, so window partition size is bounded by the
number of months regardless of how many orders a customer places.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    when,
)

from tallyhouse.analytics.facts import purchases
from tallyhouse.functions.dates import last_month_before, month_index, month_start
from tallyhouse.functions.numbers import as_double, safe_divide, sum_or_zero
from tallyhouse.functions.segments import lifecycle_stage
from tallyhouse.operators.series import fill_calendar


def compute_monthly_churn(
    orders: DataFrame, as_of: date, inactive_months: int = 3
) -> DataFrame:
    """Count new, reactivated and churned customers per month. Churn means `inactive_months` without an order."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    churn_month = add_months("month", inactive_months)
    prev_month = lag("month").over(customer_window)
    next_month = lead("month").over(customer_window)
    activity = (
        purchases(orders, before=as_of)
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .select(
            "month",
            when(prev_month.isNull(), "new")
            .when(add_months(prev_month, inactive_months) < col("month"), "reactivated")
            .alias("arrival"),
            when(next_month.isNull() | (next_month > churn_month), churn_month).alias(
                "churn_month"
            ),
        )
    )
    events = ("new", "reactivated", "churned")
    event_counts = (
        activity.selectExpr(
            "stack(2, month, arrival, churn_month, 'churned') AS (month, event)"
        )
        .groupBy("month")
        .agg(
            *(
                count_if(col("event") == event).alias(f"{event}_customers")
                for event in events
            )
        )
    )
    month_window = Window.orderBy("month")
    net_growth = expr("new_customers + reactivated_customers - churned_customers")
    return (
        fill_calendar(event_counts, "month", "month", last_month_before(as_of))
        .select(
            "month",
            F.sum(net_growth).over(month_window).alias("customer_base"),
            *event_counts.columns[1:],
        )
        .withColumn(
            "churn_rate",
            safe_divide("churned_customers", lag("customer_base").over(month_window)),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer by first-order cohort and months since that order."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_metrics = (
        purchases(orders)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("month_offset"),
        )
        .agg(count("*").alias("active_customers"), sum_or_zero("spent").alias("spent"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return cohort_metrics.withColumn(
        "cohort_size", first("active_customers").over(cohort_window)
    ).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention_rate"),
        as_double("spent").alias("revenue"),
        safe_divide(F.sum("spent").over(cohort_window), "cohort_size").alias(
            "cumulative_revenue_per_customer"
        ),
    )


def compute_lifecycle_transitions(orders: DataFrame, as_of: date) -> DataFrame:
    """Count customers by their lifecycle stages at the start and end of each month.

    Between two active months, a customer's stages depend only on the interval's two boundary dates. Aggregating by
    those dates before exploding the intervals into months avoids generating a row for every customer and month.
    """
    last_month = last_month_before(as_of)
    customer_window = Window.partitionBy("customer_id").orderBy("ordered")
    # An interval runs from an order date (`since`) to the month of the next order (`ends_in`). `since` is null for
    # a customer's first interval, and `ends_in` is null for the last.
    intervals = (
        purchases(orders, before=as_of)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.max("order_date").alias("ordered"))
        .withColumn("previous", lag("ordered").over(customer_window))
        .withColumn(
            "final",
            when(lead("ordered").over(customer_window).isNull(), col("ordered")),
        )
        .selectExpr("stack(2, previous, month, final, NULL) AS (since, ends_in)")
        .filter("since IS NOT NULL OR ends_in IS NOT NULL")
        .groupBy("since", "ends_in")
        .count()
    )
    start = coalesce(add_months(month_start("since"), 1), "ends_in")
    end = coalesce("ends_in", lit(last_month))

    def days_since_order(day: Column) -> Column:
        return datediff(day, "since")

    month_end_recency = when(col("month") == col("ends_in"), 0).otherwise(
        days_since_order(last_day("month"))
    )
    return (
        intervals.filter(start <= end)
        .withColumn("month", explode(sequence(start, end, expr("INTERVAL 1 MONTH"))))
        .groupBy(
            "month",
            lifecycle_stage(days_since_order(date_sub("month", 1))).alias("from_stage"),
            lifecycle_stage(month_end_recency).alias("to_stage"),
        )
        .agg(F.sum("count").alias("customers"))
        .withColumn(
            "share",
            safe_divide(
                "customers",
                F.sum("customers").over(Window.partitionBy("month", "from_stage")),
            ),
        )
    )
