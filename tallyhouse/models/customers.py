"""Customer models. Input DataFrames are staging views unless noted otherwise.

The base tables do not enforce unique keys, so duplicate ids cause join fan-out. Where only aggregates are needed,
the duplicate count is used as a weight, which gives the same results without the fan-out.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.dates import days_since, elapsed_age, month_start
from tallyhouse.functions.money import (
    discount_points,
    from_points,
    gross_points,
    rate_points,
)
from tallyhouse.functions.numbers import (
    as_double,
    mean,
    zero_if_null,
    safe_divide,
    rounded_ratio,
    sum_or_zero,
)
from tallyhouse.functions.segments import lifecycle_stage, value_segment
from tallyhouse.functions.text import (
    normalize_gender,
    email_domain,
    full_name,
    title_case,
)
from tallyhouse.operators.joins import skew_join, right_skewed_left_join

PROFILE_COLUMNS = [
    "customer_id",
    "full_name",
    "email_clean",
    "registration_date",
    "country",
    "city",
    "age",
]
ORDER_DETAIL_COLUMNS = [
    "order_id",
    "order_date",
    "order_status",
    "payment_method",
    "total_amount",
    "order_category",
]
ITEM_TOTAL_COLUMNS = [
    "items_count",
    "total_quantity",
    "calculated_order_value",
    "avg_discount_rate",
]

# The valid age range, and the default days since last order for a customer whose order dates are all null.
ADULT_AGE_RANGE = (18, 100)
UNKNOWN_IDLE_DAYS = 999


def order_items_rollup(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate item totals for each completed order id.

    An order with no items counts as having one empty item. An order id that appears n times counts its items n times.
    """
    line_items = items.select(
        "order_id", "order_item_id", "quantity", "unit_price", "discount"
    )
    order_headers = orders.select("order_id", lit(True).alias("is_order"))
    order_row_count = count("is_order")
    # Union and aggregate instead of joining, so partial aggregation reduces skewed order ids before the shuffle.
    return (
        line_items.unionByName(order_headers, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            (greatest(count("order_item_id"), lit(1)) * order_row_count).alias(
                "items_count"
            ),
            (sum_or_zero("quantity") * order_row_count).alias("total_quantity"),
            from_points(
                sum_or_zero(gross_points() - discount_points()) * order_row_count
            ).alias("calculated_order_value"),
            from_points(zero_if_null(avg(rate_points()))).alias("avg_discount_rate"),
        )
        .filter("items_count > 0")
    )


def int_customer_order_summary(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Left join customers to completed orders and item totals. Customers with no orders get one row of zero totals."""
    joined = right_skewed_left_join(
        customers.select(PROFILE_COLUMNS),
        _join_item_totals(orders, items),
        "customer_id",
        right_keys=orders,
    )
    return joined.fillna(0, ITEM_TOTAL_COLUMNS)


def _join_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    return skew_join(
        orders.select("customer_id", *ORDER_DETAIL_COLUMNS),
        order_items_rollup(orders, items),
        "order_id",
    )


def preferred_payment(orders: DataFrame) -> DataFrame:
    """Return each customer's most frequent payment method, breaking ties in ascending code-point order."""
    return _aggregate_customer_events(_select_payments(orders)).drop(
        "total_order_attempts"
    )


def _select_payments(orders: DataFrame) -> DataFrame:
    return orders.select("customer_id", "payment_method").dropna()


def _aggregate_customer_events(events: DataFrame) -> DataFrame:
    """Aggregate events per customer. Rows with a `payment_method` are payments; the rest are distinct orders."""
    is_payment = isnotnull("payment_method")
    payment_sort_key = when(is_payment, struct(-col("count"), "payment_method"))
    return (
        events.groupBy("customer_id", "payment_method")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(when(~is_payment, col("count"))).alias("total_order_attempts"),
            min_by("payment_method", payment_sort_key).alias(
                "preferred_payment_method"
            ),
        )
    )


def customer_metrics(
    customer_orders: DataFrame, orders: DataFrame, as_of: date, run_time: datetime
) -> DataFrame:
    """Compute spend, order frequency, preferred payment method, segment and lifecycle stage for each buyer.

    `customer_orders` is the intermediate table. It contains only completed orders, so the three return metrics are
    always 0; see `analytics.customers.compute_return_rates` for actual values. Metrics that depend only on the
    customer id are computed from `orders`, to avoid shuffling names and addresses with order rows.
    """
    totals = (
        customer_orders.filter("order_id IS NOT NULL")
        .groupBy(PROFILE_COLUMNS)
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("spent"),
            mean("total_amount").alias("avg_order_value"),
            F.sum("total_quantity").alias("total_items_purchased"),
            avg("avg_discount_rate").alias("avg_discount_rate"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    order_attempts = orders.select("customer_id", "order_id").distinct()
    event_stats = _aggregate_customer_events(
        _select_payments(orders).unionByName(order_attempts, allowMissingColumns=True)
    )
    return _build_metrics(
        skew_join(totals, event_stats, "customer_id"), as_of, run_time
    )


def customer_metrics_from_staging(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    run_time: datetime,
) -> DataFrame:
    """Compute `customer_metrics` directly from staging views, for runs that do not need the intermediate table.

    Orders are pre-aggregated by customer id, then joined to profiles and weighted by each profile's duplicate count.
    """
    by_method = ["customer_id", "payment_method"]
    by_order = ["customer_id", "order_id"]
    payment_sort_key = when(
        isnotnull("payment_method"), struct(-col("orders"), "payment_method")
    )
    additive_aggs = {
        "orders": count("*"),
        "priced_orders": count("total_amount"),
        "amount": F.sum("total_amount"),
        "units": F.sum("total_quantity"),
        "discount_rates": F.sum("avg_discount_rate"),
    }
    date_aggs = F.min("order_date").alias("first"), F.max("order_date").alias("last")
    # Grouping sets compute the totals per payment method and the distinct orders in a single shuffle.
    customer_totals = (
        _join_item_totals(orders, items)
        .groupingSets([by_method, by_order], *by_method, "order_id")
        .agg(*(expr.alias(name) for name, expr in additive_aggs.items()), *date_aggs)
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(when(isnull("order_id"), col(name))).alias(name)
                for name in additive_aggs
            ),
            count("order_id").alias("total_order_attempts"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
            min_by("payment_method", payment_sort_key).alias(
                "preferred_payment_method"
            ),
        )
    )
    joined = skew_join(
        customers.select(PROFILE_COLUMNS), customer_totals, "customer_id"
    )
    metric_columns = {
        "total_orders": F.expr("orders * count"),
        "spent": F.expr("amount * count"),
        "total_items_purchased": F.expr("units * count"),
        "avg_order_value": safe_divide("amount", "priced_orders"),
        "avg_discount_rate": safe_divide("discount_rates", "orders"),
    }
    return _build_metrics(
        joined.groupBy(joined.columns).count().withColumns(metric_columns),
        as_of,
        run_time,
    )


def advance_metrics(metrics: DataFrame, previous_as_of: date, as_of: date) -> DataFrame:
    """Recompute the customer mart's date-dependent columns for a new `as_of`, assuming unchanged source data."""
    return metrics.withColumn(
        "age", col("age") + (as_of.year - previous_as_of.year)
    ).withColumns(_as_of_columns(as_of))


def _as_of_columns(as_of: date) -> dict[str, Column]:
    idle_days = coalesce(days_since("last_order_date", as_of), lit(UNKNOWN_IDLE_DAYS))
    has_email = isnotnull("email_clean")
    is_adult = col("age").between(*ADULT_AGE_RANGE)
    return {
        "days_since_last_order": idle_days,
        "lifecycle_stage": lifecycle_stage(idle_days),
        # Having an order scores one point, and every customer in this mart has one.
        "data_quality_score": 1
        + has_email.cast("int")
        + zero_if_null(is_adult.cast("int")),
    }


def _build_metrics(totals: DataFrame, as_of: date, run_time: datetime) -> DataFrame:
    as_of_exprs = {
        name: expr.alias(name) for name, expr in _as_of_columns(as_of).items()
    }
    lifetime_days = zero_if_null(datediff("last_order_date", "first_order_date"))
    return totals.select(
        *PROFILE_COLUMNS,
        "total_orders",
        lit(0).cast("long").alias("returned_orders"),
        "total_order_attempts",
        as_double("spent").alias("total_spent"),
        lit(0.0).alias("returned_amount"),
        "avg_order_value",
        "total_items_purchased",
        "avg_discount_rate",
        "first_order_date",
        "last_order_date",
        "preferred_payment_method",
        as_of_exprs["days_since_last_order"],
        lifetime_days.alias("customer_lifetime_days"),
        rounded_ratio(col("total_orders") * 30, lifetime_days, places=2).alias(
            "orders_per_month"
        ),
        lit(0.0).alias("return_rate"),
        value_segment(col("spent"), col("total_orders")).alias("customer_segment"),
        as_of_exprs["lifecycle_stage"],
        lit(run_time).alias("last_updated"),
        as_of_exprs["data_quality_score"],
    )


def customers_summary(customers: DataFrame, as_of: date) -> DataFrame:
    """Build the customer directory with title-cased names, email domain, normalized gender, age and tenure."""
    return customers.select(
        "customer_id",
        full_name(title_case(col("first_name")), title_case(col("last_name"))).alias(
            "full_name"
        ),
        "email",
        email_domain("email").alias("email_domain"),
        normalize_gender("gender").alias("gender_cleaned"),
        "date_of_birth",
        elapsed_age("date_of_birth", as_of).alias("age"),
        "registration_date",
        days_since("registration_date", as_of).alias("customer_lifetime_days"),
        "country",
        "city",
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order count, spend and first and last order dates per customer id, including unmatched ids."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        as_double(F.sum("total_amount")).alias("total_spent"),
        mean("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_retention_churn(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count new and retained known customers per month, along with the total for the previous month with activity.

    Orders with a null date are grouped under a null month, which sorts last and has no new customers.
    """
    # Both windows are bounded by the number of months: each customer, like the result, has one row per month.
    customer_months = (
        orders.select("customer_id", month_start("order_date").alias("activity_month"))
        .distinct()
        .join(customers.select("customer_id").distinct(), "customer_id")
        .withColumn(
            "first_month",
            F.min("activity_month").over(Window.partitionBy("customer_id")),
        )
    )
    monthly_counts = customer_months.groupBy("activity_month").agg(
        count_if(col("activity_month") == col("first_month")).alias("new_customers"),
        count("*").alias("active"),
    )
    month_window = Window.orderBy(asc_nulls_last("activity_month"))
    return monthly_counts.select(
        "activity_month",
        "new_customers",
        (col("active") - col("new_customers")).alias("retained_customers"),
        col("active").alias("total_active_customers_this_month"),
        lag("active", default=0)
        .over(month_window)
        .alias("total_active_customers_last_month"),
    )
