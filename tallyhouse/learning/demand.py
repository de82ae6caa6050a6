"""Daily demand forecasting by product category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from tallyhouse.analytics.facts import get_sold_items_with_date, get_product_categories
from tallyhouse.functions.dates import days_since
from tallyhouse.functions.numbers import zero_if_null, sum_or_zero
from tallyhouse.operators.joins import skew_join

HORIZON = timedelta(weeks=4)


def daily_demand(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count the `items` sold per `category` and `order_day`."""
    categories = get_product_categories(products).filter("category IS NOT NULL")
    return (
        skew_join(get_sold_items_with_date(items, orders), categories, "product_id")
        .groupBy("category", col("order_date").alias("order_day"))
        .agg(count("*").alias("items"))
    )


def forecast_demand(
    demand: DataFrame, cutoff: date, level_weeks: int = 8, seasonality_weeks: int = 52
) -> DataFrame:
    """Return forecast and actual item counts per day of the horizon for each category sold before `cutoff`.

    The forecast is the category's recent weekly average, distributed by shop-wide day-of-week seasonality. Pooling
    the seasonality across categories keeps noise from low-volume categories out of the estimate.
    """
    history = demand.filter(col("order_day") < cutoff)
    age_days = days_since("order_day", cutoff)
    weekday_totals = dict(
        history.filter(age_days <= 7 * seasonality_weeks)
        .groupBy(F.weekday("order_day"))
        .sum("items")
        .collect()
    )
    weekday_shares = [
        (weekday_totals.get(weekday, 0) + 1) / (sum(weekday_totals.values()) + 7)
        for weekday in range(7)
    ]

    weeks_on_sale = least(greatest(F.max(age_days) / 7, lit(1)), lit(level_weeks))
    weekly_avg = (
        sum_or_zero(when(age_days <= 7 * level_weeks, col("items"))) / weeks_on_sale
    )
    return (
        history.groupBy("category")
        .agg(weekly_avg.alias("weekly"))
        .withColumn(
            "order_day",
            explode(sequence(lit(cutoff), lit(cutoff + HORIZON - timedelta(days=1)))),
        )
        .join(demand, ["category", "order_day"], "left")
        .select(
            "category",
            "order_day",
            zero_if_null("items").alias("actual_items"),
            (col("weekly") * lit(weekday_shares)[F.weekday("order_day")]).alias(
                "forecast_items"
            ),
        )
    )


def evaluate_forecast(
    forecast: DataFrame, demand: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the RMSE of the forecast and of a seasonal naive baseline that repeats the week before `cutoff`."""

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("actual_items")) ** 2))

    weekday = F.weekday("order_day")
    last_week = demand.filter(days_since("order_day", cutoff).between(1, 7))
    return (
        forecast.withColumn("weekday", weekday)
        .join(
            last_week.select("category", weekday.alias("weekday"), "items"),
            ["category", "weekday"],
            "left",
        )
        .agg(
            count("*").alias("rows"),
            rmse(col("forecast_items")).alias("root_mean_squared_error"),
            rmse(zero_if_null("items")).alias("naive_root_mean_squared_error"),
        )
    )
