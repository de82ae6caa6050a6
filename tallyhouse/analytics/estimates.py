"""Approximate metrics computed from sketches, avoiding the shuffle of all orders that exact results would need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_agg, percentile_approx, when

from tallyhouse.analytics.facts import purchases
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import as_double
from tallyhouse.functions.segments import STAGE_DAYS
from tallyhouse.models.staging import completed_orders
from tallyhouse.operators.sketches import estimate_rolling_distinct

# 2^14 registers take at most 16 KB per day and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the exact order count and a mergeable HyperLogLog sketch of buyers for each order date."""
    by_date = purchases(orders).groupBy("order_date")
    return by_date.agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers"),
    )


def estimate_active_buyers(
    sketches: DataFrame, spans: Sequence[int] = tuple(STAGE_DAYS.values())
) -> DataFrame:
    """Estimate distinct buyers over rolling windows of `spans` days, ending on each order date.

    Requires only the output of `build_daily_buyer_sketches`.
    """
    span_aggs = (
        F.max(when(col("span") == span, col("estimate"))).alias(f"buyers_{span}")
        for span in spans
    )
    estimates = (
        estimate_rolling_distinct(sketches, "order_date", "buyers", spans)
        .groupBy("order_date")
        .agg(*span_aggs)
    )
    return sketches.select("order_date", "orders").join(estimates, "order_date")


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per month and payment method. Each is a value observed in its group."""
    quantiles = percentile_approx(
        as_double("total_amount"),
        [pct / 100 for pct in percentiles],
        _QUANTILE_ACCURACY,
    )
    percentile_cols = (
        quantiles[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)
    )
    return (
        completed_orders(orders)
        .filter("total_amount IS NOT NULL")
        .groupBy(month_start("order_date").alias("month"), "payment_method")
        .agg(count("*").alias("orders"), *percentile_cols)
    )
