"""Customer churn and spend prediction.

Both models are trained on a point-in-time snapshot. Features are computed as of one horizon before the cutoff, and
labels come from the orders placed between that date and the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from tallyhouse.analytics.facts import purchases
from tallyhouse.functions.dates import days_since
from tallyhouse.functions.numbers import as_double, safe_divide, sum_or_zero
from tallyhouse.functions.segments import STAGE_DAYS
from tallyhouse.learning.logistic import LogisticModel
from tallyhouse.sources.scratch import materialize_with_metric
from tallyhouse.sources.warehouse import Warehouse

# A buyer counts as inactive after this many days without an order.
HORIZON = timedelta(days=STAGE_DAYS["At_Risk"])

# Order totals accepted by the staging rules. Values outside this range are refunds or data entry errors, not spend.
VALID_AMOUNT_RANGE = (Decimal("0.01"), Decimal(1_000_000))

# Average order value is smoothed toward the global mean with a prior of two orders. At 100 recent orders, a buyer's
# own recent spend gets the same weight as the model, so small customers do not drive predictions for the largest ones.
_PRIOR_ORDERS, _TRUSTED_ORDERS = 2, 100

_CHURN_MODEL = "learned/churn"
_SPEND_MODEL = "learned/spend"


def build_buyer_snapshot(orders: DataFrame, snapshot_date: date) -> DataFrame:
    """Return one row per customer who ordered before `snapshot_date`, with history and `next_` horizon aggregates."""
    age_days = days_since("order_date", snapshot_date)
    amount = col("total_amount")
    is_past = age_days > 0
    is_recent = age_days.between(1, HORIZON.days)
    return (
        purchases(orders, before=snapshot_date + HORIZON)
        .groupBy("customer_id")
        .agg(
            F.min(when(is_past, age_days)).alias("idle_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(is_past).alias("orders"),
            count_if(age_days.between(1, 365)).alias("year_orders"),
            count_if(is_recent).alias("recent_orders"),
            count_if(~is_past).alias("next_orders"),
            as_double(sum_or_zero(when(is_past, amount))).alias("spend"),
            as_double(sum_or_zero(when(is_recent, amount))).alias("recent_spend"),
            as_double(sum_or_zero(when(~is_past, amount))).alias("next_spend"),
        )
        .filter("orders > 0")
    )


def _order_rate() -> Column:
    """Return orders per horizon over the customer's active period, smoothed for short histories."""
    return expr(
        f"orders * {HORIZON.days} / (tenure_days - idle_days + {2 * HORIZON.days})"
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, all log-scaled or bounded so that a single outlier cannot distort the fit."""
    missed_orders = _order_rate() * col("idle_days") / HORIZON.days
    return {
        "idle": log1p("idle_days"),
        "idle_years": least(col("idle_days") / 365, lit(3)),
        "tenure": log1p("tenure_days"),
        "novelty": 1 / sqrt("orders"),
        "year_quiet": expr("1 / sqrt(1 + year_orders)"),
        "recent_quiet": expr("1 / sqrt(1 + recent_orders)"),
        "slowness": 1 / sqrt(1 + _order_rate()),
        "overdue": least(missed_orders, col("idle_days") / 7, lit(10)),
    }


def train_churn(warehouse: Warehouse, orders: DataFrame, cutoff: date) -> None:
    """Fit and save a logistic regression for churn, defined as placing no order within the horizon."""
    train_df = build_buyer_snapshot(orders, cutoff - HORIZON)
    LogisticModel.fit(train_df, _feature_columns(), col("next_orders") == 0).save(
        warehouse.table(_CHURN_MODEL)
    )


def score_churn(warehouse: Warehouse, orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each buyer's churn probability and the label observed so far for the horizon starting at `cutoff`."""
    model = LogisticModel.load(warehouse.table(_CHURN_MODEL))
    return build_buyer_snapshot(orders, cutoff).select(
        "customer_id",
        (col("next_orders") == 0).alias("churned"),
        model.probability(_feature_columns()).alias("churn_probability"),
    )


def _filter_valid_amounts(orders: DataFrame) -> DataFrame:
    return orders.filter(col("total_amount").between(*VALID_AMOUNT_RANGE))


def _expected_spend(retention_model: LogisticModel, prior_order_value: float) -> Column:
    """Return retention probability * order rate * average order value, with the latter smoothed toward the prior."""
    order_value = (col("spend") + _PRIOR_ORDERS * prior_order_value) / (
        col("orders") + _PRIOR_ORDERS
    )
    return retention_model.probability(_feature_columns()) * _order_rate() * order_value


def _model_blend_weight() -> Column:
    """Return the model's weight in the blended prediction. The remainder goes to the buyer's recent spend."""
    return _TRUSTED_ORDERS / (col("recent_orders") + _TRUSTED_ORDERS)


def train_spend(warehouse: Warehouse, orders: DataFrame, cutoff: date) -> None:
    """Fit and save a retention model and a scale factor that calibrates total expected spend to actual spend."""
    train_df, prior_order_value = materialize_with_metric(
        build_buyer_snapshot(_filter_valid_amounts(orders), cutoff - HORIZON),
        "buyers",
        expr("nvl(avg(spend / orders), 0)"),
    )
    retention_model = LogisticModel.fit(
        train_df, _feature_columns(), col("next_orders") > 0
    )
    actual = col("next_spend")
    expected = _expected_spend(retention_model, prior_order_value)
    scale = train_df.agg(
        safe_divide(
            F.sum(actual * _model_blend_weight()),
            F.sum(expected * _model_blend_weight()),
        )
    ).first()[0]
    metadata = {
        "common_order_value": prior_order_value,
        "scale": 1.0 if scale is None else scale,
    }
    retention_model.save(warehouse.table(_SPEND_MODEL), metadata)


def score_spend(warehouse: Warehouse, orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each buyer's predicted spend for the horizon starting at `cutoff`, with previous and actual spend."""
    table = warehouse.table(_SPEND_MODEL)
    model_spend = _expected_spend(
        LogisticModel.load(table), table.note("common_order_value")
    ) * table.note("scale")
    return build_buyer_snapshot(_filter_valid_amounts(orders), cutoff).select(
        "customer_id",
        col("recent_spend").alias("previous_spend"),
        col("next_spend").alias("actual_spend"),
        (
            _model_blend_weight() * model_spend
            + (1 - _model_blend_weight()) * col("recent_spend")
        ).alias("predicted_spend"),
    )


def evaluate_spend(predictions: DataFrame) -> DataFrame:
    """Compute the MAE of the model and of a previous-spend baseline, and the ratio of predicted to actual totals."""
    return predictions.agg(
        count("*").alias("rows"),
        expr("avg(abs(predicted_spend - actual_spend))").alias("mean_absolute_error"),
        expr("avg(abs(previous_spend - actual_spend))").alias(
            "naive_mean_absolute_error"
        ),
        safe_divide(F.sum("predicted_spend"), F.sum("actual_spend")).alias(
            "total_ratio"
        ),
    )
