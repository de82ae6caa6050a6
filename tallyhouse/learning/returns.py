"""Order return risk prediction.

A logistic regression uses the order value and the historical return rates of the order's payment method, customer and
item categories. Target encoding replaces these categorical values with their rates, so the model has only a few weights
regardless of the number of customers and categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, expr, log, log1p

from tallyhouse.analytics.facts import get_product_categories
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.numbers import as_double, zero_if_null
from tallyhouse.learning.logistic import LogisticModel
from tallyhouse.models.staging import COMPLETED, RETURNED
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize, materialize_with_metric
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

_MODEL_TABLE = "learned/return_risk"

# Each return rate is smoothed toward the overall rate with a prior of this many orders.
_PRIOR_ORDERS = 10


def filter_settled_orders(orders: DataFrame) -> DataFrame:
    """Keep the order rows with a known outcome: completed or returned."""
    return orders.filter(col("order_status").isin(COMPLETED, RETURNED))


def train_return_risk(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> None:
    """Compute return counts and fit the regression on order rows dated before `cutoff`, and save both."""
    train_orders, overall_rate = materialize_with_metric(
        _deduplicate_orders(
            filter_settled_orders(orders).filter(col("order_date") < cutoff)
        ),
        "past-orders",
        expr("(count_if(returned) + 1) / (count(*) + 2)"),
    )
    item_categories = materialize(
        _join_item_categories(train_orders, items, products), "past-items"
    )
    source_by_feature = {
        "customer_id": train_orders,
        "payment_method": train_orders,
        "category": item_categories,
    }

    def save_return_counts(feature: str) -> None:
        counts = (
            source_by_feature[feature]
            .groupBy(feature)
            .agg(count("*").alias("seen"), count_if("returned").alias("returns"))
        )
        _return_counts_table(warehouse, feature).replace(
            counts.dropna(), {"overall_rate": overall_rate}
        )

    run_concurrently(warehouse.spark, save_return_counts, source_by_feature)
    train_df = _with_target_encoding(
        warehouse, train_orders, item_categories, is_tallied=True
    )
    model = LogisticModel.fit(train_df, _feature_columns(), col("returned"))
    model.save(warehouse.table(_MODEL_TABLE), {"cutoff": cutoff.isoformat()})


def score_return_risk(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Predict the return probability of orders on or after the saved model's cutoff. Order status is not a feature."""
    model_table = warehouse.table(_MODEL_TABLE)
    probability = LogisticModel.load(model_table).probability(_feature_columns())
    cutoff = date.fromisoformat(model_table.note("cutoff"))
    new_orders = materialize(
        _deduplicate_orders(orders).filter(col("order_date") >= cutoff), "unseen-orders"
    )
    encoded_df = _with_target_encoding(
        warehouse,
        new_orders,
        _join_item_categories(new_orders, items, products),
        is_tallied=False,
    )
    return encoded_df.select(
        "order_id", "returned", probability.alias("return_probability")
    )


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per dated order, with its earliest date and `returned` set if any of its rows has that status."""
    return (
        orders.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("order_date", "customer_id", "payment_method")
            ),
            as_double(F.max("total_amount")).alias("amount"),
            bool_or(col("order_status") == RETURNED).alias("returned"),
        )
    )


def _return_counts_table(warehouse: Warehouse, feature: str) -> Table:
    return warehouse.table(f"learned/returns_by_{feature}")


def _join_item_categories(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    order_items = skew_join(
        items.select("order_id", "product_id"),
        orders.select("order_id", "returned"),
        "order_id",
    )
    return skew_join(order_items, get_product_categories(products), "product_id").drop(
        "product_id"
    )


def _with_target_encoding(
    warehouse: Warehouse,
    orders: DataFrame,
    item_categories: DataFrame,
    is_tallied: bool,
) -> DataFrame:
    """Add the log ratio of each categorical feature's smoothed return rate to the overall rate.

    Set `is_tallied` if the saved counts include these orders. Leave-one-out encoding then prevents target leakage.
    """

    def encode_feature(df: DataFrame, feature: str) -> DataFrame:
        table = _return_counts_table(warehouse, feature)
        overall_rate = table.note("overall_rate")
        total_count = col("seen")
        return_count = col("returns")
        if is_tallied:
            total_count = total_count - 1
            return_count = return_count - col("returned").cast("int")
        log_lift = zero_if_null(
            log(
                (return_count / overall_rate + _PRIOR_ORDERS)
                / (total_count + _PRIOR_ORDERS)
            )
        )
        return skew_join(df, table.read(), feature, "left").select(
            *df.columns, log_lift.alias(f"{feature}_lift")
        )

    category_lifts = (
        encode_feature(item_categories, "category")
        .groupBy("order_id")
        .agg(
            avg("category_lift").alias("mean_category_lift"),
            F.max("category_lift").alias("top_category_lift"),
        )
    )
    return encode_feature(
        encode_feature(
            orders.join(category_lifts, "order_id", "left"), "payment_method"
        ),
        "customer_id",
    )


def _feature_columns() -> dict[str, Column]:
    lift_cols = (
        "customer_id_lift",
        "payment_method_lift",
        "mean_category_lift",
        "top_category_lift",
    )
    return {
        **{name: zero_if_null(name) for name in lift_cols},
        "value": zero_if_null(log1p(F.abs("amount"))),
        "lacks_value": (zero_if_null("amount") == 0).cast("int"),
    }
