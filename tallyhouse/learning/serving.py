"""Separate training and batch inference jobs on a warehouse's base tables, for periods with no known outcome yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.learning import buyers, clusters, demand, recommendations, returns
from tallyhouse.schemas import ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

# The demand forecast is cheap enough to refit on every prediction run.
TRAINABLE_MODELS = ("churn", "spend", "clusters", "recommendations", "return_risk")
PREDICTION_MODELS = (*TRAINABLE_MODELS, "demand")


def train(warehouse: Warehouse, model_name: str, as_of: date) -> None:
    """Train one of `TRAINABLE_MODELS` on the orders before `as_of` and save it."""
    orders, items, products = _read_base_tables(warehouse)
    match model_name:
        case "churn":
            buyers.train_churn(warehouse, orders, as_of)
        case "spend":
            buyers.train_spend(warehouse, orders, as_of)
        case "clusters":
            clusters.train_clusters(
                warehouse,
                materialize(clusters.compute_rfm_features(orders, as_of), "buyers"),
            )
        case "recommendations":
            recommendations.train_mixture_model(
                warehouse, _materialize_purchases(items, orders, as_of)
            )
        case "return_risk":
            returns.train_return_risk(warehouse, orders, items, products, as_of)
        case _:
            raise ValueError(f"{model_name!r} is none of {TRAINABLE_MODELS}")


def predict(warehouse: Warehouse, model_name: str, as_of: date) -> DataFrame:
    """Apply the saved model of one of `PREDICTED`, and publish the result as `predictions/<subject>`.

    Return risk is predicted for every order that was placed since the training, whatever its status.
    """
    orders, items, products = _read_base_tables(warehouse)
    match model_name:
        case "churn":
            predictions = buyers.score_churn(warehouse, orders, as_of).drop("churned")
        case "spend":
            predictions = buyers.score_spend(warehouse, orders, as_of).drop(
                "actual_spend"
            )
        case "clusters":
            predictions = clusters.assign_clusters(
                warehouse, clusters.compute_rfm_features(orders, as_of)
            )
        case "recommendations":
            predictions = recommendations.recommend(
                warehouse, _materialize_purchases(items, orders, as_of)
            )
        case "return_risk":
            predictions = returns.score_return_risk(
                warehouse, orders, items, products
            ).drop("returned")
        case "demand":
            daily_sales = materialize(
                demand.daily_demand(items, orders, products), "demand"
            )
            predictions = demand.forecast_demand(daily_sales, as_of).drop(
                "actual_items"
            )
        case _:
            raise ValueError(f"{model_name!r} is none of {PREDICTION_MODELS}")
    return warehouse.table(f"predictions/{model_name}").replace(predictions)


def _read_base_tables(warehouse: Warehouse) -> list[DataFrame]:
    return [warehouse.base(feed).read() for feed in (ORDERS, ORDER_ITEMS, PRODUCTS)]


def _materialize_purchases(
    items: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    return materialize(
        recommendations.first_purchases(
            items, orders.filter(col("order_date") < as_of)
        ),
        "purchases",
    )
