"""Backtests: train on the base tables in `data_dir`, then predict and evaluate a holdout period ending before `as_of`.

Models, predictions (`backtests/`) and evaluation metrics (`audit/model_quality`) are written to `output_dir`. To
predict future periods, use `learning.serving`.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.learning import buyers, clusters, demand, recommendations, returns
from tallyhouse.learning.evaluation import evaluate_classifier, record_model_metrics
from tallyhouse.settings import DEFAULT_AS_OF
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def _read_shop_tables(
    spark: SparkSession, data_dir: str, *feeds: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, f"shop_{feed}") for feed in feeds]


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict each buyer's probability of placing no order within 90 days, backtested on the last 90 days."""
    warehouse = Warehouse(spark, output_dir)
    cutoff = as_of - buyers.HORIZON
    orders = read_input(spark, data_dir, "shop_orders")
    buyers.train_churn(warehouse, orders, cutoff)
    predictions = warehouse.table("backtests/churn").replace(
        buyers.score_churn(warehouse, orders, cutoff)
    )
    record_model_metrics(
        warehouse,
        "churn",
        cutoff,
        evaluate_classifier(predictions, "churned", "churn_probability"),
    )
    return predictions


def customer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict each buyer's 90-day spend as a forward-looking customer value, backtested on the last 90 days."""
    warehouse = Warehouse(spark, output_dir)
    cutoff = as_of - buyers.HORIZON
    orders = read_input(spark, data_dir, "shop_orders")
    buyers.train_spend(warehouse, orders, cutoff)
    predictions = warehouse.table("backtests/spend").replace(
        buyers.score_spend(warehouse, orders, cutoff)
    )
    record_model_metrics(warehouse, "spend", cutoff, buyers.evaluate_spend(predictions))
    return predictions


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value."""
    warehouse = Warehouse(spark, output_dir)
    rfm_df = materialize(
        clusters.compute_rfm_features(
            read_input(spark, data_dir, "shop_orders"), as_of
        ),
        "buyers",
    )
    clusters.train_clusters(warehouse, rfm_df)
    return clusters.assign_clusters(warehouse, rfm_df)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Recommend ten products each buyer does not own yet, backtested on first-time purchases in the last 90 days."""
    warehouse = Warehouse(spark, output_dir)
    cutoff = as_of - buyers.HORIZON
    purchases = materialize(
        recommendations.first_purchases(
            *_read_shop_tables(spark, data_dir, "order_items", "orders")
        ),
        "purchases",
    )
    owned = purchases.filter(col("first_bought") < cutoff)
    holdout = purchases.filter(col("first_bought") >= cutoff)
    recommendations.train_mixture_model(warehouse, owned)
    recommended = warehouse.table("backtests/recommendations").replace(
        recommendations.recommend(warehouse, owned)
    )
    record_model_metrics(
        warehouse,
        "recommendations",
        cutoff,
        recommendations.compute_hit_rates(recommended, owned, holdout),
    )
    return recommended


def order_return_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict the return probability of the current year's settled orders with a model trained on earlier years."""
    warehouse = Warehouse(spark, output_dir)
    cutoff = date((as_of - timedelta(days=1)).year, 1, 1)
    orders, items, products = _read_shop_tables(
        spark, data_dir, "orders", "order_items", "products"
    )
    returns.train_return_risk(warehouse, orders, items, products, cutoff)
    scored = returns.score_return_risk(
        warehouse, returns.filter_settled_orders(orders), items, products
    )
    predictions = warehouse.table("backtests/return_risk").replace(scored)
    record_model_metrics(
        warehouse,
        "return_risk",
        cutoff,
        evaluate_classifier(predictions, "returned", "return_probability"),
    )
    return predictions


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast four weeks of daily item sales per product category, backtested on the last four weeks."""
    warehouse = Warehouse(spark, output_dir)
    cutoff = as_of - demand.HORIZON
    daily_sales = materialize(
        demand.daily_demand(
            *_read_shop_tables(spark, data_dir, "order_items", "orders", "products")
        ),
        "demand",
    )
    forecast = warehouse.table("backtests/demand").replace(
        demand.forecast_demand(daily_sales, cutoff)
    )
    record_model_metrics(
        warehouse,
        "demand",
        cutoff,
        demand.evaluate_forecast(forecast, daily_sales, cutoff),
    )
    return forecast
