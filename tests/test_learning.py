"""Tests that evaluate predictions on the holdout period against independently computed labels and baselines."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice
from random import Random

import numpy
import pandas
import pytest
from pyspark.sql.functions import col

from tallyhouse.catalog import get_queries
from tallyhouse.learning import buyers, clusters, queries, recommendations
from tallyhouse.learning.evaluation import model_metrics_table
from tallyhouse.schemas import FEEDS
from tallyhouse.sources.inputs import read_input
from tallyhouse.specs import spec_sql
from tests.shop_rows import TODAY, order
from tests.support import (
    assert_matches_spec,
    assert_rows_equal,
    frame,
    collect_rows,
    run_sql,
    write_inputs,
)

QUARTER_AGO = date(2025, 4, 2)
NEW_YEAR = date(2025, 1, 1)
FOUR_WEEKS_AGO = date(2025, 6, 3)


def roc_auc(labels: pandas.Series, scores: pandas.Series) -> float:
    positive_scores = scores[labels].to_numpy()[:, None]
    negative_scores = scores[~labels].to_numpy()
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


def read_quality_metrics(warehouse) -> dict[str, float]:
    return dict(collect_rows(model_metrics_table(warehouse).read(), "metric", "value"))


def first_purchases(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Split each customer's products into training and holdout sets by first purchase date."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, day in collect_rows(
        run_sql(data_dir, spec_sql("first_purchases"))
    ):
        (train if day < QUARTER_AGO else holdout)[customer].add(product)
    return dict(train), dict(holdout)


def test_churn_model_meets_auc_and_calibration_thresholds(
    spark, warehouse, sample_shop
):
    predictions_df = queries.churn_prediction(spark, sample_shop, warehouse.folder)
    assert_matches_spec(
        predictions_df.drop("churn_probability"), "churn_labels", sample_shop
    )

    pdf = predictions_df.toArrow().to_pandas()
    auc = roc_auc(pdf.churned, pdf.churn_probability)
    assert auc >= 0.8 and read_quality_metrics(warehouse)["auc"] == pytest.approx(
        auc, abs=1e-3
    )
    assert abs(pdf.churn_probability.mean() - pdf.churned.mean()) <= 0.08

    rescored_df = buyers.score_churn(
        warehouse, read_input(spark, sample_shop, "shop_orders"), QUARTER_AGO
    )
    assert collect_rows(rescored_df) == collect_rows(predictions_df)


def test_spend_forecast_beats_previous_quarter_baseline(spark, warehouse, sample_shop):
    predictions_df = queries.customer_spend_forecast(
        spark, sample_shop, warehouse.folder
    )
    assert_matches_spec(
        predictions_df.drop("predicted_spend"), "quarterly_spend", sample_shop
    )

    pdf = predictions_df.toArrow().to_pandas()
    mae = (pdf.predicted_spend - pdf.actual_spend).abs().mean()
    assert mae < (pdf.previous_spend - pdf.actual_spend).abs().mean()
    assert pdf.predicted_spend.sum() == pytest.approx(pdf.actual_spend.sum(), rel=0.3)
    assert read_quality_metrics(warehouse)["mean_absolute_error"] == pytest.approx(mae)


def test_clustering_has_low_inertia_and_assigns_new_customers(
    spark, warehouse, sample_shop
):
    clustered_df = queries.customer_clusters(spark, sample_shop, warehouse.folder)
    pdf = clustered_df.toArrow().to_pandas()
    log_features = numpy.log1p(pdf[list(clusters.RFM_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_errors = (
        scaled_features - scaled_features.groupby(pdf.cluster).transform("mean")
    ) ** 2
    assert set(pdf.cluster) == set(range(5))
    assert (
        squared_errors.to_numpy().sum() <= 0.33 * (scaled_features**2).to_numpy().sum()
    )

    unseen_df = clustered_df.withColumnRenamed("cluster", "expected").withColumn(
        "customer_id", -col("customer_id")
    )
    assert (
        clusters.assign_clusters(warehouse, unseen_df)
        .where("cluster <> expected")
        .isEmpty()
    )


def test_rfm_features_use_prior_orders_and_sum_only_positive_amounts(spark, tmp_path):
    refund = order(2, order_date=date(2025, 6, 30), total_amount=Decimal(-40))
    orders = [
        order(1),
        order(1),
        refund,
        order(3, order_date=TODAY),
        order(4, customer_id=2, total_amount=None),
    ]
    clustered_df = queries.customer_clusters(
        spark, write_inputs(tmp_path, shop_orders=orders)
    )
    assert collect_rows(clustered_df, "customer_id", *clusters.RFM_FEATURES) == [
        (1, 1, 3, 200.0),
        (2, 30, 1, 0.0),
    ]


def test_mixture_model_trains_until_convergence(spark, warehouse):
    rng = Random(2)
    purchases = [
        (buyer, buyer % 2 * 20 + product)
        for buyer in range(80)
        for product in rng.sample(range(25), 4)
    ]
    purchases = frame(spark, "customer_id bigint, product_id bigint", purchases)
    *gains, last_gain = numpy.diff(
        recommendations.train_mixture_model(
            warehouse, purchases, tastes=2, tolerance=0.002
        )
    )
    assert len(gains) >= 3 and min(gains) > 0.002 >= abs(last_gain)


def test_buyers_with_identical_features_share_one_cluster(spark, warehouse):
    features_df = frame(
        spark, "recency_days int, frequency bigint, monetary double", [(3, 1, 0.1)] * 7
    )
    clusters.train_clusters(warehouse, features_df)
    assert set(
        collect_rows(clusters.assign_clusters(warehouse, features_df), "cluster")
    ) == {(0,)}


def test_recommendation_hit_rate_beats_popularity_baseline(
    spark, warehouse, sample_shop
):
    train, holdout = first_purchases(sample_shop)
    popularity = Counter(product for products in train.values() for product in products)
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_recs = {
        customer: set(
            islice((product for product in best_sellers if product not in products), 10)
        )
        for customer, products in train.items()
    }

    def hit_rate(recs: dict[int, set]) -> float:
        return numpy.mean(
            [
                bool(recs.get(customer, set()) & products)
                for customer, products in holdout.items()
            ]
        )

    pdf = (
        queries.product_recommendations(spark, sample_shop, warehouse.folder)
        .toArrow()
        .to_pandas()
    )
    model_recs = pdf.groupby("customer_id").product_id.agg(set).to_dict()
    assert hit_rate(model_recs) >= 1.1 * hit_rate(baseline_recs)
    assert read_quality_metrics(warehouse)["hit_rate"] == pytest.approx(
        hit_rate(model_recs)
    )
    assert read_quality_metrics(warehouse)["naive_hit_rate"] == pytest.approx(
        hit_rate(baseline_recs)
    )


def test_recommends_up_to_ten_unpurchased_products_per_buyer(spark, messy_shop):
    train, _ = first_purchases(messy_shop)
    sold_products = set().union(*train.values())
    pdf = (
        queries.product_recommendations(spark, messy_shop)
        .toArrow()
        .to_pandas()
        .sort_values("position")
    )
    assert set(pdf.customer_id) == {
        customer for customer, products in train.items() if products != sold_products
    }
    for customer, recs in pdf.groupby("customer_id"):
        candidates = sold_products - train[customer]
        assert list(recs.position) == list(range(1, min(len(candidates), 10) + 1))
        assert recs.product_id.is_unique and set(recs.product_id) <= candidates
        assert recs.score.is_monotonic_decreasing


def test_return_risk_model_meets_auc_and_calibration_thresholds(
    spark, warehouse, sample_shop
):
    predictions_df = queries.order_return_risk(spark, sample_shop, warehouse.folder)
    assert_matches_spec(
        predictions_df.drop("return_probability"), "return_labels", sample_shop
    )

    pdf = predictions_df.toArrow().to_pandas()
    auc = roc_auc(pdf.returned, pdf.return_probability)
    assert auc >= 0.7 and read_quality_metrics(warehouse)["auc"] == pytest.approx(
        auc, abs=1e-3
    )
    assert abs(pdf.return_probability.mean() - pdf.returned.mean()) <= 0.03


def test_demand_forecast_beats_seasonal_naive_baseline(spark, warehouse, data_root):
    data_dir = str(data_root / "sf0.1")
    daily_rows = collect_rows(run_sql(data_dir, spec_sql("daily_demand")))
    demand = Counter(
        {
            (category, (day - FOUR_WEEKS_AGO).days): items
            for category, day, items in daily_rows
        }
    )

    pdf = (
        queries.category_demand_forecast(spark, data_dir, warehouse.folder)
        .toArrow()
        .to_pandas()
    )
    keys = [
        (category, (day - FOUR_WEEKS_AGO).days)
        for category, day in zip(pdf.category, pdf.order_day)
    ]
    assert sorted(keys) == sorted(
        {
            (category, step)
            for category, offset in demand
            if offset < 0
            for step in range(28)
        }
    )
    assert list(pdf.actual_items) == [demand[key] for key in keys]

    def rmse(forecast) -> float:
        return ((pdf.actual_items - forecast) ** 2).mean() ** 0.5

    baseline_rmse = rmse([demand[category, step % 7 - 7] for category, step in keys])
    assert rmse(pdf.forecast_items) < baseline_rmse
    assert read_quality_metrics(warehouse)[
        "naive_root_mean_squared_error"
    ] == pytest.approx(baseline_rmse)


@pytest.mark.parametrize(
    ("query", "cutoff", "columns"),
    [
        (queries.churn_prediction, QUARTER_AGO, ["customer_id", "churn_probability"]),
        (
            queries.customer_spend_forecast,
            QUARTER_AGO,
            ["customer_id", "predicted_spend"],
        ),
        (
            queries.product_recommendations,
            QUARTER_AGO,
            ["customer_id", "position", "score"],
        ),
        (queries.order_return_risk, NEW_YEAR, ["order_id", "return_probability"]),
        (
            queries.category_demand_forecast,
            FOUR_WEEKS_AGO,
            ["category", "order_day", "forecast_items"],
        ),
    ],
)
def test_predictions_on_dirty_data_are_finite_and_have_no_leakage(
    spark, messy_shop, tmp_path, query, cutoff, columns
):
    tables = {
        feed.base_table: run_sql(messy_shop, f"FROM {feed.base_table}").to_pylist()
        for feed in FEEDS
    }
    flipped_status = {"completed": "returned", "returned": "completed"}
    for row in tables["shop_orders"]:
        if row["order_date"] and row["order_date"] >= cutoff:
            row["order_status"] = flipped_status.get(row["order_status"])

    predictions = collect_rows(query(spark, messy_shop), *columns)
    assert predictions and all(0 <= row[-1] < numpy.inf for row in predictions)
    assert_rows_equal(
        collect_rows(query(spark, write_inputs(tmp_path, **tables)), *columns),
        predictions,
    )


@pytest.mark.parametrize("name", get_queries("learning"))
def test_empty_input_produces_no_predictions(spark, empty_shop, name):
    assert collect_rows(get_queries("learning")[name](spark, empty_shop)) == []
