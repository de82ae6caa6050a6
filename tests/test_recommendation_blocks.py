"""Tests that training in customer blocks matches the reference model and recommendations with low shuffle volume."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tallyhouse.learning import blocks, recommendations
from tallyhouse.settings import BLOCK_PURCHASES
from tests.support import LARGE_DATA_CONF, frame, collect_rows, spark_settings

PAIRS_SCHEMA = "customer_id bigint, product_id bigint"


def train_reference_model(
    pairs: list[tuple[int, int]], num_components: int, iterations: int
) -> tuple[list[float], np.ndarray]:
    """Run EM on a dense purchase matrix; return per-iteration log-likelihoods and final product log probabilities."""
    customer_indices, product_indices = (
        np.unique(ids, return_inverse=True)[1] for ids in zip(*pairs)
    )
    purchase_matrix = np.zeros((customer_indices.max() + 1, product_indices.max() + 1))
    purchase_matrix[customer_indices, product_indices] = 1
    buyer_counts = purchase_matrix.sum(axis=0)
    log_likelihoods = []
    weights = np.eye(len(buyer_counts))[
        :, np.argsort(-buyer_counts, kind="stable")[:num_components]
    ]
    for _ in range(iterations):
        log_probs = np.log(
            0.9 * weights / weights.sum(axis=0)
            + 0.1 * buyer_counts[:, None] / len(pairs)
        )
        likelihoods = np.exp(purchase_matrix @ log_probs)
        log_likelihoods.append(np.log(likelihoods.mean(axis=1)).sum() / len(pairs))
        weights = purchase_matrix.T @ (
            likelihoods / likelihoods.sum(axis=1, keepdims=True)
        )
    return log_likelihoods, log_probs


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_blockwise_training_and_recommendations_match_dense_reference(
    spark, warehouse, monkeypatch
):
    rng = Random(3)
    pairs = [
        (buyer - 9, buyer % 2 * 15 + item - 4)
        for buyer in range(60)
        for item in rng.sample(range(20), 4)
    ]
    pairs += [(2**63 - 1, product) for product in (-(2**63), *range(-2, 31))] + [
        (99, product) for product in range(9)
    ]
    monkeypatch.setattr(recommendations, "_LEADING_PLACES", 7)
    with spark_settings(spark, {**LARGE_DATA_CONF, BLOCK_PURCHASES.key: "100"}):
        log_likelihoods = recommendations.train_mixture_model(
            warehouse, frame(spark, PAIRS_SCHEMA, pairs), tastes=3, tolerance=0.05
        )
        unseen_pairs = [(100, 777), (101, 777), (101, 3)]
        actual = collect_rows(
            recommendations.recommend(
                warehouse, frame(spark, PAIRS_SCHEMA, pairs + unseen_pairs), count=3
            )
        )

    expected_log_likelihoods, expected_log_probs = train_reference_model(
        pairs, 3, len(log_likelihoods)
    )
    log_probs = dict(collect_rows(warehouse.table("learned/taste_shares").read()))
    assert len(log_likelihoods) > 2 and log_likelihoods == pytest.approx(
        expected_log_likelihoods, abs=1e-10
    )
    assert np.array(
        [log_probs[product] for product in sorted(log_probs)]
    ) == pytest.approx(expected_log_probs, abs=1e-10)

    rankings = sorted(collect_rows(warehouse.table("learned/taste_rankings").read()))
    products_by_customer = defaultdict(list)
    expected = []
    for customer, product in pairs + unseen_pairs:
        products_by_customer[customer].append(product)
    for customer, products in products_by_customer.items():
        best_component = np.sum(
            [log_probs.get(product, [0, 0, 0]) for product in products], axis=0
        ).argmax()
        candidates = [
            (item, score)
            for component, _, item, score in rankings
            if component == best_component and item not in products
        ]
        expected += [
            (customer, rank, *row) for rank, row in enumerate(candidates[:3], 1)
        ]
    assert sorted(actual) == sorted(expected)


def test_training_iteration_shuffles_less_than_quarter_vector_per_purchase(
    spark, warehouse
):
    product_id_expr = "pmod(xxhash64(id), 50) * 30 + id % 30 AS product_id"
    purchases_df = spark.range(60_000).selectExpr(
        "id DIV 30 AS customer_id", product_id_expr
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    bytes_before = get_shuffle_write_bytes(spark)
    with spark_settings(
        spark, {**shuffle_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        iterations = len(
            recommendations.train_mixture_model(
                warehouse, purchases_df, tastes=16, tolerance=0.5
            )
        )
    assert (
        0
        < (get_shuffle_write_bytes(spark) - bytes_before) / iterations / 60_000
        < 16 * 8 / 4
    )


def test_single_customer_can_span_multiple_pages(spark):
    purchases_df = spark.range(1_100_000).selectExpr(
        "7 AS customer_id", "nullif(id, 5) AS product_id"
    )
    purchase_blocks = blocks.build_purchase_blocks(purchases_df)
    vectors_df = (
        purchase_blocks.products()
        .filter("product_id = 1099999")
        .selectExpr("*", "array(0D, 1D) AS vector")
    )
    assert collect_rows(purchase_blocks.largest_sums(vectors_df, 2)) == [
        (7, 1_099_999, 1)
    ]
