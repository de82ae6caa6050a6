"""Top-N product recommendations for each buyer.

The model is a mixture of multinomials fitted by expectation-maximization (EM). Each mixture component, called a taste,
has its own product ranking. Every step aggregates over purchases, one block of customers at a time. There is no
product-product or buyer-product cross join, so the cost is linear in the number of purchases.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    posexplode,
    rint,
    row_number,
    sequence,
)

from tallyhouse.analytics.facts import purchases
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.learning.blocks import build_purchase_blocks
from tallyhouse.operators.joins import skew_join, having_key
from tallyhouse.operators.ordered import in_order, total
from tallyhouse.sources.scratch import materialize, materialize_with_metric
from tallyhouse.sources.warehouse import Warehouse

_SHARES = "learned/taste_shares"
_RANKINGS = "learned/taste_rankings"

# Weight of global popularity in each component. This smoothing avoids zero probabilities for unobserved products.
_POPULARITY_WEIGHT = 0.1

# Convergence threshold on the improvement in log-likelihood per purchase between iterations.
TOLERANCE = 1e-3

# Number of top ranks to broadcast per ranking. Only buyers who own about this many products or more need the rest.
_LEADING_PLACES = 512

# Maximum number of candidate ranks that a task explodes from one row for one buyer.
_RANKS_PER_ROW = 10_000


def first_purchases(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each distinct customer-product pair with the date of its first completed order."""
    order_customers = (
        purchases(orders)
        .groupBy("order_id", "customer_id")
        .agg(F.min("order_date").alias("order_date"))
    )
    return (
        skew_join(
            items.select("order_id", "product_id").dropna(), order_customers, "order_id"
        )
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_date").alias("first_bought"))
    )


def train_mixture_model(
    warehouse: Warehouse,
    owned: DataFrame,
    tastes: int = 16,
    tolerance: float = TOLERANCE,
) -> list[float]:
    """Fit the model on distinct customer-product pairs and save each component's product shares and ranking.

    Training stops at the first iteration that improves the log-likelihood per purchase by no more than `tolerance`.
    Return that log-likelihood at initialization and after each iteration.
    """
    blocks = build_purchase_blocks(owned)
    popularity = materialize(blocks.products(), "popularity")
    # Seed each component with one best-seller, so it initially represents that product's buyers.
    seed_ids = [
        row.product_id
        for row in popularity.orderBy(desc("buyers"), "product_id").take(tastes)
    ] or [0]
    tastes = len(seed_ids)
    initial_weights = array(
        *((col("product_id") == seed_id).cast("double") for seed_id in seed_ids)
    )
    shares, _ = _compute_log_shares(
        popularity.withColumns({"weights": initial_weights, "figure": lit(0.0)}), tastes
    )

    log_likelihoods = []
    while True:
        updated_shares, log_likelihood = _compute_log_shares(
            blocks.round_trip(
                _compute_log_lifts(shares, tastes), tastes, _softmax_in_place
            ),
            tastes,
        )
        log_likelihoods.append(log_likelihood)
        if (
            len(log_likelihoods) > 1
            and log_likelihood - log_likelihoods[-2] <= tolerance
        ):
            break
        shares = updated_shares

    shares = warehouse.table(_SHARES).replace(
        shares.select("product_id", "log_shares"), {"tastes": tastes}
    )
    scored = shares.select(
        "product_id", posexplode("log_shares").alias("taste", "score")
    )
    # Round so that floating-point summation order cannot affect how tied products are ranked.
    scored = scored.withColumn("score", exp(rint(col("score") * 1e6) / 1e6))
    warehouse.table(_RANKINGS).replace(_rank_products(scored, "taste"))
    return log_likelihoods


def recommend(warehouse: Warehouse, owned: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top `count` unowned products from the saved ranking of their most likely component."""
    shares_table = warehouse.table(_SHARES)
    blocks = build_purchase_blocks(owned)
    shares = skew_join(blocks.products(), shares_table.read(), "product_id").withColumn(
        "floor", array_min("log_shares")
    )
    tastes = shares_table.note("tastes")
    rankings = warehouse.table(_RANKINGS).read()
    customers = blocks.largest_sums(
        _compute_log_lifts(shares, tastes), tastes
    ).withColumnRenamed("largest", "taste")
    customers, max_owned = materialize_with_metric(
        customers, "tastes", expr("nvl(max(owns), 0)")
    )

    fits_in_prefix = col("owns") + count <= _LEADING_PLACES
    recommended = _top_unowned_from_prefix(
        customers.filter(fits_in_prefix), rankings, owned, count
    )
    if max_owned + count <= _LEADING_PLACES:
        return recommended
    large_buyers = materialize(customers.filter(~fits_in_prefix), "large-buyers")
    candidates = having_key(
        rankings.filter(col("place") < max_owned + count), large_buyers.select("taste")
    )
    return recommended.union(
        _top_unowned(
            large_buyers,
            candidates,
            having_key(owned, large_buyers.select("customer_id")),
            count,
        )
    )


def compute_hit_rates(
    recommended: DataFrame, owned: DataFrame, holdout: DataFrame, count: int = 10
) -> DataFrame:
    """Compute the hit rate: the fraction of customers in `holdout` who bought a product recommended to them.

    The popularity baseline recommends the `count` unowned products with the most buyers. It scores a hit if fewer
    than `count` unowned products rank above the customer's best-ranked holdout purchase.
    """
    best_sellers = _rank_products(
        materialize(
            owned.groupBy("product_id").agg(F.count("*").alias("score")), "popularity"
        )
    )
    outcomes = (
        skew_join(holdout, best_sellers, "product_id", "left")
        .join(
            recommended.select("customer_id", "product_id", "position"),
            ["customer_id", "product_id"],
            "left",
        )
        .groupBy("customer_id")
        .agg(
            (F.count("position") > 0).alias("is_hit"),
            F.min("place").alias("best_place"),
        )
    )
    outcomes = materialize(outcomes, "next-purchases")
    owned_ranked_above = (
        skew_join(skew_join(owned, outcomes, "customer_id"), best_sellers, "product_id")
        .groupBy("customer_id")
        .agg(count_if(col("place") < col("best_place")).alias("owned_before"))
    )
    # Null for cold-start customers (no earlier purchases), who get no recommendations from either method.
    is_naive_hit = col("best_place") - col("owned_before") < count
    return outcomes.join(owned_ranked_above, "customer_id", "left").agg(
        F.count("*").alias("rows"),
        safe_divide(count_if("is_hit"), F.count("*")).alias("hit_rate"),
        safe_divide(count_if(is_naive_hit), F.count("*")).alias("naive_hit_rate"),
    )


def _component_array_expr(template: str, tastes: int) -> str:
    return f"array({', '.join(map(template.format, range(tastes)))})"


def _compute_log_shares(weights: DataFrame, tastes: int) -> tuple[DataFrame, float]:
    """Compute each product's log share of each component's purchases from its `buyers` and `weights` (M-step).

    `floor` is the log share from popularity smoothing alone. The floors and `figure` values sum to the log-likelihood
    of the iteration that produced the weights, which is returned as a mean per purchase.
    """
    weight_sums_sql = _component_array_expr("sum(weights[{0}])", tastes)
    log_likelihood_sql = f"nvl(sum(figure + buyers * ln(buyers)) / sum(buyers) + ln({_POPULARITY_WEIGHT}D / sum(buyers)), 0)"
    totals_expr = expr(
        f"struct(sum(buyers) AS buyers, {weight_sums_sql} AS weights, {log_likelihood_sql} AS likelihood)"
    )
    weights, totals = materialize_with_metric(weights, "taste-weights", totals_expr)
    popularity_sql = f"buyers * {_POPULARITY_WEIGHT / (totals.buyers or 1)}D"
    log_shares = (
        expr(
            f"ln(weights[{taste}] / {weight or 1}D * {1 - _POPULARITY_WEIGHT}D + {popularity_sql})"
        )
        for taste, weight in enumerate(totals.weights)
    )
    floor = expr(f"ln({popularity_sql})").alias("floor")
    return (
        weights.select(
            "product_id", "blocks", array(*log_shares).alias("log_shares"), floor
        ),
        totals.likelihood,
    )


def _compute_log_lifts(shares: DataFrame, tastes: int) -> DataFrame:
    """Add `vector` as `log_shares` minus `floor`. An offset shared by all components does not affect the posterior."""
    return shares.withColumn(
        "vector", expr(_component_array_expr("log_shares[{0}] - floor", tastes))
    )


def _softmax_in_place(scores: np.ndarray) -> float:
    """Convert each customer's scores to component probabilities in place and return the total log-likelihood."""
    max_scores = scores.max(axis=0)
    scores -= max_scores
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    scores /= sum_exp
    return float((max_scores + np.log(sum_exp / len(scores))).sum())


def _rank_products(scored: DataFrame, *keys: str) -> DataFrame:
    """Assign zero-based ranks to the products in each group by descending score, breaking ties by product ID."""
    ordered = in_order(
        scored.withColumn("descending", -col("score")),
        keys,
        ["descending", "product_id"],
    )
    return ordered.fold(earlier={"place": total(lit(1))}).rows.select(
        *keys, "place", "product_id", "score"
    )


def _top_unowned_from_prefix(
    customers: DataFrame, rankings: DataFrame, owned: DataFrame, count: int
) -> DataFrame:
    """Compute `_top_unowned` in one row per customer, for those guaranteed `count` results in the broadcast prefix."""
    top_ranked = rankings.filter(col("place") < _LEADING_PLACES)
    ranking_arrays = top_ranked.groupBy("taste").agg(
        expr("sort_array(collect_list((place, product_id))).product_id AS ranking")
    )
    owned_in_prefix = (
        owned.join(broadcast(top_ranked), "product_id", "left_semi")
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(collect_set("product_id").alias("taken"))
    )
    unowned = expr(
        f"slice(array_except(slice(ranking, 1, int(owns) + {count}), nvl(taken, array())), 1, {count})"
    )
    return (
        customers.join(owned_in_prefix, "customer_id", "left")
        .join(broadcast(ranking_arrays), "taste")
        .select(
            "customer_id", "taste", posexplode(unowned).alias("before", "product_id")
        )
        .join(broadcast(top_ranked), ["taste", "product_id"])
        .select(
            "customer_id", (col("before") + 1).alias("position"), "product_id", "score"
        )
    )


def _top_unowned(
    customers: DataFrame, rankings: DataFrame, owned: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top `count` unowned products. With n owned, only the top n + `count` ranks are needed."""
    max_rank = col("owns") + (count - 1)
    candidate_ranks = (
        customers.select("customer_id", "taste", "owns")
        .withColumn("start", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_ROW))))
        .repartition("customer_id", "start")
        .withColumn(
            "place",
            explode(
                sequence("start", least(col("start") + (_RANKS_PER_ROW - 1), max_rank))
            ),
        )
    )
    # Spark's size estimate ignores rows added by explode, so the candidate ranks must never be broadcast.
    return (
        skew_join(candidate_ranks.hint("merge"), rankings, ["taste", "place"])
        .join(owned, ["customer_id", "product_id"], "left_anti")
        .withColumn(
            "position",
            row_number().over(Window.partitionBy("customer_id").orderBy("place")),
        )
        .filter(col("position") <= count)
        .select("customer_id", "position", "product_id", "score")
    )
