"""Exact frequent itemset mining for baskets of any size.

Candidates are generated by extending frequent itemsets one item at a time (Apriori), which avoids enumerating every
combination in a basket. Three further optimizations handle large baskets without truncating or dropping any:

- Identical large baskets, such as recurring orders, are deduplicated into a single weighted basket.
- An itemset with support n occurs in a basket that is not among the n - 1 largest baskets of any of its items. Each
  item's largest baskets are therefore excluded from candidate generation, and are only probed for the few
  candidates that they could make frequent. The benefit grows with the number of items.
- Each large basket is split into blocks, and each pair of blocks is processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import skew_join, having_key
from tallyhouse.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
)

# Baskets with more items than this are considered large and are split into blocks of roughly this size.
BLOCK_ITEMS = 64


class Baskets:
    """Frequent itemset miner over the distinct, non-null (`basket`, `item`) pairs of a DataFrame.

    `combinations` is the running count of candidate itemsets generated across baskets, which dominates the cost.
    """

    def __init__(self, rows: DataFrame, block_items: int = BLOCK_ITEMS):
        basket_items = materialize(
            rows.select("basket", "item").dropna().distinct(), "basket-items"
        )
        sizes = basket_items.groupBy("basket").agg(
            count("*").alias("size"), bit_xor(xxhash64("item")).alias("digest")
        )
        sizes, self.count = materialize_with_metric(sizes, "basket-sizes", count("*"))
        weights = materialize(
            _weight_duplicate_baskets(
                sizes.filter(col("size") > block_items), basket_items
            ),
            "basket-weights",
        )
        num_blocks = coalesce(ceil(col("large_size") / block_items), lit(1))
        weighted_items = skew_join(basket_items, weights, "basket", "left").fillna(
            1, ["weight"]
        )
        self._members = weighted_items.filter("weight > 0").withColumn(
            "blocks", num_blocks
        )
        self._in_large = materialize(
            self._members.filter("large_size IS NOT NULL"), "large-baskets"
        )
        large_basket_weight = when(isnotnull("large_size"), col("weight"))
        support_aggs = F.sum("weight").alias("baskets"), sum_or_zero(
            large_basket_weight
        ).alias("large_baskets")
        self._items = materialize(
            self._members.groupBy("item").agg(*support_aggs), "item-baskets"
        )
        self.combinations = 0

    def item_counts(self) -> DataFrame:
        """Return each `item` with the number of `baskets` that contain it."""
        return self._items.select("item", "baskets")

    def frequent_sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """Return itemsets of 2 to `max_size` ascending `items` whose support (`baskets`) is at least `min_baskets`."""
        # Spark pushes the rank limit below the shuffle, so this window stays cheap even for heavily skewed items.
        size_window = Window.partitionBy("item").orderBy(desc("large_size"), "basket")
        largest = self._in_large.withColumn(
            "rank", row_number().over(size_window)
        ).filter(col("rank") < min_baskets)
        excluded = largest.withColumn(
            "so_far", F.sum("weight").over(size_window)
        ).filter(col("so_far") < min_baskets)
        excluded = materialize(excluded.select("basket", "item"), "largest-baskets")
        frequent_items = self._items.filter(col("baskets") >= min_baskets).drop(
            "baskets"
        )
        basket_itemsets = skew_join(
            self._members, excluded, ["basket", "item"], "left_anti"
        )
        basket_itemsets = skew_join(basket_itemsets, frequent_items, "item")

        results = []
        prefix_columns = []
        checkpoints = IterationCheckpoints("set-baskets")
        for size in range(2, max_size + 1):
            candidates = _extend(basket_itemsets, prefix_columns)
            prefix_columns = [*prefix_columns, f"item_{size - 1}"]
            frequent = self._count(
                candidates, [*prefix_columns, "item"], excluded, min_baskets
            )
            if size < max_size:
                frequent = materialize(frequent, "frequent-sets")
                basket_itemsets = checkpoints.write(
                    skew_join(
                        candidates, frequent, [*prefix_columns, "item"], "left_semi"
                    )
                )
            results.append(
                frequent.select(
                    array(*prefix_columns, "item").alias("items"), "baskets"
                )
            )
        return reduce(DataFrame.unionByName, results)

    def _count(
        self,
        candidates: DataFrame,
        item_columns: Sequence[str],
        excluded: DataFrame,
        min_baskets: int,
    ) -> DataFrame:
        """Return the frequent candidates, including support from baskets excluded during candidate generation."""
        count_aggs = F.sum("weight").alias("count"), count("*").alias("yields")
        candidate_counts = candidates.groupBy(*item_columns, "large_baskets").agg(
            *count_aggs
        )
        candidate_counts, combinations = materialize_with_metric(
            candidate_counts, "candidate-sets", sum_or_zero("yields")
        )
        self.combinations += combinations
        viable_candidates = candidate_counts.filter(
            col("count") + col("large_baskets") >= min_baskets
        )

        itemsets = viable_candidates.filter("large_baskets > 0").select(
            array(*item_columns).alias("items")
        )
        probes = (
            skew_join(itemsets.withColumn("item", explode("items")), excluded, "item")
            .drop("item")
            .distinct()
        )
        item_matches = skew_join(
            probes.withColumn("item", explode("items")),
            self._in_large,
            ["basket", "item"],
        )
        full_matches = (
            item_matches.groupBy("items", "basket", "weight")
            .count()
            .filter(col("count") == len(item_columns))
        )
        probed_support = full_matches.select(
            *(col("items")[i] for i in range(len(item_columns))), "weight"
        )
        support = (
            viable_candidates.select(*item_columns, "count")
            .union(probed_support)
            .groupBy(*item_columns)
            .agg(F.sum("count").alias("baskets"))
        )
        return support.filter(col("baskets") >= min_baskets)


def _weight_duplicate_baskets(
    large_baskets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return each large `basket` with its `large_size` and a deduplication `weight`.

    Among identical baskets, the lowest id is weighted by the number of baskets and the rest get 0. Size and digest
    only identify candidate duplicates, which are confirmed by comparing their items.
    """
    canonical_baskets = large_baskets.groupBy("size", "digest").agg(
        F.min("basket").alias("first")
    )
    candidates = skew_join(large_baskets, canonical_baskets, ["size", "digest"]).filter(
        "basket <> first"
    )
    if candidates.isEmpty():
        return large_baskets.selectExpr("basket", "size AS large_size", "1L AS weight")
    canonical_items = having_key(
        basket_items.withColumnRenamed("basket", "first"), candidates.select("first")
    )
    shared_items = skew_join(
        skew_join(basket_items, candidates, "basket"),
        canonical_items,
        ["first", "item"],
    )
    duplicates = (
        shared_items.groupBy("basket", "first", "size").count().filter("count = size")
    )
    weight_deltas = duplicates.selectExpr(
        "stack(2, basket, -1, first, 1) AS (basket, weight)", "size"
    )
    weights = large_baskets.selectExpr("basket", "1 AS weight", "size").unionByName(
        weight_deltas
    )
    return weights.groupBy("basket", col("size").alias("large_size")).agg(
        F.sum("weight").alias("weight")
    )


def _extend(basket_itemsets: DataFrame, prefix_columns: Sequence[str]) -> DataFrame:
    """Generate size k + 1 candidates per basket by pairing frequent k-itemsets that differ only in the last `item`."""
    block_pairs = (
        basket_itemsets.withColumn("block", pmod(xxhash64("item"), "blocks"))
        .withColumn("partner", explode(expr("sequence(0, blocks - 1)")))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("basket", "weight", "blocks", *prefix_columns, "low", "high")
        .agg(
            sort_array(collect_list(struct("item", "large_baskets", "block"))).alias(
                "cell"
            )
        )
    )
    return (
        block_pairs.selectExpr("*", "posexplode(cell) AS (position, first)")
        .selectExpr("*", "explode(slice(cell, position + 2, size(cell))) AS second")
        .filter("low = high OR first.block <> second.block")
        .selectExpr(
            "basket",
            "weight",
            "blocks",
            *prefix_columns,
            f"first.item AS item_{len(prefix_columns) + 1}",
            "second.item AS item",
            "least(first.large_baskets, second.large_baskets) AS large_baskets",
        )
    )
