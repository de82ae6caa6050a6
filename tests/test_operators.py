"""Tests comparing the generic operators with brute-force implementations on synthetic, skewed data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, spark_partition_id

from tallyhouse.operators.graphs import connected_components, shortest_paths
from tallyhouse.operators.itemsets import Baskets
from tallyhouse.operators.joins import (
    FORCE_SKEW_SPLIT,
    SKEWED_BLOCK_FACTOR,
    skew_join,
    having_key,
    anti_join,
    right_skewed_left_join,
    range_join,
)
from tallyhouse.operators.merge import find_matches, upsert
from tallyhouse.operators.ordered import highest, in_order, lowest, total
from tallyhouse.operators.quantiles import frequency_distribution, quantile
from tallyhouse.operators.series import fill_calendar
from tallyhouse.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_CONF,
    executed_plan,
    frame,
    ordered,
    collect_rows,
    spark_settings,
)

# Lower the AQE thresholds so that a few kilobytes are handled like gigabytes on a cluster.
SKEW_SENSITIVE_CONF = LARGE_DATA_CONF | {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def generate_skewed_key(rng: Random) -> int | None:
    return rng.choice([1, 1, None, rng.randrange(5), rng.randrange(40)])


@pytest.mark.parametrize("is_forced", ["true", "false"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, how, is_forced
):
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    with spark_settings(spark, SKEW_SENSITIVE_CONF | {FORCE_SKEW_SPLIT: is_forced}):
        joined_df = skew_join(df, df.groupBy("key").count(), "key", how).withColumn(
            "task", spark_partition_id()
        )
        key_stats_df = joined_df.groupBy("key").agg(
            F.count("noise"), F.max("noise"), F.size(collect_set("task"))
        )
        (hot_key_stats,) = [row[1:] for row in key_stats_df.collect() if row.key == 0]
    assert "skew=true" in executed_plan(key_stats_df)
    assert hot_key_stats[0] == 20_000 and hot_key_stats[2] >= 8


def test_skew_join_rejects_join_type_with_unsplittable_left_side(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_null_safe_matching_is_opt_in_and_duplicate_keys_do_not_fan_out(spark):
    df = frame(spark, "key int", [(1,), (2,), (None,)])
    keys_df = frame(spark, "key int", [(1,), (1,), (None,)])
    assert collect_rows(having_key(df, keys_df)) == [(1,)]
    assert collect_rows(anti_join(df, keys_df)) == [(2,), (None,)]
    assert collect_rows(having_key(df, keys_df, nulls_match=True)) == [(1,), (None,)]
    assert collect_rows(anti_join(df, keys_df, nulls_match=True)) == [(2,)]


def test_right_skewed_left_join_matches_standard_left_join(spark):
    rng = Random(1)
    left = frame(
        spark, "key int, a int", [(key, i) for i, key in enumerate([1, 1, 2, 99, None])]
    )
    right = frame(
        spark, "key int, b int", [(generate_skewed_key(rng), i) for i in range(60)]
    )
    assert collect_rows(right_skewed_left_join(left, right, "key")) == collect_rows(
        left.join(right, "key", "left")
    )


@pytest.mark.parametrize("reach", [0, 1, 7])
def test_range_join_returns_each_pair_in_range_once(spark, reach):
    rng = Random(reach)
    left, right = (
        [(generate_skewed_key(rng), rng.randint(-30, 30), i) for i in range(120)]
        for _ in range(2)
    )
    input_dfs = frame(spark, "key int, at bigint, a int", left), frame(
        spark, "key int, at bigint, b int", right
    )
    expected = (
        (a, b)
        for left_key, left_at, a in left
        for right_key, right_at, b in right
        if left_key is not None
        and left_key == right_key
        and abs(left_at - right_at) <= reach
    )
    assert collect_rows(
        range_join(*input_dfs, "key", "at", reach), "a", "b"
    ) == ordered(expected)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["whole", "sliced"])
def test_fold_aggregates_preceding_and_following_rows_within_group(spark, settings):
    rng = Random(2)
    rows = [
        (generate_skewed_key(rng), at, rng.choice([None, rng.randint(-50, 50)]))
        for at in [None, *range(300)]
    ]
    rng.shuffle(rows)

    def compute_expected(key: int | None, at: int | None) -> tuple:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: -1 if row[1] is None else row[1],
        )
        index = [row[1] for row in group].index(at)
        before, after = (
            [row[2] for row in part if row[2] is not None]
            for part in (group[:index], group[index + 1 :])
        )
        return key, at, sum(before), max(before, default=None), min(after, default=None)

    value = col("value")
    with spark_settings(spark, settings):
        groups = in_order(
            frame(spark, "key int, at int, value bigint", rows), ["key"], ["at"]
        )
        result = groups.fold(
            earlier={"sum": total(value), "max": highest(value)},
            later={"min": lowest(value)},
        )
        assert collect_rows(result.rows, "key", "at", "sum", "max", "min") == ordered(
            compute_expected(*row[:2]) for row in rows
        )
    assert groups.is_sliced == bool(settings)


def test_global_ordering_is_distributed_across_partitions(spark):
    with spark_settings(spark, SKEW_SENSITIVE_CONF):
        numbered_df = (
            in_order(spark.range(20_000), [], ["id"])
            .fold(earlier={"place": total(lit(1))})
            .rows
        )
        rows = collect_rows(numbered_df.withColumn("task", spark_partition_id()))
    assert all(row_id == row_index for row_id, row_index, _ in rows)
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 5
    )


def test_plan_stays_small_with_many_shuffle_partitions(spark):
    with spark_settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": 500}):
        numbered_df = (
            in_order(spark.range(10_000), [], ["id"])
            .fold(earlier={"place": total(lit(1))})
            .rows
        )
        assert len(executed_plan(numbered_df)) < 50_000
        assert numbered_df.filter("id <> place").isEmpty()


def test_quantiles_are_exact_when_groups_span_partitions(spark):
    rng = Random(3)
    probabilities = [Fraction(1, 5), Fraction(1, 2), Fraction(95, 100), Fraction(1)]
    rows = [(generate_skewed_key(rng), rng.randrange(60)) for _ in range(400)]
    values_by_key = {
        key: sorted(value for row_key, value in rows if row_key == key)
        for key, _ in rows
    }
    with spark_settings(spark, LARGE_DATA_CONF):
        distribution_df = frequency_distribution(
            frame(spark, "key int, value int", rows), ["key"], "value"
        )
        actual = collect_rows(
            distribution_df.groupBy("key").agg(
                *(quantile("value", p).alias(str(p)) for p in probabilities)
            )
        )
    assert actual == ordered(
        (key, *(values[math.ceil(p * len(values)) - 1] for p in probabilities))
        for key, values in values_by_key.items()
    )


def test_fill_calendar_fills_gaps_from_first_period_through_end_date(spark):
    january, february, march, april, june = (
        date(2025, month, 1) for month in (1, 2, 3, 4, 6)
    )
    series_df = frame(
        spark, "month date, orders int", [(march, 7), (january, 5), (june, 9)]
    )
    filled_df = fill_calendar(series_df, "month", "month", through=april)
    assert collect_rows(filled_df) == [
        (january, 5),
        (february, 0),
        (march, 7),
        (april, 0),
    ]


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = Random(4).sample(range(-20, 130), 150)
    leaves = range(500, 600)
    edges = [
        *pairwise(chain),
        *((leaf, 999) for leaf in leaves),
        (500, 999),
        (2000, 2000),
    ]
    expected = [
        *((node, -20) for node in chain),
        *((node, 500) for node in [*leaves, 999]),
    ]
    components_df = connected_components(frame(spark, "a bigint, b bigint", edges))
    assert collect_rows(components_df) == ordered(
        (node, root) for node, root in expected if node != root
    )


def test_shortest_paths_matches_breadth_first_search(spark):
    edges = [*pairwise(range(12)), (2, 5), (2, 5), (9, 7), (20, 20)]

    def run_bfs(source: int):
        visited, frontier, distance = set(), {source}, 0
        while (
            frontier := {target for start, target in edges if start in frontier}
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            yield from ((source, target, distance) for target in frontier)

    paths_df = shortest_paths(frame(spark, "source int, target int", edges))
    assert collect_rows(paths_df) == ordered(
        path for source in range(21) for path in run_bfs(source)
    )


@pytest.mark.parametrize(
    "block_items", [3, 64], ids=["most baskets are large", "one basket is large"]
)
def test_frequent_itemsets_match_brute_force_counts(spark, block_items):
    rng = Random(5)
    baskets = [set(rng.choices(range(14), k=rng.randint(1, 9))) for _ in range(160)] + [
        set(range(70))
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(sorted(basket), size)
    )

    miner = Baskets(
        frame(
            spark,
            "basket bigint, item bigint",
            [*rows, *rows[:50], (1, None), (None, 1)],
        ),
        block_items,
    )
    itemsets = {
        tuple(items): count
        for items, count in collect_rows(miner.frequent_sets(min_baskets=6, max_size=3))
    }
    assert itemsets == {items: count for items, count in counts.items() if count >= 6}
    assert miner.count == len(baskets)


def test_huge_basket_contributes_to_support_without_pair_explosion(spark):
    huge_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_df = frame(
        spark,
        "basket bigint, item bigint",
        [(basket, item) for basket in (1, 2) for item in (7, 8)],
    )
    assert collect_rows(
        Baskets(huge_df.union(small_df)).frequent_sets(min_baskets=3, max_size=2)
    ) == [([7, 8], 3)]


def test_many_large_baskets_yield_exact_support_with_most_pairs_pruned(spark):
    rng = Random(5)
    baskets = [{0, 1 + i % 2, *rng.sample(range(3, 20_000), 80)} for i in range(300)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    miner = Baskets(frame(spark, "basket bigint, item bigint", rows))
    pairs = {
        tuple(items): count
        for items, count in collect_rows(miner.frequent_sets(min_baskets=4, max_size=2))
    }
    assert pairs == {pair: count for pair, count in counts.items() if count >= 4}
    assert miner.combinations < 0.01 * counts.total()


def test_identical_large_baskets_generate_pairs_once(spark):
    df = spark.range(500 * 70).selectExpr("id DIV 70 AS basket", "id % 70 AS item")
    miner = Baskets(df)
    pairs = {
        tuple(items): count
        for items, count in collect_rows(miner.frequent_sets(min_baskets=3, max_size=2))
    }
    assert pairs == dict.fromkeys(combinations(range(70), 2), 500)
    assert (miner.count, miner.combinations) == (500, len(pairs))
    assert dict(collect_rows(miner.item_counts())) == dict.fromkeys(range(70), 500)


@pytest.mark.parametrize("digests_clash", [False, True])
def test_counts_are_exact_for_basket_weights_above_and_below_min_support(
    spark, monkeypatch, digests_clash
):
    if digests_clash:
        monkeypatch.setattr(F, "bit_xor", lambda hashes: F.min(lit(0)))
    rng = Random(9)
    distinct_baskets = [rng.sample(range(14), rng.randrange(2, 8)) for _ in range(16)]
    baskets = [
        basket for i, basket in enumerate(distinct_baskets) for _ in range(1 + i % 6)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    miner = Baskets(frame(spark, "basket bigint, item bigint", rows), block_items=3)
    itemsets = {
        tuple(items): count
        for items, count in collect_rows(miner.frequent_sets(min_baskets=5, max_size=3))
    }
    assert itemsets == {items: count for items, count in counts.items() if count >= 5}


@pytest.mark.parametrize(
    ("partitions", "factor", "warns"),
    [(2001, -1, True), (2000, -1, False), (2001, 5, False)],
)
def test_skew_join_warns_when_session_config_prevents_skew_detection(
    spark, recwarn, partitions, factor, warns
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(SKEWED_BLOCK_FACTOR, factor)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    skew_join(session.range(1), session.range(1), "id")
    assert (
        any(SKEWED_BLOCK_FACTOR in str(warning.message) for warning in recwarn) == warns
    )


def test_upsert_avoids_shuffling_target_values_when_source_is_too_large_to_broadcast(
    spark,
):
    target_df = materialize(
        spark.range(3000).selectExpr("id AS key", "'old' AS value"), "stored"
    )
    source_df = spark.range(2900, 4000).selectExpr(
        "id AS key", "sha2(string(id), 512) AS value"
    )
    source_df = materialize(source_df, "records")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        merged_df = upsert(
            target_df, source_df, find_matches(target_df, source_df, "key")
        )
        unchanged_rows_plan = executed_plan(merged_df).partition("FileScan")[0]
        assert (
            "BroadcastHashJoin" in unchanged_rows_plan
            and "Exchange" not in unchanged_rows_plan
        )
        assert (merged_df.count(), merged_df.filter("value = 'old'").count()) == (
            4000,
            2900,
        )


def test_upsert_rejects_multiple_source_rows_for_one_target_key(spark):
    target_df, source_df = (
        frame(spark, "key int, value int", rows)
        for rows in ([(1, 0)], [(1, 1), (1, 2)])
    )
    matches = find_matches(target_df, source_df, "key")
    assert collect_rows(matches.shared, "key", "source_rows", "target_rows") == [
        (1, 2, 1)
    ]
    with pytest.raises(ValueError, match="more than one record"):
        upsert(target_df, source_df, matches)
