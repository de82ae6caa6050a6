"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tallyhouse.analytics import estimates, queries
from tallyhouse.operators.sketches import heavy_hitters
from tallyhouse.quality.queries import approx_table_profile
from tallyhouse.schemas import FEEDS, ORDERS
from tallyhouse.sources.scratch import materialize
from tallyhouse.specs import spec_sql
from tests.shop_rows import order
from tests.support import frame, collect_rows, run_sql


@pytest.fixture(params=["sample_shop", "messy_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_daily_active_buyer_estimates_are_within_tolerance(spark, shop):
    exact = run_sql(shop, spec_sql("exact_active_buyers"))
    for approx_row, exact_row in zip(
        collect_rows(queries.approx_active_customers(spark, shop)),
        collect_rows(exact),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(map(is_close, approx_row[2:], exact_row[2:]))


def test_stored_sketches_support_arbitrary_window_sizes(spark, warehouse):
    start_date = date(2025, 1, 1)
    purchases = [(1, 0), (2, 0), (2, 0), (3, 1), (3, 2), (4, 9)]
    orders = [
        order(1, customer_id=key, order_date=start_date + timedelta(days))
        for key, days in purchases
    ]
    sketches_df = warehouse.table("days").replace(
        estimates.build_daily_buyer_sketches(frame(spark, ORDERS.base_schema, orders))
    )
    assert [
        row[1:]
        for row in collect_rows(
            estimates.estimate_active_buyers(sketches_df, spans=[1, 2, 10])
        )
    ] == [
        (3, 2, 2, 2),
        (1, 1, 3, 3),
        (1, 1, 1, 3),
        (1, 1, 1, 4),
    ]


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    # Each day has 20,000 buyers, half of whom also ordered the day before.
    orders_df = spark.range(800_000).selectExpr(
        "id AS order_id",
        "id % 20000 + id DIV 20000 * 10000 AS customer_id",
        "DATE '2025-01-01' + int(id DIV 20000) AS order_date",
        "'completed' AS order_status",
    )
    sketches_df = materialize(
        estimates.build_daily_buyer_sketches(orders_df.to(ORDERS.base_schema)),
        "sketches",
    )
    assert sketches_df.filter("length(buyers) > 20000").isEmpty()
    for day, (_, _, buyers) in enumerate(
        collect_rows(estimates.estimate_active_buyers(sketches_df, spans=[30])), 1
    ):
        assert is_close(buyers, 10_000 * (min(day, 30) + 1))


def test_order_value_quantiles_are_group_values_within_rank_error(spark, shop):
    groups = defaultdict(list)
    for sale in run_sql(shop, spec_sql("completed_orders")).to_pylist():
        if sale["total_amount"] is not None:
            month = sale["order_date"] and sale["order_date"].replace(day=1)
            groups[month, sale["payment_method"]].append(float(sale["total_amount"]))

    actual = collect_rows(queries.approx_order_value_quantiles(spark, shop))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(values) for group, values in groups.items()
    }
    for month, method, count, *quantiles in actual:
        values = sorted(groups[month, method])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_top_products_include_all_heavy_hitters_and_no_infrequent_products(
    spark, data_root, scale
):
    items = run_sql(
        data_root / scale,
        "SELECT product_id FROM shop_order_items WHERE product_id IS NOT NULL",
    )
    exact = Counter(items["product_id"].to_pylist())

    actual = collect_rows(queries.approx_top_products(spark, str(data_root / scale)))
    assert {row[0] for row in actual} >= {
        product for product, count in exact.items() if count >= 0.002 * len(items)
    }
    for product, estimate, total_rows in actual:
        assert total_rows == len(items)
        assert exact[product] >= 0.001 * total_rows
        assert abs(estimate - exact[product]) <= 0.0005 * total_rows


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    # -1 appears in 30% of rows, -2 in 0.2% and -3 in 0.05%. All other values are unique.
    expr = "CASE WHEN id % 1000 < 300 THEN -1 WHEN id % 1000 < 302 THEN -2 WHEN id % 2000 = 999 THEN -3 ELSE id END"
    df = spark.range(1_000_000, numPartitions=12).selectExpr(f"{expr} AS value")
    actual = dict(
        collect_rows(
            heavy_hitters(df, "value", min_share=0.002, max_error=0.0004),
            "value",
            "estimated_rows",
        )
    )
    assert actual == pytest.approx({-1: 300_000, -2: 2_000}, abs=400)


def test_top_products_returns_no_rows_for_empty_input(spark, empty_shop):
    assert collect_rows(queries.approx_top_products(spark, empty_shop)) == []


def test_table_profile_has_exact_counts_and_approximate_distinct_counts(spark, shop):
    tables = {
        feed.base_table: run_sql(shop, f"FROM {feed.base_table}") for feed in FEEDS
    }
    profile = collect_rows(approx_table_profile(spark, shop))
    assert len({row[:2] for row in profile}) == 33
    for table, column, row_count, null_count, empty_count, distinct_count in profile:
        values = tables[table][column].to_pylist()
        assert (row_count, null_count, empty_count) == (
            len(values),
            values.count(None),
            values.count(""),
        )
        assert is_close(distinct_count, len(set(values) - {None})) and (
            distinct_count == 0
        ) == (null_count == row_count)
