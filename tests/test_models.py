"""Edge-case tests for the models, using synthetic data."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from tallyhouse.models import queries
from tallyhouse.models.project import (
    MODELS,
    RunContext,
    derive_models,
    get_upstream_feeds,
)
from tallyhouse.schemas import CUSTOMERS, FEEDS, ORDERS
from tests.shop_rows import TODAY, base_tables, customer, item, order, product
from tests.support import ordered, collect_rows, utc


def model(spark, name: str, context: RunContext = RunContext(TODAY), **table_rows):
    return derive_models([name], base_tables(spark, **table_rows), context)[name]


def test_models_are_declared_in_dependency_order():
    available_tables = {feed.base_table for feed in FEEDS}
    for name, definition in MODELS.items():
        assert {*definition.reads, *definition.follows} <= available_tables
        available_tables.add(name)
    assert get_upstream_feeds("geographical_performance") == [ORDERS, CUSTOMERS]


def test_staging_deduplicates_customers_but_keeps_distinct_rows_with_same_id(spark):
    customers = [
        customer(1),
        customer(1, batch_id="new"),
        customer(1, city="Bay"),
        customer(2, registration_date=date(1995, 1, 1)),
        customer(3, registration_date=date(1995, 1, 2)),
        customer(4, registration_date=None),
        customer(None),
    ]
    staged_df = model(spark, "stg_customers", customers=customers)
    assert collect_rows(staged_df, "customer_id", "city") == [
        (1, "Bay"),
        (1, "Port"),
        (3, "Port"),
    ]


def test_age_uses_calendar_years_in_staging_and_elapsed_years_in_summary(spark):
    customers = [
        customer(1, date_of_birth=date(2000, 12, 31)),
        customer(2, date_of_birth=date(2025, 7, 2)),
    ]
    assert collect_rows(
        model(spark, "stg_customers", customers=customers), "customer_id", "age"
    ) == [(1, 25), (2, 0)]
    assert collect_rows(
        model(spark, "customers_summary", customers=customers), "customer_id", "age"
    ) == [(1, 24), (2, -1)]


def test_customers_summary_normalizes_names_emails_and_genders(spark):
    customers = [
        customer(
            1,
            first_name="mary-ANN",
            last_name="o'NEIL  jr.x",
            email="A@B.example@c",
            gender="F",
        ),
        customer(
            2, first_name=" éMILE", last_name="зоя_a=b", email="nobody", gender="mAlE"
        ),
        customer(3, first_name=None, email=None, gender=" f"),
    ]
    summary_df = model(spark, "customers_summary", customers=customers)
    assert collect_rows(
        summary_df, "customer_id", "full_name", "email_domain", "gender_cleaned"
    ) == [
        (1, "Mary-Ann O'neil  Jr.X", "B.example", "Female"),
        (2, " Émile Зоя_A=b", "", "Male"),
        (3, None, None, "Other"),
    ]


def test_order_without_items_counts_as_one_item_and_duplicate_order_fans_out_items(
    spark,
):
    summary_df = model(
        spark,
        "int_customer_order_summary",
        customers=[customer(1), customer(2)],
        orders=[
            order(1),
            order(1),
            order(2),
            order(3, customer_id=2, order_status="Completed"),
        ],
        order_items=[item(1), item(2, discount=None), item(None)],
    )
    assert collect_rows(
        summary_df,
        "customer_id",
        "order_id",
        "items_count",
        "total_quantity",
        "calculated_order_value",
    ) == [
        (1, 1, 4, 8, 180.0),
        (1, 1, 4, 8, 180.0),
        (1, 2, 1, 0, 0.0),
        (2, None, 0, 0, 0.0),
    ]


def test_segment_and_lifecycle_stage_thresholds_are_inclusive(spark):
    # (order count, amount per order, days since last order, expected segment, expected lifecycle stage)
    cases = [
        (10, "500", 30, "VIP", "Active"),
        (10, "499.9999", 31, "High_Value", "At_Risk"),
        (4, "250", 90, "Regular", "At_Risk"),
        (2, "9000", 365, "Low_Value", "Inactive"),
        (3, "166.6666", 366, "Low_Value", "Lost"),
    ]
    orders = [
        order(
            100 * key + i,
            customer_id=key,
            total_amount=Decimal(amount),
            order_date=TODAY - timedelta(days_ago),
        )
        for key, (order_count, amount, days_ago, *_) in enumerate(cases)
        for i in range(order_count)
    ]
    metrics_df = model(
        spark,
        "customer_metrics",
        customers=map(customer, range(len(cases) + 1)),
        orders=orders,
    )
    expected = [(key, *case[3:]) for key, case in enumerate(cases)]
    assert (
        collect_rows(metrics_df, "customer_id", "customer_segment", "lifecycle_stage")
        == expected
    )


def test_customer_metrics_breaks_ties_and_uses_run_timestamp(spark):
    # Five orders in 1200 days is exactly 0.125 orders per month, which is a rounding tie.
    payment_methods = ["paypal", "Cash on Delivery", None, None, None]
    orders = [
        order(i, payment_method=method, order_date=TODAY - timedelta(300 * i))
        for i, method in enumerate(payment_methods)
    ]
    context = RunContext(TODAY, run_time=utc("2025-07-01 23:00"))
    metrics_df = model(
        spark,
        "customer_metrics",
        context,
        orders=[*orders, order(9, order_status="returned")],
    )
    assert collect_rows(
        metrics_df,
        "preferred_payment_method",
        "orders_per_month",
        "returned_orders",
        "last_updated",
    ) == [("Cash on Delivery", 0.13, 0, context.run_time)]


def test_retention_skips_empty_months_and_sorts_null_dates_last(spark):
    january = date(2025, 1, 1)
    april = date(2025, 4, 1)
    customer_dates = [(1, january), (1, april), (2, april), (2, None), (99, april)]
    orders = [
        order(i, customer_id=key, order_date=day)
        for i, (key, day) in enumerate(customer_dates)
    ]
    retention_df = model(
        spark,
        "customer_retention_churn",
        customers=[customer(1), customer(2)],
        orders=orders,
    )
    assert collect_rows(retention_df) == [
        (january, 1, 0, 1, 0),
        (april, 1, 1, 2, 1),
        (None, 0, 1, 1, 2),
    ]


def test_discounts_are_amounts_unless_configured_as_rates(spark):
    for as_rate, discount in ((False, 0.1), (True, 10.0)):
        context = RunContext(TODAY, discount_as_rate=as_rate)
        assert collect_rows(
            model(spark, "products_performance", context), "net_revenue"
        ) == [(100 - discount,)]
        assert collect_rows(
            model(spark, "order_items_summary", context), "total_discount"
        ) == [(discount,)]


def test_distinct_item_count_is_exact_across_bigint_range(spark):
    item_ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    items = [
        item(item_id, order_id=order_id)
        for item_id in item_ids
        for order_id in (1, 1, 2)
    ]
    summary_df = model(
        spark,
        "order_items_summary",
        orders=[order(1), order(2), order(2)],
        order_items=items,
    )
    assert collect_rows(summary_df, "total_order_items", "total_quantity") == [
        (len(item_ids), len(item_ids) * 4 * 2)
    ]


def test_product_sales_appear_once_per_catalog_row_with_null_id_when_unmatched(spark):
    performance_df = model(
        spark,
        "products_performance",
        products=[
            product(1),
            product(1, product_name="Lantern"),
            product(3),
            product(None),
        ],
        order_items=[
            item(1),
            item(2, product_id=2, quantity=5),
            item(3, product_id=3, quantity=0),
        ],
    )
    expected = [(1, "Lamp", 2), (1, "Lantern", 2), (None, None, 5)]
    assert collect_rows(
        performance_df, "product_id", "product_name", "total_units_sold"
    ) == ordered(expected)


def test_publishes_staging_model_as_view_and_mart_as_table(
    spark, warehouse, messy_shop
):
    staged_df = queries.stg_orders(spark, messy_shop)
    mart_df = queries.payment_method_analysis(spark, messy_shop, warehouse.folder)
    assert collect_rows(spark.sql("SELECT * FROM stg_orders")) == collect_rows(
        staged_df
    )
    assert collect_rows(
        warehouse.model("payment_method_analysis").read()
    ) == collect_rows(mart_df)
