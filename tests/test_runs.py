"""Tests for builds, the nightly run and the monthly refresh. All records, including invalid ones, are synthetic."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import date

import pytest

from tallyhouse.models.project import MODELS, RunContext, derive_models
from tallyhouse.plans.build import build_models
from tallyhouse.plans.nightly import RunFailedError, run_nightly
from tallyhouse.plans.queries import daily_elt_run
from tallyhouse.plans.refresh import refresh_customer_orders, refresh_monthly_sales
from tallyhouse.quality.reconciliation import REVENUE_COLUMNS, reconcile_marts
from tallyhouse.quality.results import read_batch_results
from tallyhouse.quality.rules import Rule, get_model_rules, shop_rules
from tallyhouse.schemas import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS
from tallyhouse.specs import spec_sql
from tests.plain_loader import ReferenceLoader
from tests.shop_rows import TODAY, base_tables, customer, order
from tests.support import (
    SimulatedCrash,
    crash_at_commit,
    frame,
    ordered,
    collect_rows,
    run_sql,
    utc,
    write_delivery,
    write_inputs,
)


@pytest.fixture
def small_shop(spark, warehouse):
    """Return a warehouse with one valid row in each base table."""
    tables = base_tables(spark)
    for feed in FEEDS:
        warehouse.base(feed).replace(tables[feed.base_table])
    return warehouse


def get_model_statuses(build) -> dict[str, str]:
    return {run.model.name: run.status for run in build.runs}


def test_rule_violation_preserves_existing_table_and_skips_only_downstream_models(
    spark, warehouse
):
    models = ["customer_metrics", "customer_retention_churn", "payment_method_analysis"]
    first_build = build_models(
        warehouse, base_tables(spark), RunContext(TODAY), models, shop_rules()
    )
    assert (
        set(get_model_statuses(first_build).values()) == {"passed"}
        and first_build.problems == []
    )

    invalid_tables = base_tables(
        spark, orders=[order(1), order(2, order_date=date(2001, 1, 1))]
    )
    second_build = build_models(
        warehouse, invalid_tables, RunContext(TODAY), models, shop_rules()
    )

    assert [get_model_statuses(second_build)[name] for name in models] == [
        "failed",
        "skipped",
        "passed",
    ]
    assert second_build.problems == [
        "customer_metrics breaks first_order_date_between (1 failures)"
    ]
    assert collect_rows(warehouse.model("customer_metrics").read(), "total_orders") == [
        (1,)
    ]
    assert warehouse.model("customer_retention_churn").read().count() == 1
    assert collect_rows(
        warehouse.model("payment_method_analysis").read(), "total_orders"
    ) == [(2,)]

    rule_counts = {
        name: len(get_model_rules(name, shop_rules()))
        for name in get_model_statuses(second_build)
        if name != models[1]
    }
    assert (
        Counter(
            model
            for model, *_ in collect_rows(
                read_batch_results(warehouse, second_build.batch_id)
            )
        )
        == rule_counts
    )
    logged_statuses = dict(
        collect_rows(
            warehouse.run_log.read().filter(f"batch_id = '{second_build.batch_id}'"),
            "model_name",
            "status",
        )
    )
    assert [logged_statuses[name] for name in models] == ["error", "skipped", "success"]


def test_model_error_is_reported_without_blocking_independent_models(spark, warehouse):
    models = ["monthly_sales_summary", "payment_method_analysis"]
    with crash_at_commit("models/monthly_sales_summary"):
        build = build_models(warehouse, base_tables(spark), RunContext(TODAY), models)
    assert [get_model_statuses(build)[name] for name in models] == ["error", "passed"]
    assert [warehouse.model(name).exists() for name in models] == [False, True]
    with pytest.raises(SimulatedCrash):
        build.raise_errors()


def test_rejects_rule_referencing_model_outside_the_build(spark, warehouse):
    rule = Rule(
        "stg_orders",
        "customer_id",
        "relationships",
        {"to": "customers_summary", "column": "customer_id"},
    )
    with pytest.raises(ValueError, match="customers_summary"):
        build_models(
            warehouse, base_tables(spark), RunContext(TODAY), ["stg_orders"], [rule]
        )


def test_nightly_run_matches_reference_loader_and_sql_models(
    spark, warehouse, sample_shop, tmp_path
):
    reference = ReferenceLoader(sample_shop)
    batch_id = f"batch-{TODAY}"
    assert {load[2] for load in reference.load_day(TODAY)} == {"committed"}
    merged_dir = write_inputs(
        tmp_path / "merged",
        **{feed.base_table: reference.tables[feed] for feed in FEEDS},
    )
    rule_result_counts = Counter(
        collect_rows(
            run_sql(merged_dir, spec_sql("dq_rule_results")), "model", "passed"
        )
    )
    model_row_counts = run_sql(merged_dir, spec_sql("build_all_models"))
    expected = [
        (
            feed.base_table,
            "base",
            "success",
            len(rows),
            sum(row[-1] == batch_id for row in rows),
            None,
        )
        for feed, rows in reference.tables.items()
    ] + [
        (model, layer, "success", row_count, None, rule_result_counts[model, False])
        for model, layer, row_count in collect_rows(
            model_row_counts, "model", "layer", "row_count"
        )
    ]

    assert collect_rows(daily_elt_run(spark, sample_shop, warehouse.folder)) == ordered(
        expected
    )
    log_df = warehouse.run_log.read().filter(
        f"batch_id = '{batch_id}' AND execution_time > 0"
    )
    assert collect_rows(log_df, "model_name", "status") == ordered(
        (name, "success") for name in MODELS
    )

    commits = warehouse.folder.matches("*/*/commits/*")
    assert collect_rows(daily_elt_run(spark, sample_shop, warehouse.folder)) == ordered(
        expected
    )
    assert warehouse.folder.matches("*/*/commits/*") == commits


def test_rollback_skips_remaining_nightly_steps(spark, small_shop, tmp_path):
    write_delivery(tmp_path, ORDERS, TODAY, "2,1,2025-06-02,,completed,paypal,50")
    write_delivery(tmp_path, ORDER_ITEMS, TODAY, "1,1,1,3,50,0", "1,1,1,4,50,0")
    write_delivery(tmp_path, CUSTOMERS, TODAY, "2,,,,,,,,")

    report = run_nightly(spark, tmp_path, small_shop.folder, TODAY)

    summary = {name: tuple(rest) for name, _, *rest in collect_rows(report.summary())}
    assert [summary[feed.base_table][:3] for feed in FEEDS] == [
        ("success", 2, 1),
        ("error", 1, 0),
        ("skipped", 1, 0),
        ("skipped", 1, 0),
    ]
    assert {summary[name] for name in MODELS} == {("skipped", None, None, None)}
    assert uuid.UUID(report.batch_id).version == 4
    with pytest.raises(RunFailedError, match="order_items repeats 1 stored key"):
        report.raise_on_failure()


def test_interrupted_nightly_run_resumes_without_repeating_committed_steps(
    spark, small_shop, tmp_path
):
    write_delivery(
        tmp_path, ORDERS, TODAY, "2,1,2025-06-02,,completed,paypal,50", ",1,,,,,"
    )
    with crash_at_commit("models/customer_metrics"):
        failed_run = run_nightly(spark, tmp_path, small_shop.folder, TODAY)
    assert (
        get_model_statuses(failed_run.build)["customer_retention_churn"] == "skipped"
        and failed_run.problems
    )

    resumed_run = run_nightly(spark, tmp_path, small_shop.folder, TODAY)

    resumed_run.raise_on_failure()
    assert resumed_run.batch_id == failed_run.batch_id
    assert not small_shop.table("state/open_runs").note(str(TODAY))
    assert small_shop.base(ORDERS).read().count() == 3
    assert {small_shop.model(name).version().number for name in MODELS} == {1}
    assert collect_rows(
        small_shop.model("customer_metrics").read(), "total_orders", "total_spent"
    ) == [(2, 150.0)]


def test_reconciliation_explains_missing_and_duplicate_customers_but_not_stale_marts(
    spark,
):
    def derive_marts(*orders: dict) -> dict:
        tables = base_tables(
            spark, orders=orders, customers=[customer(1), customer(1, city="Bay")]
        )
        return derive_models(REVENUE_COLUMNS, tables, RunContext(TODAY))

    relations = derive_marts(order(1), order(2, customer_id=9))
    relations["monthly_sales_summary"] = derive_marts(order(1))["monthly_sales_summary"]
    assert collect_rows(
        reconcile_marts(relations),
        "model",
        "dropped_orders",
        "repeated_orders",
        "unexplained_revenue",
    ) == [
        ("customer_metrics", 1, 1, 0.0),
        ("customer_order_summary", 0, 0, 0.0),
        ("geographical_performance", 1, 1, 0.0),
        ("monthly_sales_summary", 0, 0, -100.0),
        ("payment_method_analysis", 0, 0, 0.0),
    ]


def test_refresh_removes_reassigned_order_from_previous_customers(spark, warehouse):
    warehouse.base(ORDERS).replace(
        frame(spark, ORDERS.base_schema, [order(1), order(2, customer_id=5)])
    )
    versions = []
    for landing_id, customer_id in enumerate([None, 5, 1]):
        versions.append(
            order(
                1,
                customer_id=customer_id,
                landing_id=landing_id,
                landed_at=utc("2025-07-05"),
            )
        )
        mart_df = refresh_customer_orders(
            warehouse, frame(spark, ORDERS.landing_schema, versions)
        )
        assert dict(collect_rows(mart_df, "customer_id", "total_orders")) == Counter(
            [5, customer_id]
        )


def test_refresh_recomputes_only_affected_months(spark, warehouse):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    existing_orders = [order(1, order_date=january), order(2, order_date=february)]
    warehouse.base(ORDERS).replace(frame(spark, ORDERS.base_schema, existing_orders))

    def run_refresh(*order_dates: date) -> list[tuple]:
        versions = [
            order(2, order_date=day, landing_id=i, landed_at=utc("2025-07-05"))
            for i, day in enumerate(order_dates)
        ]
        monthly_sales_df = refresh_monthly_sales(
            warehouse, frame(spark, ORDERS.landing_schema, versions)
        )
        return collect_rows(
            monthly_sales_df, "month", "total_orders", "orders_change", "spent_change"
        )

    assert run_refresh() == [(january, 1, 0, 0.0), (february, 1, 0, 0.0)]
    # Write a sentinel value to detect which months are not recomputed.
    mart = warehouse.model("monthly_sales_summary")
    mart.replace(mart.read().replace(1, 99, "total_orders"))
    assert run_refresh(march) == [
        (january, 99, 0, 0.0),
        (february, 0, -1, -100.0),
        (march, 1, 1, 100.0),
    ]
    assert run_refresh(march, february) == [
        (january, 99, 0, 0.0),
        (february, 1, 0, 0.0),
    ]
    assert run_refresh(date.min) == [
        (date.min, 1, 1, 100.0),
        (january, 99, 0, 0.0),
        (february, 0, -1, -100.0),
    ]
