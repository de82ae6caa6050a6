"""Tests for monitored ELT runs, partial rebuilds, repairs and publishing. All records, valid or not, are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.models.project import MODELS, RunContext, derive_models
from tallyhouse.plans import queries
from tallyhouse.plans.publishing import read_model
from tallyhouse.plans.rebuild import count_row_changes
from tallyhouse.quality.queries import dq_quarantine_orders, repair_base_keys
from tallyhouse.quality.repair import removed_rows_table
from tallyhouse.runlog.queries import (
    run_critical_path,
    run_failure_impact,
    runlog_status,
)
from tallyhouse.schemas import ORDERS, PRODUCTS
from tallyhouse.sources.warehouse import Warehouse
from tests.shop_rows import TODAY, customer, item, order, product
from tests.support import (
    LARGE_DATA_CONF,
    SimulatedCrash,
    assert_rows_equal,
    crash_at_commit,
    executed_plan,
    frame,
    collect_rows,
    spark_settings,
    utc,
    write_inputs,
)

VALID_INPUTS = {
    "shop_orders": [order(1)],
    "shop_order_items": [item(1)],
    "shop_customers": [customer(1)],
    "shop_products": [product(1)],
}
LANDING_METADATA = {"landing_id": 1, "landed_at": utc("2025-07-05")}


def list_commits(warehouse) -> list[str]:
    return warehouse.folder.matches("*/*/commits/*")


def test_monitored_run_builds_report_from_run_log_and_lineage(
    spark, warehouse, tmp_path
):
    orders = [order(1), order(2, order_date=date(2001, 1, 1))]
    invalid_inputs = {
        "shop_orders": orders,
        "shop_customers": [customer(1, email="?@")],
    }
    input_dir = write_inputs(tmp_path / "shop", **VALID_INPUTS | invalid_inputs)
    report = (
        queries.monitored_elt_run(spark, input_dir, warehouse.folder)
        .toArrow()
        .to_pandas()
        .set_index("model")
    )

    summary = report.loc[:, "status":"depth"]
    assert tuple(summary.loc["stg_customers"]) == ("success", 5, 1, 0, 0, 5, 1, 1)
    assert tuple(summary.loc["customer_metrics"]) == ("error", 21, 0, 1, 0, 1, 1, 3)
    assert tuple(summary.loc["customer_retention_churn"]) == (
        "skipped",
        0,
        0,
        0,
        6,
        0,
        0,
        4,
    )
    assert report.filter(like="rules_").to_numpy().sum() == 100 and set(
        report.run_status
    ) == {"failed"}
    staging_seconds = report.seconds[
        ["stg_customers", "stg_orders", "stg_order_items"]
    ].max()
    path_seconds = (
        staging_seconds
        + report.seconds[["int_customer_order_summary", "customer_metrics"]].sum()
    )
    assert tuple(
        report.loc["customer_retention_churn", "seconds":"path_seconds"]
    ) == pytest.approx((0, path_seconds))

    folder = str(warehouse.folder)
    assert collect_rows(runlog_status(spark, folder), "nodes", "run_status") == [
        (4 + 14 + 100, "failed")
    ]
    assert ("customer_metrics", 1) in collect_rows(
        run_failure_impact(spark, folder), "model_name", "skipped_models"
    )
    assert run_critical_path(spark, folder).first().critical_seconds == pytest.approx(
        report.path_seconds.max()
    )
    queries.monitored_elt_run(spark, input_dir, folder)
    assert warehouse.run_log.count() == 4 + 14 + 100


def test_monitored_run_is_logged_as_failed_when_load_is_rolled_back(spark, tmp_path):
    duplicates = [
        (line_number, "a.csv", "orders", "csv", TODAY, line_number, "1,,,,,,")
        for line_number in (2, 3)
    ]
    report = queries.monitored_elt_run(
        spark, write_inputs(tmp_path, **VALID_INPUTS, stage_lines=duplicates)
    ).toArrow()
    assert (
        collect_rows(report, "status", "path_seconds", "run_status")
        == [("skipped", 0.0, "failed")] * 14
    )
    assert sum(report["rules_skipped"].to_pylist()) == 100


def test_rebuild_after_crash_reports_correct_counts_and_skips_unaffected_models(
    spark, warehouse, tmp_path
):
    landed = [
        product(1, product_name="Light") | LANDING_METADATA,
        product(None) | LANDING_METADATA | {"landing_id": 2},
    ]
    input_dir = write_inputs(tmp_path / "shop", **VALID_INPUTS, products_raw=landed)

    def rebuild():
        return queries.rebuild_affected_models(
            spark, input_dir, warehouse.folder, changed_feeds=["products"]
        )

    with crash_at_commit("audit/model_changes", after=1), pytest.raises(SimulatedCrash):
        rebuild()
    expected = [
        ("products_performance", True, 1, 1, 1, 1),
        ("stg_products", True, 1, 2, 2, 1),
    ]
    assert collect_rows(rebuild().where("rebuilt")) == expected
    assert {
        warehouse.model(name).version().number
        for name in MODELS
        if "products" not in name
    } == {1}
    commits_before = list_commits(warehouse)
    assert (
        collect_rows(rebuild().where("rebuilt")) == expected
        and list_commits(warehouse) == commits_before
    )


def test_count_row_changes_ignores_float_noise_but_counts_removed_duplicates(spark):
    before = [(0.1 + 0.2,), (None,), (None,), (1.0,)]
    after = [(0.3,), (None,), (1.0001,)]
    assert count_row_changes(
        frame(spark, "share double", before), frame(spark, "share double", after)
    ) == (4, 3, 1, 2)


def test_count_row_changes_distinguishes_rows_without_shuffling_column_values(
    spark, monkeypatch
):
    schema = "city string, country string, share double"
    before_df = frame(
        spark,
        schema,
        [("a,1,b", "c", 0.0), (None, "x", 0.0), ("", "y", 0.0), ("same", "z", 0.0)],
    )
    after_df = frame(
        spark,
        schema,
        [
            ("a", "b,1,c", 0.0),
            ("x", None, 0.0),
            (None, "y", 0.0),
            ("same", "z", -5e-10),
        ],
    )
    plans, original_first = [], type(before_df).first
    monkeypatch.setattr(
        type(before_df),
        "first",
        lambda df: plans.append(executed_plan(df)) or original_first(df),
    )
    assert count_row_changes(before_df, after_df) == (4, 4, 3, 3)
    shuffles = [
        line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any("city" in line for line in shuffles)


def test_refresh_atomically_recomputes_affected_customers_and_updates_recency_for_others(
    spark, warehouse, tmp_path
):
    tables = {
        "shop_customers": [
            customer(key, date_of_birth=date(2008, 5, 5)) for key in range(1, 7)
        ],
        "shop_orders": [order(key, customer_id=key) for key in (1, 3, 4, 5)]
        + [order(5, customer_id=4)],
        "shop_order_items": [item(key, order_id=key) for key in (1, 3, 5)],
        "orders_raw": [order(1, customer_id=2) | LANDING_METADATA],
        "order_items_raw": [item(3, order_id=4) | LANDING_METADATA],
    }
    input_dir = write_inputs(tmp_path / "shop", **tables)
    as_of = date(2026, 1, 1)
    with crash_at_commit("seals/"), pytest.raises(SimulatedCrash):
        queries.refresh_customer_metrics(spark, input_dir, warehouse.folder, as_of)
    assert warehouse.base(ORDERS).read().where("customer_id = 2").isEmpty()

    mart = queries.refresh_customer_metrics(
        spark, input_dir, warehouse.folder, as_of
    ).toArrow()
    assert collect_rows(mart, "customer_id", "touched") == [
        (2, True),
        (3, True),
        (4, True),
        (5, False),
    ]
    expected_df = derive_models(
        ["customer_metrics"], warehouse.base_tables(), RunContext(as_of)
    )["customer_metrics"]
    expected_df = expected_df.drop("last_updated")
    assert_rows_equal(
        collect_rows(mart, *expected_df.columns), collect_rows(expected_df)
    )
    commits_before = list_commits(warehouse)
    assert collect_rows(
        queries.refresh_customer_metrics(spark, input_dir, warehouse.folder, as_of)
    ) == collect_rows(mart)
    assert list_commits(warehouse) == commits_before


def test_repair_keeps_latest_loaded_version_and_atomically_quarantines_the_rest(
    spark, warehouse, tmp_path
):
    versions = [
        (1, "new", "b"),
        (1, "new", "c"),
        (1, "new", "unlogged"),
        (1, "old", "a"),
        (None, "x", "a"),
    ]
    versions += [
        (2, "this", "b"),
        (2, None, "c"),
        (2, "old", "a"),
        (3, "alone", "unlogged"),
    ]
    logged_batches = [
        ("a", "2025-06-01"),
        ("b", "2025-05-01"),
        ("b", "2025-06-02"),
        ("c", "2025-06-02"),
    ]
    input_dir = write_inputs(
        tmp_path / "shop",
        shop_products=[
            product(key, product_name=name, batch_id=batch)
            for key, name, batch in versions
        ],
        run_log=[
            {"batch_id": batch, "execution_date": utc(day)}
            for batch, day in logged_batches
        ],
    )
    with crash_at_commit("quarantine/"), pytest.raises(SimulatedCrash):
        repair_base_keys(spark, input_dir, warehouse.folder)
    assert warehouse.base(PRODUCTS).count() == len(versions)

    for _ in range(2):
        assert repair_base_keys(spark, input_dir, warehouse.folder).count() == 7
    assert collect_rows(warehouse.base(PRODUCTS).read(), "product_id", "batch_id") == [
        (1, "c"),
        (3, "unlogged"),
    ]
    assert collect_rows(
        removed_rows_table(warehouse, PRODUCTS).read(),
        "reason",
        "product_name",
        "kept_batch_id",
    ) == [
        *[("conflict", name, None) for name in ("old", "this", None)],
        *[("copy", "new", "c")] * 2,
        ("no_key", "x", None),
        ("outdated", "old", "c"),
    ]


def test_crash_between_quarantine_commits_keeps_order_and_items_together(
    spark, warehouse, tmp_path
):
    def get_row_counts() -> list[int]:
        names = (
            f"{zone}/{table}"
            for zone in ("clean", "quarantine")
            for table in ("orders", "order_items")
        )
        return [warehouse.table(name).count() for name in names]

    dq_quarantine_orders(
        spark, write_inputs(tmp_path / "good", **VALID_INPUTS), warehouse.folder
    )
    invalid_input_dir = write_inputs(
        tmp_path / "bad", **VALID_INPUTS | {"shop_order_items": [item(1, quantity=-1)]}
    )
    for completed_commits in (3, 5):
        with crash_at_commit(after=completed_commits), pytest.raises(SimulatedCrash):
            dq_quarantine_orders(spark, invalid_input_dir, warehouse.folder)
        assert get_row_counts() == [1, 1, 0, 0]
    dq_quarantine_orders(spark, invalid_input_dir, warehouse.folder)
    assert get_row_counts() == [0, 0, 1, 1]


def test_new_session_reads_live_views_and_sorted_marts_by_name(
    spark, warehouse, tmp_path
):
    sales = [
        ("Low", 5),
        ("Twin", 50),
        ("Tied", 50),
        ("Busy", 20),
        ("Busy", 30),
        ("Unpriced", None),
    ]
    tables = {
        "shop_customers": [
            customer(key, city=city) for key, (city, _) in enumerate(sales)
        ],
        "shop_orders": [
            order(key, customer_id=key, total_amount=amount)
            for key, (_, amount) in enumerate(sales)
        ],
    }
    with spark_settings(spark, LARGE_DATA_CONF):
        result_df = queries.publish_for_dashboards(
            spark, write_inputs(tmp_path / "shop", **tables), warehouse.folder
        )
        cities = result_df.where("model = 'geographical_performance'").toArrow()
    assert collect_rows(cities, "sort_rank", "city") == [
        (1, "Unpriced"),
        (2, "Busy"),
        (3, "Tied"),
        (3, "Twin"),
        (5, "Low"),
    ]
    assert collect_rows(cities, "position", "sort_rank") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
    ]

    reader = Warehouse(spark.newSession(), str(warehouse.folder))
    ranking = [
        (row.total_revenue, row.total_orders)
        for row in read_model(reader, "geographical_performance").collect()
    ]
    assert ranking == [(None, 1), (50, 2), (50, 1), (50, 1), (5, 1)]
    warehouse.base(ORDERS).append(frame(spark, ORDERS.base_schema, [order(99)]))
    assert read_model(reader, "stg_orders").count() == len(sales) + 1
    with pytest.raises(FileNotFoundError):
        read_model(Warehouse(spark, tmp_path / "elsewhere"), "stg_orders")
