"""End-to-end CLI tests, from file ingestion to query results. All records and documents are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from tallyhouse.catalog import get_queries
from tallyhouse.cli import main
from tallyhouse.learning.serving import PREDICTION_MODELS, TRAINABLE_MODELS
from tallyhouse.schemas import ORDERS, PRODUCTS
from tallyhouse.streaming.files import landing_table
from tallyhouse.streaming.orders import live_orders
from tests.shop_rows import TODAY, customer, item, order, product
from tests.support import frame, collect_rows, utc, write_delivery, write_inputs


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a CLI runner for a warehouse seeded with one valid row per base table."""

    def run(*args) -> int:
        return main([*map(str, args), "--warehouse", str(warehouse.folder)])

    data_dir = write_inputs(
        tmp_path / "tables",
        shop_orders=[order(1)],
        shop_order_items=[item(1)],
        shop_customers=[customer(1)],
        shop_products=[product(1)],
    )
    assert run("init", "--tables", data_dir) == 0
    return run


def test_nightly_builds_marts_readable_by_sql_and_reports(
    spark, warehouse, run, tmp_path, capsys
):
    write_delivery(tmp_path, ORDERS, TODAY, "2,1,2025-06-02,,completed,credit_card,50")
    assert (
        run(
            "nightly",
            "--files",
            tmp_path,
            "--as-of",
            TODAY,
            "--batch-id",
            "first-night",
            "--database",
            "shop",
        )
        == 0
    )
    assert spark.newSession().table("shop.payment_method_analysis").count() == 2

    statement = "SELECT total_spent, (SELECT count(*) FROM stg_orders) AS orders FROM customer_metrics"
    assert run("sql", statement, "--save", tmp_path / "answer") == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [(150.0, 2)]

    assert main(["query", "batch_lineage", "--tables", str(warehouse.folder)]) == 0
    assert "first-night" in capsys.readouterr().out


def test_rule_violations_are_reported_and_exit_nonzero(
    warehouse, run, tmp_path, capsys
):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text(
        '[payment_method_analysis]\ntotal_revenue = [{ kind = "between", min = 500 }]'
    )
    common_args = ["--models", "payment_method_analysis", "--rules", rules_path]

    assert run("build", *common_args) == 1
    assert (
        "payment_method_analysis breaks total_revenue_between"
        in capsys.readouterr().err
    )
    assert not warehouse.model("payment_method_analysis").exists()

    assert run("build", *common_args, "--warn-only", "payment_method_analysis") == 0
    assert run("check", *common_args, "--store-failures") == 1
    assert collect_rows(warehouse.table("audit/failing_values").read(), "value") == [
        ("100.0",)
    ]


def test_rejected_delivery_exits_nonzero(spark, warehouse, run, tmp_path, capsys):
    write_delivery(tmp_path, ORDERS, TODAY, '{"order_id": 2}', name="orders.json")
    assert run("load", "--files", tmp_path, "--feed", "orders", "--format", "json") == 0

    write_delivery(tmp_path, ORDERS, TODAY, "2,,,,,,", "2,,,,,,")
    write_delivery(tmp_path, ORDERS, TODAY + timedelta(1), "3,,,,,,")
    assert run("backlog", "--files", tmp_path) == 1
    assert f"orders of {TODAY}: rolled_back" in capsys.readouterr().err

    assert run("loads", "--save", tmp_path / "loads") == 0
    history_df = spark.read.parquet(str(tmp_path / "loads")).filter("feed = 'orders'")
    assert collect_rows(history_df, "file_format", "status", "inserted") == [
        ("csv", "committed", 1),
        ("csv", "rolled_back", 0),
        ("json", "committed", 1),
    ]

    assert (
        run("compact", "base/shop_orders", "--order", "order_id")
        == run("unused", "base/shop_orders")
        == 0
    )
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert collect_rows(warehouse.base(ORDERS).read(), "order_id") == [(1,), (2,), (3,)]


def test_watch_ingests_feeds_that_have_files(warehouse, run, tmp_path):
    write_delivery(tmp_path, PRODUCTS, TODAY, "7,lamp,,,,,")
    assert run("watch", "--files", tmp_path) == 0
    assert collect_rows(landing_table(warehouse, PRODUCTS).read(), "product_id") == [
        (7,)
    ]


def test_watch_with_merge_exits_nonzero_on_rejected_file(warehouse, run, tmp_path):
    write_delivery(tmp_path, PRODUCTS, TODAY, "7,lamp,,,,,")
    assert run("watch", "--files", tmp_path, "--merge") == 0
    write_delivery(tmp_path, PRODUCTS, TODAY, "7,desk,,,,,", name="late.csv")
    assert run("watch", "--files", tmp_path, "--merge") == 1
    assert collect_rows(
        warehouse.base(PRODUCTS).read(), "product_id", "product_name"
    ) == [(1, "Lamp"), (7, "lamp")]


def test_stream_processes_new_landing_files(spark, warehouse, run, tmp_path):
    for landing_id, status in enumerate(["completed", "returned"]):
        record = order(
            1, order_status=status, landing_id=landing_id, landed_at=utc("2025-07-05")
        )
        frame(spark, ORDERS.landing_schema, [record]).write.parquet(
            f"{tmp_path}/orders_raw.parquet", mode="append"
        )
        assert run("stream", "orders", "--tables", tmp_path) == 0
        assert collect_rows(live_orders(warehouse).read(), "order_status") == [
            (status,)
        ]


@pytest.mark.parametrize("subject", PREDICTION_MODELS)
def test_predict_uses_saved_model(warehouse, messy_shop, subject):
    def run(command: str, as_of: date) -> int:
        return main(
            [
                command,
                subject,
                "--warehouse",
                str(warehouse.folder),
                "--as-of",
                str(as_of),
            ]
        )

    warehouse.adopt_base_tables(messy_shop)
    if subject in TRAINABLE_MODELS:
        assert run("train", TODAY - timedelta(weeks=1)) == 0
    model_commits = warehouse.folder.matches("learned/*/commits/*")

    assert run("predict", TODAY) == 0
    predictions = collect_rows(warehouse.table(f"predictions/{subject}").read())
    assert predictions and not any(None in row for row in predictions)
    assert warehouse.folder.matches("learned/*/commits/*") == model_commits


def test_log_results_uses_file_name_as_batch_id(warehouse, run, tmp_path):
    results_dir = tmp_path / "documents"
    results_dir.mkdir()
    (results_dir / "run 1.json").write_text(
        json.dumps({"results": [{"unique_id": "model.shop.sales"}]}, indent=2)
    )
    assert run("log-results", "--documents", results_dir) == 0
    (results_dir / "run 2.json").write_text("{")
    assert run("log-results", "--documents", results_dir) == 1
    assert collect_rows(warehouse.run_log.read(), "batch_id", "model_name") == [
        ("run 1", "sales")
    ]


def test_help_and_queries_md_document_every_query(capsys, pytestconfig):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    for listing in (
        capsys.readouterr().out,
        (pytestconfig.rootpath / "QUERIES.md").read_text(),
    ):
        for name, query in get_queries().items():
            assert name in listing and query.__doc__ in listing
