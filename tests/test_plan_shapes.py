"""Tests for scans and shuffles in the models' query plans when no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest

from tallyhouse.models.project import MODELS, RunContext, derive_models
from tallyhouse.sources.inputs import read_base_tables
from tests.shop_rows import TODAY
from tests.support import LARGE_DATA_CONF, executed_plan, spark_settings

# Maximum number of shuffles allowed per model, counted from the base tables.
EXPECTED_SHUFFLES = {
    "stg_orders": 0,
    "stg_order_items": 0,
    "stg_products": 0,
    "stg_customers": 1,
    "customers_summary": 1,
    "customer_order_summary": 1,
    "payment_method_analysis": 1,
    "monthly_sales_summary": 2,
    "order_items_summary": 5,
    "geographical_performance": 6,
    "customer_retention_churn": 5,
    "int_customer_order_summary": 8,
    "products_performance": 8,
    "customer_metrics": 8,
}


def get_model_plan(spark, input_dir: str, name: str) -> str:
    with spark_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": 2000}
    ):
        df = derive_models(
            [name], read_base_tables(spark, input_dir), RunContext(TODAY)
        )[name]
        df.collect()
        return executed_plan(df).partition("Initial Plan")[0]


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_model_pushes_down_filters_prunes_columns_and_limits_shuffles(
    spark, messy_shop, name
):
    plan = get_model_plan(spark, messy_shop, name)
    for scan in re.findall(r"FileScan.*shop_orders.*", plan):
        assert re.search(
            r"PushedFilters: \[[^]]*EqualTo\(order_status,completed\)", scan
        )
        assert ("shipping_address" in scan) == (name == "stg_orders")
    assert "batch_id" not in plan
    assert "Broadcast" not in plan
    assert len(re.findall(r"- Exchange ", plan)) <= EXPECTED_SHUFFLES[name]


def test_customer_metrics_scans_orders_twice(spark, messy_shop):
    assert (
        len(
            re.findall(
                r"FileScan.*shop_orders",
                get_model_plan(spark, messy_shop, "customer_metrics"),
            )
        )
        == 2
    )


def test_full_build_materializes_orders_and_intermediate_join_once(spark, messy_shop):
    model_dfs = derive_models(
        MODELS,
        read_base_tables(spark, messy_shop),
        RunContext(TODAY),
        unread=["shipping_address"],
    )
    input_dirs = {
        name: {path.rpartition("/")[0] for path in model_dfs[name].inputFiles()}
        for name in MODELS
    }
    assert not [
        path
        for name in MODELS
        for path in model_dfs[name].inputFiles()
        if "shop_orders" in path
    ]
    assert (
        len(
            {
                path
                for paths in input_dirs.values()
                for path in paths
                if "stg_orders" in path
            }
        )
        == 1
    )
    assert len(input_dirs["int_customer_order_summary"]) == 1
    assert input_dirs["int_customer_order_summary"] < input_dirs["customer_metrics"]
    assert "shipping_address" not in model_dfs["stg_orders"].columns
