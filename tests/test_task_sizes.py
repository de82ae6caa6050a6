"""Check that larger tables increase the task count rather than the task size. All rows are synthetic."""

from __future__ import annotations

import pytest

from tallyhouse.models.queries import products_performance
from tallyhouse.plans.queries import refresh_customer_metrics
from tallyhouse.settings import TASK_BYTES
from tests.shop_rows import customer, item, order, product
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_spec,
    collect_rows,
    spark_settings,
    utc,
    write_inputs,
)

SINGLE_SMALL_PARTITION_CONF = LARGE_DATA_CONF | {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    TASK_BYTES.key: 16_384,
}
IDS = range(2000)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("wide"),
        shop_customers=map(customer, IDS),
        shop_products=map(product, IDS),
        shop_orders=[order(row_id, customer_id=row_id) for row_id in IDS],
        shop_order_items=[
            item(row_id, order_id=row_id, product_id=row_id) for row_id in IDS
        ],
        customers_raw=[
            customer(row_id, landing_id=row_id, landed_at=utc("2025-07-02"))
            for row_id in IDS
        ],
    )


def get_max_rows_per_file(table) -> int:
    return max(
        row_count
        for _, row_count in table.read()
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )


def test_product_mart_scales_beyond_configured_shuffle_partitions(
    spark, warehouse, shop
):
    with spark_settings(spark, SINGLE_SMALL_PARTITION_CONF):
        conf_before = spark.conf.getAll
        assert_matches_spec(
            products_performance(spark, shop, warehouse.folder),
            "products_performance",
            shop,
        )
        assert spark.conf.getAll == conf_before
    assert get_max_rows_per_file(warehouse.model("products_performance")) < len(IDS) / 2


def test_customer_refresh_scales_beyond_configured_shuffle_partitions(
    spark, warehouse, shop
):
    with spark_settings(spark, SINGLE_SMALL_PARTITION_CONF):
        mart_df = refresh_customer_metrics(spark, shop, warehouse.folder)
    assert collect_rows(mart_df.groupBy("touched", "total_spent").count()) == [
        (True, 100.0, len(IDS))
    ]
    assert get_max_rows_per_file(warehouse.model("customer_metrics")) < len(IDS) / 2
