"""Tests that looking up a recovered delivery's keys avoids a full-table shuffle, using synthetic data."""

from __future__ import annotations

from tallyhouse.ingest import recovery
from tallyhouse.operators.joins import having_key
from tallyhouse.schemas import ORDERS
from tallyhouse.settings import TASK_BYTES
from tests.shop_rows import TODAY, order
from tests.support import frame, collect_rows, spark_settings


def test_base_table_is_prefiltered_by_recovered_keys_before_join(
    spark, warehouse, monkeypatch
):
    warehouse.base(ORDERS).replace(
        frame(spark, ORDERS.base_schema, map(order, [7, *range(500)])).coalesce(1)
    )
    actions_df = frame(
        spark,
        "line_id long, drop_date date, key_value long, action string",
        [(1, TODAY, 7, "updated")],
    )
    warehouse.table("audit/recovered_orders").replace(actions_df)
    join_input_counts = []
    monkeypatch.setattr(
        recovery,
        "having_key",
        lambda df, keys_df: join_input_counts.append(df.count())
        or having_key(df, keys_df),
    )
    with spark_settings(spark, {TASK_BYTES.key: 1}):
        assert collect_rows(
            recovery.read_recovered_records(warehouse, ORDERS),
            "key_value",
            "stored_rows",
        ) == [(7, 2)]
    assert join_input_counts == [2]
