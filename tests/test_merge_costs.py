"""Tests that merge cost scales with the number of changed keys rather than table size. All rows are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet
import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.dates import MICROS_PER_HOUR
from tallyhouse.ingest.load import load_feed
from tallyhouse.operators import merge
from tallyhouse.operators.sieve import BITMAP_BITS
from tallyhouse.schemas import ORDERS
from tallyhouse.settings import TASK_BYTES
from tallyhouse.sources import table as tables
from tallyhouse.sources.location import Location
from tallyhouse.sources.ranges import in_ranges
from tallyhouse.streaming import items, orders
from tallyhouse.streaming.jobs import STREAMING_JOBS
from tallyhouse.streaming.newest import COMPACT_AFTER_BATCHES
from tallyhouse.streaming.runner import (
    RETAINED_VERSIONS,
    Batch,
    make_append_change,
    make_overwrite_change,
)
from tests.shop_rows import TODAY
from tests.support import (
    assert_rows_equal,
    frame,
    collect_rows,
    spark_settings,
    write_delivery,
)

FILES, FILE_ROWS, BATCH_KEYS = 16, 2000, 100
FIRST_KEYS = (0, 150, 9000, 20_000, 20_050)


def order_rows(
    spark, first_key: int, num_rows: int, version: int, num_partitions: int = 1
):
    return spark.range(
        first_key, first_key + num_rows, numPartitions=num_partitions
    ).selectExpr(
        "id AS order_id",
        "'completed' AS order_status",
        f"{version} AS total_amount",
        f"{version}L AS landing_id",
        "timestamp'2025-07-05' AS landed_at",
    )


def count_written_rows(warehouse_dir) -> int:
    """Count the rows in all table data files under `warehouse_dir`, excluding those in the sixteen seed files."""
    files = warehouse_dir.glob("*/*/data/*/*.parquet")
    return (
        sum(pyarrow.parquet.read_metadata(path).num_rows for path in files)
        - FILES * FILE_ROWS
    )


def test_small_loads_each_rewrite_one_file_and_prune_the_rest(
    spark, warehouse, tmp_path
):
    table = warehouse.base(ORDERS)
    table.replace(
        order_rows(spark, 0, FILES * FILE_ROWS, 0, FILES).to(ORDERS.base_schema)
    )
    for day_offset, first_key in enumerate(FIRST_KEYS):
        lines = (f"{key},,,,,," for key in range(first_key, first_key + BATCH_KEYS))
        write_delivery(tmp_path, ORDERS, TODAY + timedelta(day_offset), *lines)

    results = load_feed(warehouse, Location(spark, tmp_path), ORDERS)
    assert {(result.updated, result.table_rows) for result in results.values()} == {
        (BATCH_KEYS, FILES * FILE_ROWS)
    }
    assert count_written_rows(tmp_path / "warehouse") == len(FIRST_KEYS) * FILE_ROWS
    assert len(table.version().paths) == FILES
    assert (
        len(table.near(spark.range(1999, 2001).toDF("order_id")).rows.inputFiles()) == 2
    )


def test_large_merge_sorts_only_candidate_rows_until_full_sort_is_due(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("large", key="key")
    sorted_row_counts = []
    unchanged_rows = [
        (key, 0)
        for key in (None, -3, 7 + BITMAP_BITS, 7 - BITMAP_BITS, *range(100, 600))
    ]
    existing_rows = [
        (7, 0),
        (7, 0),
        (-9, 0),
        (601, 0),
        (602, 0),
        (603, 0),
        *unchanged_rows,
    ]
    table.replace(frame(spark, "key long, value int", existing_rows).coalesce(1))

    def in_ranges_spy(df, key):
        sorted_row_counts.append(df.count())
        return in_ranges(df, key)

    monkeypatch.setattr(tables, "in_ranges", in_ranges_spy)
    monkeypatch.setattr(merge, "COPIES_BETWEEN_SORTS", 1)
    for value in (1, 2, 3):
        # One of these rows changes per iteration, so every merge also touches the copied file.
        staggered_rows = [(600 + step, int(step <= value)) for step in (1, 2, 3)]
        source_df = frame(
            spark,
            "key long, value int",
            [(7, value), (-9, value), (8, value), (None, 0), *staggered_rows],
        )
        with spark_settings(spark, {TASK_BYTES.key: 1}):
            merge.draft_upsert(table, source_df, merge.SkipCondition(["value"]))[
                1
            ].commit()
        changed_rows = [(key, value) for key in (7, 7, -9, 8)]
        assert_rows_equal(
            collect_rows(table.read()),
            [*changed_rows, *staggered_rows, *unchanged_rows, *[(None, 0)] * value],
        )
    assert sorted_row_counts == [8, len(unchanged_rows) + 9, 8]


@pytest.mark.parametrize(
    ("job", "state"),
    [("orders", orders.live_orders), ("daily_sales", orders.counted_orders)],
)
def test_small_batches_write_only_their_own_rows_until_compaction(
    spark, warehouse, tmp_path, job, state
):
    state_table = state(warehouse)
    state_table.settled.append(order_rows(spark, 0, FILES * FILE_ROWS, 0, FILES))

    def run_batch(first_key: int, version: int) -> None:
        batch_df = order_rows(spark, first_key, BATCH_KEYS, version).to(
            ORDERS.landing_schema
        )
        batch_df.write.parquet(f"{tmp_path}/orders_raw.parquet", mode="append")
        with spark_settings(spark, {COMPACT_AFTER_BATCHES.key: 5}):
            STREAMING_JOBS[job].follow(warehouse, str(tmp_path)).awaitTermination()

    for first_key in FIRST_KEYS[:4]:
        run_batch(first_key, version=2)
    assert count_written_rows(tmp_path / "warehouse") == 4 * BATCH_KEYS
    run_batch(FIRST_KEYS[4], version=1)
    assert count_written_rows(tmp_path / "warehouse") == 5 * BATCH_KEYS + 3 * FILE_ROWS
    assert state_table.recent.read().isEmpty()
    assert collect_rows(state_table.read().groupBy("landing_id").count()) == [
        (0, FILES * FILE_ROWS - 450),
        (1, 50),
        (2, 400),
    ]


def test_long_running_stream_keeps_commits_small_and_expires_only_its_own_versions(
    spark, warehouse
):
    warehouse.table("live/latest").replace(spark.range(1))
    (previous_run_path,) = warehouse.folder.matches("live/latest/data/*")
    log_table = warehouse.table("live/log")
    latest_table = warehouse.table("live/latest")
    for batch_id in range(17):
        df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        Batch("numbers", batch_id, df).apply(
            make_append_change(log_table, df), make_overwrite_change(latest_table, df)
        )

    assert (
        sorted(collect_rows(log_table.read())) == [(i,) for i in range(17)]
        and len(log_table.version().paths) == 4
    )
    remaining_paths = warehouse.folder.matches("live/latest/data/*")
    assert (
        len(remaining_paths) == RETAINED_VERSIONS + 1
        and previous_run_path in remaining_paths
    )


def test_very_late_row_reads_only_nearby_day_partitions(spark, warehouse):
    arrivals = items.arrivals_table(warehouse)
    micros_per_day = 24 * MICROS_PER_HOUR
    df = spark.range(100, 130).selectExpr(
        "id % 2 AS order_id", f"id * {micros_per_day} + 5 AS micros", "id AS day"
    )
    arrivals.append(df)
    candidates_df = items.find_candidate_arrivals(
        arrivals, df.filter(col("day").isin(103, 129)), reach=micros_per_day
    )
    assert len([path for path in candidates_df.inputFiles() if "arrivals" in path]) == 5
    assert collect_rows(candidates_df, "day") == [(103,), (129,)]
