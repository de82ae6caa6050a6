"""Tests for crash recovery and late data in streaming jobs. All records, including malformed ones, are synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tallyhouse.catalog import get_queries
from tallyhouse.schemas import (
    INPUT_TABLES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RUN_LOG_SCHEMA,
)
from tallyhouse.sources.location import Location
from tallyhouse.streaming import alerts, files, items, orders, queries
from tallyhouse.streaming.jobs import STREAMING_JOBS
from tallyhouse.streaming.runner import Batch
from tests.shop_rows import TODAY, item, order
from tests.support import (
    assert_matches_spec,
    crash_at_commit,
    frame,
    collect_rows,
    spark_settings,
    utc,
    write_delivery,
    write_inputs,
)

START = utc("2025-07-05")


class Inbox:
    """A Parquet directory used as a streaming source."""

    def __init__(self, folder: Location, schema: StructType):
        self._folder = folder.make_folder()
        self._schema = schema
        self.stream = folder.spark.readStream.schema(schema).parquet(str(folder))

    def send(self, *rows: dict) -> None:
        frame(self._folder.spark, self._schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(str(self._folder))


def landed(row: dict, hour: int) -> dict:
    return row | {"landing_id": hour, "landed_at": START + timedelta(hours=hour)}


# Pair each job with the table it commits last, so the crash occurs between the commits of a single micro-batch.
@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.stream_orders_upsert, "live/orders"),
        (queries.stream_daily_sales, "state/counted_orders"),
        (queries.stream_customer_dedup, "live/distinct_customers"),
        (queries.stream_order_item_match, "state/item_and_order_arrivals"),
        (queries.stream_quality_monitor, "live/hourly_item_quality"),
        (queries.stream_run_alerts, "state/run_failures"),
    ],
)
def test_processes_exactly_once_after_mid_batch_crash(
    spark, warehouse, messy_shop, query, table
):
    with crash_at_commit(table, after=2), pytest.raises(StreamingQueryException):
        query(spark, messy_shop, warehouse.folder)
    assert_matches_spec(
        query(spark, messy_shop, warehouse.folder), query.__name__, messy_shop
    )


@pytest.fixture(scope="module")
def earlier_shop(messy_shop, tmp_path_factory) -> str:
    """Write an earlier snapshot of `messy_shop` with half of the streamed rows and only the first day's files."""
    tables = {
        name: pyarrow.parquet.read_table(f"{messy_shop}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }
    tables |= {
        name: tables[name][::2] for job in STREAMING_JOBS.values() for name in job.reads
    }
    tables["stage_lines"] = [
        line for line in tables["stage_lines"] if line["drop_date"] == TODAY
    ]
    return write_inputs(tmp_path_factory.mktemp("earlier"), **tables)


@pytest.fixture(scope="module")
def resumed(request, spark, earlier_shop, messy_shop, tmp_path_factory):
    """Run the selected queries concurrently, each on `earlier_shop` then `messy_shop`, and yield futures by name."""

    def run_twice(query, output_dir):
        query(spark, earlier_shop, output_dir)
        return query(spark, messy_shop, output_dir).toArrow()

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "resumed" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                run_twice, getattr(queries, name), tmp_path_factory.mktemp(name)
            )
            for name in names
        }


@pytest.mark.parametrize("name", get_queries("streaming"))
def test_incremental_run_matches_full_run(resumed, messy_shop, name):
    assert_matches_spec(resumed[name].result(), name, messy_shop)


def test_replay_loads_new_same_day_file_and_rejects_modified_file(
    spark, warehouse, tmp_path
):
    def loaded(**record_counts: int) -> list[tuple]:
        lines = [
            (name, line_no)
            for name, count in record_counts.items()
            for line_no in range(2, count + 2)
        ]
        stage_rows = [
            (i, name, "products", "csv", TODAY, line_no, "7,,,,,,")
            for i, (name, line_no) in enumerate(lines)
        ]
        input_dir = write_inputs(tmp_path / str(len(lines)), stage_lines=stage_rows)
        return collect_rows(
            queries.stream_new_files(spark, input_dir, warehouse.folder),
            "file_name",
            "loaded",
        )

    assert loaded(a=1) == [("a", 1)]
    assert loaded(a=1, b=2) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="has changed"):
        loaded(a=5, b=2)


def test_merge_stream_upserts_only_changed_rows_and_rejects_stale_delivery(
    spark, warehouse, tmp_path
):
    day1, day2, day3 = (TODAY + timedelta(days) for days in range(3))

    def run_stream() -> None:
        files.start_merge_stream(
            warehouse, Location(spark, tmp_path), PRODUCTS
        ).awaitTermination()

    write_delivery(
        tmp_path,
        PRODUCTS,
        day1,
        "1,lamp,,,,,",
        "2,desk,,,,,",
        ",nameless,,,,,",
        "cut off",
    )
    with crash_at_commit("audit/"), pytest.raises(StreamingQueryException):
        run_stream()
    write_delivery(tmp_path, PRODUCTS, day3, "1,lamp,,,,,", "2,table,,,,,")
    run_stream()
    write_delivery(tmp_path, PRODUCTS, day2, "1,outdated,,,,,")
    run_stream()

    assert collect_rows(
        warehouse.base(PRODUCTS).read(), "product_id", "product_name", "batch_id"
    ) == [
        (1, "lamp", f"batch-{day1}"),
        (2, "table", f"batch-{day3}"),
        (None, "nameless", f"batch-{day1}"),
    ]
    assert collect_rows(
        files.read_merge_reports(warehouse),
        "drop_date",
        "status",
        "inserted",
        "updated",
        "unchanged",
    ) == [
        (day1, "committed", 3, 0, 0),
        (day2, "refused", 0, 0, 0),
        (day3, "committed", 0, 1, 1),
    ]
    assert not warehouse.folder.matches("landing/*")


def test_loads_each_file_once_across_crashes_and_idle_restarts(
    spark, warehouse, tmp_path
):
    def run_stream() -> None:
        files.start_landing_stream(
            warehouse, Location(spark, tmp_path), PRODUCTS
        ).awaitTermination()

    write_delivery(
        tmp_path,
        PRODUCTS,
        TODAY,
        "7,lamp,,,,,",
        ",nameless,,,,,",
        "cut off",
        name="a.csv",
    )
    with crash_at_commit("quarantine/"), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    write_delivery(
        tmp_path, PRODUCTS, TODAY, "7,lamp,,,,,", "9,desk,,,,,", name="b.csv"
    )
    write_delivery(tmp_path, PRODUCTS, TODAY, name="c.csv")
    run_stream()
    run_stream()

    assert collect_rows(files.read_loaded_files(warehouse)) == [
        (f"products/{TODAY}/a.csv", "products", TODAY, 2, 1, 1, 7, 7),
        (f"products/{TODAY}/b.csv", "products", TODAY, 2, 0, 0, 7, 9),
        (f"products/{TODAY}/c.csv", "products", TODAY, 0, 0, 0, None, None),
    ]
    assert collect_rows(
        files.malformed_table(warehouse, PRODUCTS).read(), "line", "reason"
    ) == [("cut off", "shape")]


def test_daily_sales_retracts_returned_order_and_ignores_stale_version(warehouse):
    source = Inbox(warehouse.folder / "inbox", ORDERS.landing_schema)
    order_date = date(2025, 6, 1)

    def process_orders(*versions: dict) -> list[tuple]:
        source.send(*versions)
        orders.track_daily_sales(warehouse, source.stream).awaitTermination()
        return collect_rows(orders.daily_sales(warehouse))

    assert process_orders(
        landed(order(1), 1), landed(order(2, total_amount=None), 2)
    ) == [(order_date, "paypal", 2, 100.0)]
    assert process_orders(landed(order(1, order_status="returned"), 9)) == [
        (order_date, "paypal", 1, None)
    ]
    assert (
        process_orders(
            landed(order(1, total_amount=Decimal(5)), 3),
            landed(order(2, order_status=None), 4),
        )
        == []
    )


def test_item_is_unmatched_until_its_order_arrives(warehouse):
    item_source = Inbox(warehouse.folder / "items", ORDER_ITEMS.landing_schema)
    order_source = Inbox(warehouse.folder / "orders", ORDERS.landing_schema)

    def run_join() -> list[tuple]:
        items.match_items_to_orders(
            warehouse, item_source.stream, order_source.stream
        ).awaitTermination()
        return collect_rows(
            items.item_matches(warehouse), "item_landing_id", "order_landing_id"
        )

    item_source.send(landed(item(1), 50))
    order_source.send(landed(order(1), 25), landed(order(1), 900))
    assert run_join() == [(50, None)]
    order_source.send(landed(order(1), 26), landed(order(1), 74), landed(order(2), 50))
    assert run_join() == [(50, 26), (50, 74)]


def test_hourly_monitor_limits_state_partitions_and_preserves_session_config(
    spark, warehouse
):
    source = Inbox(
        warehouse.folder / "order_items_raw.parquet", ORDER_ITEMS.landing_schema
    )
    source.send(
        *[landed(item(1), 0)] * 19,
        landed(item(2, quantity=0), 0),
        landed(item(None), 1),
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": 5000}):
        settings_before = spark.conf.getAll
        STREAMING_JOBS["hourly_item_quality"].follow(
            warehouse, str(warehouse.folder)
        ).awaitTermination()
        assert spark.conf.getAll == settings_before
    assert len(warehouse.folder.matches("checkpoints/*/state/0/[0-9]*")) == 4
    assert collect_rows(
        items.hourly_quality_table(warehouse).read(), "item_rows", "alert"
    ) == [(1, True), (20, False)]


def test_late_failure_merges_two_incidents(warehouse):
    source = Inbox(warehouse.folder / "inbox", RUN_LOG_SCHEMA)

    def process_failures(*hours: int) -> list[tuple]:
        failure = {"model_name": "sales", "status": "error"}
        source.send(
            *(
                failure
                | {
                    "execution_date": START + timedelta(hours=hour),
                    "batch_id": str(hour),
                }
                for hour in hours
            )
        )
        alerts.alert_on_failures(warehouse, source.stream).awaitTermination()
        incidents = collect_rows(
            alerts.alerts_table(warehouse).read(), "first_failed_at", "failed_runs"
        )
        return [
            ((first_failed_at - START) // timedelta(hours=1), failed_runs)
            for first_failed_at, failed_runs in incidents
        ]

    assert process_failures(0, 35, 71, 500) == [(0, 2), (71, 1), (500, 1)]
    assert process_failures(535) == [(0, 2), (71, 1), (500, 2)]
    assert process_failures(70) == [(0, 4), (500, 2)]


def test_rejects_replayed_batch_after_checkpoint_loss(spark, warehouse):
    table = warehouse.table("live/numbers")
    table.replace(spark.range(1), {"stream/numbers": 5})
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        Batch("numbers", 0, spark.range(1)).is_applied_to(table)
