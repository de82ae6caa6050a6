"""Tests for loads and merges. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.ingest.changes import MergeCounts, merge_changes
from tallyhouse.ingest.history import join_prices_as_of, write_scd2_history
from tallyhouse.ingest.load import (
    conflicts_table,
    load_batches,
    load_feed,
    rejects_table,
    unapplied_table,
)
from tallyhouse.ingest.queries import (
    csv_rejects,
    load_products,
    recover_rolled_back_loads,
)
from tallyhouse.plans.queries import load_backlog_with_restart
from tallyhouse.schemas import FEEDS, ORDER_ITEMS, PRODUCTS
from tallyhouse.sources.deliveries import find_deliveries_for_day
from tallyhouse.sources.location import Location
from tests.plain_loader import ReferenceLoader
from tests.support import (
    LARGE_DATA_CONF,
    SimulatedCrash,
    crash_at_commit,
    frame,
    ordered,
    collect_rows,
    spark_settings,
    utc,
    write_delivery,
    write_inputs,
)

FIRST, SECOND = date(2025, 7, 1), date(2025, 7, 2)
EXISTING_ROWS = [
    (1, "lamp", "old"),
    (1, "lantern", "older"),
    (2, "desk", "old"),
    (None, "nameless", "old"),
]


@pytest.fixture
def products(spark, warehouse):
    rows = [
        dict(zip(("product_id", "product_name", "batch_id"), row))
        for row in EXISTING_ROWS
    ]
    warehouse.base(PRODUCTS).replace(frame(spark, PRODUCTS.base_schema, rows))
    return warehouse.base(PRODUCTS)


@pytest.fixture
def files(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


def line(product_id: int | str, product_name: str) -> str:
    return f"{product_id},{product_name},,,,,"


def names(table) -> list[tuple]:
    return collect_rows(table.read(), "product_id", "product_name", "batch_id")


def test_load_updates_all_matches_and_inserts_new_rows_idempotently(
    warehouse, products, files, tmp_path
):
    write_delivery(
        tmp_path,
        PRODUCTS,
        FIRST,
        line(1, ""),
        line(3, "chair"),
        line("", "keyless"),
        "4,cut off",
    )
    write_delivery(tmp_path, PRODUCTS, FIRST, line(3, "stool"), name="more.csv")

    result = load_feed(warehouse, files, PRODUCTS)[FIRST]
    version = products.version().number

    batch = "batch-2025-07-01"
    loaded = [
        (1, None, batch),
        (1, None, batch),
        (3, "chair", batch),
        (3, "stool", batch),
        (None, "keyless", batch),
    ]
    assert names(products) == ordered(EXISTING_ROWS[2:] + loaded)
    assert (result.status, result.inserted, result.updated, result.table_rows) == (
        "committed",
        3,
        2,
        7,
    )
    assert collect_rows(
        rejects_table(warehouse, PRODUCTS).read(), "file_name", "line", "reason"
    ) == [("products/2025-07-01/part.csv", "4,cut off", "shape")]
    assert not warehouse.folder.matches("landing/*")
    assert load_feed(warehouse, files, PRODUCTS)[FIRST] == result
    assert products.version().number == version


def test_delivery_with_duplicates_of_existing_key_rolls_back_and_next_loads(
    warehouse, products, files, tmp_path
):
    write_delivery(
        tmp_path, PRODUCTS, FIRST, line(1, "same"), line(1, "same"), line(5, "lost")
    )
    write_delivery(tmp_path, PRODUCTS, SECOND, line(6, "shelf"))

    results = load_feed(warehouse, files, PRODUCTS)

    assert [result.status for result in results.values()] == [
        "rolled_back",
        "committed",
    ]
    assert names(products) == ordered(
        [*EXISTING_ROWS, (6, "shelf", "batch-2025-07-02")]
    )
    conflicts_df = conflicts_table(warehouse, PRODUCTS).read()
    assert collect_rows(
        conflicts_df, "drop_date", "key_value", "source_rows", "target_rows"
    ) == [(FIRST, 1, 2, 2)]


def test_retry_after_crash_before_commit_creates_no_duplicates(
    warehouse, products, files, tmp_path
):
    write_delivery(tmp_path, PRODUCTS, FIRST, line("", "keyless"), "cut off")
    with crash_at_commit("base/"), pytest.raises(SimulatedCrash):
        load_feed(warehouse, files, PRODUCTS)
    assert names(products) == ordered(EXISTING_ROWS)

    load_feed(warehouse, files, PRODUCTS)
    assert (
        products.read().count(),
        rejects_table(warehouse, PRODUCTS).read().count(),
    ) == (5, 1)


def load_nightly_batch(warehouse, delivery_root, day: date):
    batch_id = f"night {day.day}"
    return load_batches(
        warehouse,
        {batch_id: find_deliveries_for_day(delivery_root, day)[-1:]},
        retry=True,
    )[batch_id][0]


def test_late_arriving_files_are_loaded_exactly_once(warehouse, files, tmp_path):
    table = warehouse.base(PRODUCTS)
    assert (
        load_nightly_batch(warehouse, files, FIRST).status == "committed"
        and names(table) == []
    )
    write_delivery(tmp_path, PRODUCTS, FIRST, line("", "late"), "cut")
    load_nightly_batch(warehouse, files, FIRST)
    write_delivery(
        tmp_path, PRODUCTS, FIRST, line("", "later still"), "off", name="more [2].csv"
    )
    with crash_at_commit("base/"), pytest.raises(SimulatedCrash):
        load_nightly_batch(warehouse, files, FIRST)

    for _ in range(2):
        result = load_nightly_batch(warehouse, files, FIRST)
        assert (result.status, result.files, result.inserted, result.rejected) == (
            "committed",
            2,
            2,
            2,
        )
    assert names(table) == [(None, "late", "night 1"), (None, "later still", "night 1")]
    assert collect_rows(rejects_table(warehouse, PRODUCTS).read(), "line") == [
        ("cut",),
        ("off",),
    ]


def test_modified_file_or_late_file_with_duplicate_key_is_rejected_until_fixed(
    warehouse, files, tmp_path
):
    def write_and_load(file_name: str, *lines: str) -> str:
        write_delivery(tmp_path, PRODUCTS, FIRST, *lines, name=file_name)
        return load_feed(warehouse, files, PRODUCTS)[FIRST].status

    assert write_and_load("a.csv", line(1, "first")) == "committed"
    assert write_and_load("b.csv", line(1, "second"), line(2, "other")) == "refused"
    assert write_and_load("b.csv", line(2, "other")) == "committed"
    assert write_and_load("a.csv", line(1, "first"), line(3, "appended")) == "refused"
    assert collect_rows(warehouse.base(PRODUCTS).read(), "product_name") == [
        ("first",),
        ("other",),
    ]


@pytest.mark.parametrize("was_rolled_back", [True, False])
def test_corrected_or_late_delivery_never_overwrites_newer_data(
    warehouse, products, files, tmp_path, was_rolled_back
):
    if was_rolled_back:
        write_delivery(tmp_path, PRODUCTS, FIRST, line(2, "old"), line(2, "old"))
        assert load_nightly_batch(warehouse, files, FIRST).status == "rolled_back"
    write_delivery(tmp_path, PRODUCTS, SECOND, line(2, "new"))
    load_nightly_batch(warehouse, files, SECOND)
    write_delivery(tmp_path, PRODUCTS, FIRST, line(2, "old"), line(1, "old"))

    result = load_nightly_batch(warehouse, files, FIRST)
    assert (result.status, result.updated, result.unchanged) == ("committed", 2, 1)
    assert names(products) == [
        (1, "old", "night 1"),
        (1, "old", "night 1"),
        (2, "new", "night 2"),
        EXISTING_ROWS[3],
    ]
    assert collect_rows(
        unapplied_table(warehouse, PRODUCTS).read(), "product_id", "reason"
    ) == [(2, "superseded")]


def make_archive_rows(*deliveries: tuple[date, list[str]]) -> list[tuple]:
    """Build `stage_lines` rows for product files, numbering the files in the order given."""
    rows = (
        (f"{file_index}.csv", "products", "csv", day, line_no, text)
        for file_index, (day, lines) in enumerate(deliveries)
        for line_no, text in enumerate(["header", *lines], 1)
    )
    return [(-line_id, *fields) for line_id, fields in enumerate(rows)]


def test_max_records_per_file_and_carriage_returns_do_not_lose_records(spark, tmp_path):
    lines = [line(key, "x") for key in range(100)] + [
        line(100, '"a\rb"'),
        line(101, "c\rd"),
        line(102, "e") + "\r",
    ]
    data_dir = write_inputs(tmp_path, stage_lines=make_archive_rows((FIRST, lines)))
    with spark_settings(spark, {"spark.sql.files.maxRecordsPerFile": 10}):
        loaded = dict(
            collect_rows(load_products(spark, data_dir), "product_id", "product_name")
        )
    assert loaded == dict.fromkeys(range(100), "x") | {100: "a\rb", 101: "c\rd"}
    assert collect_rows(csv_rejects(spark, data_dir), "line") == [(lines[-1],)]


def test_recovery_keeps_last_record_per_key_unless_superseded(
    spark, warehouse, tmp_path
):
    first_file = [
        line(1, "dropped"),
        line(2, "superseded"),
        line("", "keyless"),
        line(3, "new"),
        "cut off",
    ]
    archive_rows = make_archive_rows(
        (FIRST, first_file), (FIRST, [line(1, "last")]), (SECOND, [line(2, "newer")])
    )
    existing_rows = [{"product_id": 1, "batch_id": "old"}] * 2
    data_dir = write_inputs(
        tmp_path / "shop", stage_lines=archive_rows, shop_products=existing_rows
    )
    with crash_at_commit("seals/"), pytest.raises(SimulatedCrash):
        recover_rolled_back_loads(spark, data_dir, warehouse.folder)
    assert (
        warehouse.base(PRODUCTS).count() == 3
        and not unapplied_table(warehouse, PRODUCTS).exists()
    )

    retry_batch_id = "retry-2025-07-01"
    for _ in range(2):
        actions_df = recover_rolled_back_loads(spark, data_dir, warehouse.folder)
        assert collect_rows(
            actions_df, "key_value", "action", "stored_rows", "stored_batch_id"
        ) == [
            (1, "dropped", 2, retry_batch_id),
            (1, "updated", 2, retry_batch_id),
            (2, "superseded", 1, "batch-2025-07-02"),
            (3, "inserted", 1, retry_batch_id),
            (None, "inserted", None, None),
        ]
    assert [name for _, name, _ in names(warehouse.base(PRODUCTS))] == [
        "last",
        "last",
        "newer",
        "new",
        "keyless",
    ]
    unapplied_rows = collect_rows(
        unapplied_table(warehouse, PRODUCTS).read(), "product_name", "reason"
    )
    assert unapplied_rows == [("dropped", "dropped"), ("superseded", "superseded")]


def test_backlog_load_matches_reference_loader_after_repeated_crashes(
    spark, warehouse, messy_shop
):
    warehouse.adopt_base_tables(messy_shop)
    for num_commits in (3, 8):
        with crash_at_commit(after=num_commits), pytest.raises(SimulatedCrash):
            load_backlog_with_restart(spark, messy_shop, warehouse.folder)
    audit_df = load_backlog_with_restart(spark, messy_shop, warehouse.folder)

    reference = ReferenceLoader(messy_shop)
    expected = [row for day in reference.days for row in reference.load_day(day)]
    assert {row[2] for row in expected} == {"committed", "rolled_back", "skipped"}
    assert collect_rows(audit_df) == ordered(expected)
    for feed in FEEDS:
        assert collect_rows(warehouse.base(feed).read()) == ordered(
            reference.tables[feed]
        )


def landed_products(spark, *versions: tuple):
    """Build a product landing DataFrame from (hour, id, name) tuples, assigning landing IDs in the order given."""
    rows = [
        {
            "landing_id": index,
            "landed_at": utc(f"2025-07-05 {hour:02}:00"),
            "product_id": key,
            "product_name": name,
        }
        for index, (hour, key, name) in enumerate(versions)
    ]
    return frame(spark, PRODUCTS.landing_schema, rows)


def test_merge_changes_is_idempotent_and_preserves_batch_id_of_unchanged_rows(
    spark, products
):
    landing_df = landed_products(
        spark,
        (1, 1, "lamp"),
        (2, 2, "desk"),
        (1, 2, "table"),
        (1, 3, "chair"),
        (1, None, "x"),
    )
    for _ in range(2):
        assert merge_changes(products, PRODUCTS, landing_df, "new") == MergeCounts(
            inserted=2, updated=1, unchanged=3
        )
    changed_rows = [(1, "lamp", "new"), (3, "chair", "new"), (None, "x", "new")]
    assert names(products) == ordered(
        [EXISTING_ROWS[0], *EXISTING_ROWS[2:], *changed_rows]
    )


def test_merge_changes_does_not_rewrite_unchanged_files(spark, warehouse):
    table = warehouse.base(PRODUCTS)
    for key in (1, 2, 3):
        table.append(
            frame(
                spark,
                PRODUCTS.base_schema,
                [{"product_id": key, "product_name": "lamp"}],
            ).coalesce(1)
        )
    files_before = set(table.read().inputFiles())
    with spark_settings(spark, LARGE_DATA_CONF):
        merge_changes(
            table,
            PRODUCTS,
            landed_products(spark, (1, 1, "lamp"), (1, 2, "desk")),
            "new",
        )
    assert names(table) == [(1, "lamp", None), (2, "desk", "new"), (3, "lamp", None)]
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_scd2_history_tracks_reverted_values_and_quarantines_conflicts(
    spark, warehouse, products
):
    landing_df = landed_products(
        spark,
        (1, 2, "desk"),
        (2, 2, "table"),
        (2, 2, "desk"),
        (3, 1, "lamp"),
        (3, None, "x"),
    )
    history_df = write_scd2_history(warehouse, PRODUCTS, products.read(), landing_df)

    two_am = utc("2025-07-05 02:00")
    three_am = utc("2025-07-05 03:00")
    assert collect_rows(
        history_df,
        "product_id",
        "version",
        "product_name",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (1, 1, "lamp", three_am, None, True),
        (2, 1, "desk", None, two_am, False),
        (2, 2, "table", two_am, two_am, False),
        (2, 3, "desk", two_am, None, True),
    ]
    assert collect_rows(
        warehouse.table("quarantine/history_products").read(), "reason", "product_name"
    ) == [
        ("contradiction", "lamp"),
        ("contradiction", "lantern"),
        ("no_id", "nameless"),
        ("no_id", "x"),
    ]


def test_as_of_join_uses_latest_price_at_or_before_item_landing_time(spark):
    def make_row(hour: int, **overrides) -> dict:
        return {
            "landing_id": hour,
            "landed_at": utc(f"2025-07-05 {hour:02}:00"),
            "product_id": 1,
        } | overrides

    items_df = frame(
        spark,
        ORDER_ITEMS.landing_schema,
        [make_row(1), make_row(2), make_row(3, product_id=9), make_row(5)],
    )
    landing_df = frame(
        spark,
        PRODUCTS.landing_schema,
        [make_row(2, landing_id=99, price=Decimal(20)), make_row(4)],
    )
    base_df = frame(
        spark,
        PRODUCTS.base_schema,
        [{"product_id": 1, "price": Decimal(price)} for price in (5, 10)],
    )
    assert collect_rows(
        join_prices_as_of(items_df, landing_df, base_df),
        "landing_id",
        "list_price",
        "price_source",
    ) == [
        (1, 10, "stored"),
        (2, 20, "landed"),
        (3, None, "none"),
        (5, None, "landed"),
    ]
