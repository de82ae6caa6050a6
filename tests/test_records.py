"""Tests for parsing delivery files, using synthetic valid and malformed records."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tallyhouse.schemas import FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.sources.archive import (
    archive_file_name,
    filter_record_lines,
    restore_files,
)
from tallyhouse.sources.deliveries import find_deliveries_for_day, find_deliveries
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.location import Location
from tallyhouse.sources.records import parse_csv, parse_json
from tests.support import frame, collect_rows, spark_settings, write_delivery

DAY = date(2025, 7, 1)


def parse_sample_lines(spark, parser, feed, lines, *columns) -> dict[str, tuple]:
    parsed_df = parser(frame(spark, "line string", [(line,) for line in lines]), feed)
    return {
        line: tuple(values)
        for line, *values in parsed_df.select("line", *columns).collect()
    }


def test_parse_csv_preserves_text_exactly(spark):
    expected = {
        '1,"Lamp, ""large""", Toys ,"",1.5,,TRUE': (
            1,
            'Lamp, "large"',
            " Toys ",
            "",
            Decimal("1.5"),
            None,
            True,
        ),
        '"+2",C:\\new,#1,null,"0.005",é,fAlse': (
            2,
            "C:\\new",
            "#1",
            "null",
            Decimal("0.01"),
            "é",
            False,
        ),
        ",,,,,,": (None,) * 7,
        '3,"'
        + 'x""' * 50_000
        + '",,,,,': (3, 'x"' * 50_000, None, None, None, None, None),
    }
    assert (
        parse_sample_lines(spark, parse_csv, PRODUCTS, expected, *PRODUCTS.columns)
        == expected
    )
    assert set(
        parse_sample_lines(spark, parse_csv, PRODUCTS, expected, "reason").values()
    ) == {(None,)}


def test_malformed_csv_record_reports_reason_and_first_invalid_column(spark):
    expected = {
        "1,2,3,4,5": ("shape", None),
        "1,2,3,4,5,0.1,": ("shape", None),
        'x,2,3,4,"5,0.1': ("shape", None),
        '1,2,3,4,"5"0,0.1': ("shape", None),
        '1,2,3,4,"12,50",0.1': ("value", "unit_price"),
        "1,2,3,two,five,0.1": ("value", "quantity"),
        "1,2,3,2147483648,5,0.1": ("value", "quantity"),
        "1,2,3,4.0,5,0.1": ("value", "quantity"),
        '1,"",3,4,5,0.1': ("value", "order_id"),
        " 1,2,3,4,5,0.1": ("value", "order_item_id"),
        "1,2,3,4,1e3,0.1": ("value", "unit_price"),
        "1,2,3,4,5,99.995": ("value", "discount"),
        "1,2,3,-2147483648,5,99.994": (None, None),
    }
    assert (
        parse_sample_lines(
            spark, parse_csv, ORDER_ITEMS, expected, "reason", "bad_column"
        )
        == expected
    )


def test_dates_must_be_valid_and_in_iso_format(spark):
    reasons_by_date = {
        "2024-02-29": None,
        "2025-02-29": "value",
        "2025-2-3": "value",
        "2025-02-03 10:00": "value",
    }
    expected = {f"1,1,{day},,,,": (reason,) for day, reason in reasons_by_date.items()}
    assert parse_sample_lines(spark, parse_csv, ORDERS, expected, "reason") == expected


def test_json_fields_must_match_column_types(spark):
    expected = {
        '{"total_amount": 0.00005, "origin": {"order_id": 9}, "order_id": 1}': (
            1,
            Decimal("0.0001"),
            None,
            None,
        ),
        '{"order\\u005fid": 2, "total_amount": null}': (2, None, None, None),
        "{}": (None, None, None, None),
        '{"order_id": "1"}': (None, None, "value", "order_id"),
        '{"order_id": 1.5}': (None, None, "value", "order_id"),
        '{"order_status": 7}': (None, None, "value", "order_status"),
        '{"total_amount": 1e12}': (None, None, "value", "total_amount"),
        '{"order_id": 1} {"order_id": 2}': (None, None, "shape", None),
        '[{"order_id": 1}]': (None, None, "shape", None),
        "{'order_id': 1}": (None, None, "shape", None),
        '{"order_id": 1': (None, None, "shape", None),
    }
    assert (
        parse_sample_lines(
            spark,
            parse_json,
            ORDERS,
            expected,
            "order_id",
            "total_amount",
            "reason",
            "bad_column",
        )
        == expected
    )


def test_file_split_across_partitions_skips_only_header(spark, tmp_path):
    write_delivery(
        tmp_path,
        ORDER_ITEMS,
        DAY,
        *(f"{item_id},1,1,1,1,0\r" for item_id in range(500)),
        "",
    )
    (delivery,) = find_deliveries(Location(spark, tmp_path), ORDER_ITEMS)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        records_df = delivery.read(spark)
        assert records_df.rdd.getNumPartitions() > 5
        assert sorted(collect_rows(records_df, "order_item_id", "reason")) == [
            (item_id, None) for item_id in range(500)
        ]


def test_finds_deliveries_by_feed_format_and_day(spark, tmp_path):
    later_day = date(2025, 7, 10)
    for day, name in (
        (later_day, "a.csv"),
        (DAY, "a.csv"),
        (DAY, "b.csv"),
        (DAY, "a.json"),
        (DAY, "notes.txt"),
    ):
        write_delivery(tmp_path, ORDERS, day, name=name)
    root = Location(spark, tmp_path)
    assert [
        (delivery.drop_date, len(delivery.files))
        for delivery in find_deliveries(root, ORDERS)
    ] == [(DAY, 2), (later_day, 1)]
    assert [
        delivery.drop_date for delivery in find_deliveries(root, ORDERS, "json")
    ] == [DAY]
    daily_deliveries = find_deliveries_for_day(root, later_day)
    assert [
        (delivery.feed, len(delivery.files)) for delivery in daily_deliveries
    ] == list(zip(FEEDS, (1, 0, 0, 0)))


def test_files_restored_in_chunks_match_archived_records(spark, messy_shop):
    archive_df = read_input(spark, messy_shop, "stage_lines").filter(
        f"feed = 'orders' AND file_format = 'csv' AND drop_date = '{DAY}' AND trim(line) <> ''"
    )
    (delivery,) = find_deliveries(restore_files(archive_df, lines_per_piece=4), ORDERS)
    restored_df = delivery.read(spark).select(
        archive_file_name("file_name").alias("file_name"), "line"
    )
    assert len(delivery.files) > 3
    assert collect_rows(restored_df) == collect_rows(
        filter_record_lines(archive_df), "file_name", "line"
    )
