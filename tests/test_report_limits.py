"""Boundary tests that run reports on synthetic rows and compare them with hand-calculated values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.ingest import queries as ingest
from tallyhouse.runlog import queries as runlog
from tests.shop_rows import TODAY, customer, item, order
from tests.support import assert_rows_equal, collect_rows, utc, write_inputs

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2025, month, 1) for month in range(1, 7)
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query against only the given tables."""
    return lambda query, **tables: query(
        spark, write_inputs(tmp_path, **tables)
    ).toArrow()


def make_completed_orders(*purchases: tuple[int | None, date]) -> list[dict]:
    """Build a completed order with an amount of 100 for each (customer ID, order date) pair."""
    return [
        order(order_id, customer_id=customer_id, order_date=day)
        for order_id, (customer_id, day) in enumerate(purchases)
    ]


def landed(*versions: tuple[str, dict]) -> list[dict]:
    return [
        row | {"landing_id": index, "landed_at": utc(f"2025-07-{day_time}")}
        for index, (day_time, row) in enumerate(versions)
    ]


def make_run_log_rows(*entries: tuple[str, str, str, str]) -> list[tuple]:
    return [
        (f"model.shop.{name}", name, status, 1.0, utc(run_at), batch_id)
        for name, batch_id, status, run_at in entries
    ]


def test_customer_churns_after_three_inactive_months_not_two(report):
    orders = make_completed_orders(
        (1, JANUARY), (1, APRIL), (2, date(2025, 1, 31)), (2, MAY), (3, TODAY)
    )
    assert collect_rows(report(analytics.monthly_churn, shop_orders=orders)) == [
        (JANUARY, 2, 2, 0, 0, None),
        (FEBRUARY, 2, 0, 0, 0, 0.0),
        (MARCH, 2, 0, 0, 0, 0.0),
        (APRIL, 1, 0, 0, 1, 0.5),
        (MAY, 2, 0, 1, 0, 0.0),
        (JUNE, 2, 0, 0, 0, 0.0),
    ]


def test_cohort_retention_uses_calendar_months_and_full_cohort_size(report):
    orders = make_completed_orders(
        (1, date(2025, 1, 31)),
        (1, FEBRUARY),
        (1, FEBRUARY),
        (2, JANUARY),
        (2, APRIL),
        (None, MAY),
    )
    assert collect_rows(report(analytics.cohort_retention, shop_orders=orders)) == [
        (JANUARY, 0, 2, 2, 1.0, 200.0, 100.0),
        (JANUARY, 1, 2, 1, 0.5, 200.0, 200.0),
        (JANUARY, 3, 2, 1, 0.5, 100.0, 250.0),
    ]


def test_lifecycle_stage_changes_after_30_90_and_365_inactive_days(report):
    orders = make_completed_orders(
        *(
            (days, date(2025, 6, 30) - timedelta(days))
            for days in (29, 30, 31, 90, 91, 365, 366)
        )
    )
    transitions = collect_rows(
        report(analytics.lifecycle_transitions, shop_orders=orders)
    )
    assert [row[1:] for row in transitions if row[0] == JUNE] == [
        ("Active", "Active", 1, 0.5),
        ("Active", "At_Risk", 1, 0.5),
        ("At_Risk", "At_Risk", 1, 0.5),
        ("At_Risk", "Inactive", 1, 0.5),
        ("Inactive", "Inactive", 1, 0.5),
        ("Inactive", "Lost", 1, 0.5),
        ("Never_Purchased", "Active", 1, 1.0),
    ]


def test_rfm_ties_share_the_lowest_score_in_their_group(report):
    orders = make_completed_orders(
        (1, JANUARY),
        (2, MARCH),
        (3, MARCH),
        (4, MAY),
        (5, JUNE),
        (5, APRIL),
        (5, TODAY),
    )
    scores = report(analytics.customer_rfm_scores, shop_orders=orders)
    assert collect_rows(scores, "customer_id", "r_score", "f_score", "m_score") == [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 2, 1, 1),
        (4, 4, 1, 1),
        (5, 5, 5, 5),
    ]
    assert (5, 30, 2, 200.0) in collect_rows(
        scores, "customer_id", "recency_days", "frequency", "monetary"
    )


def test_rolling_windows_exclude_sales_after_7_and_28_days(report):
    orders = make_completed_orders(
        (1, JUNE), (1, JUNE), (2, date(2025, 6, 8)), (3, TODAY)
    )
    metrics_by_day = {
        day.day: tuple(metrics)
        for day, *metrics in collect_rows(
            report(analytics.daily_sales_trend, shop_orders=orders)
        )
    }
    assert len(metrics_by_day) == 30
    assert metrics_by_day[7] == pytest.approx((0, 0, 200 / 7, 200 / 28, 1, None))
    assert metrics_by_day[8] == pytest.approx((1, 100, 100 / 7, 300 / 28, 1, 0.5))
    assert metrics_by_day[15] == pytest.approx((0, 0, 0, 300 / 28, 0, 0))
    assert (metrics_by_day[28][3], metrics_by_day[29][3]) == pytest.approx(
        (300 / 28, 100 / 28)
    )


def test_sales_cube_distinguishes_null_country_from_subtotals(report):
    customers = [customer(1, country=country) for country in ("b", "Z", None)]
    cube = report(
        analytics.sales_cube,
        shop_orders=make_completed_orders((1, JUNE), (1, JUNE), (None, JUNE)),
        shop_customers=customers,
    )
    assert len(cube) == 12
    assert [row for row in collect_rows(cube) if row[0] >= 5] == [
        (5, None, "Z", None, 2, 200.0, 1),
        (5, None, None, None, 1, 100.0, 0),
        (6, None, None, "paypal", 3, 300.0, 1),
        (7, None, None, None, 3, 300.0, 1),
    ]


def test_dashboard_compares_calendar_months_and_resets_ytd_each_year(report):
    last_march = date(2024, 3, 1)
    december = date(2024, 12, 1)
    orders = make_completed_orders(
        (1, last_march), (1, december), (2, JANUARY), (1, MARCH)
    )
    orders += [orders[-1], order(9, order_date=MARCH, order_status="returned")]
    dashboard = report(
        analytics.monthly_metrics_dashboard,
        shop_orders=orders,
        shop_order_items=[item(1, order_id=3)],
    )
    expected = [
        (last_march, 1, 100.0, 1, 1, 0, 0.0, None, None, 100.0),
        (december, 1, 100.0, 1, 0, 0, 0.0, None, None, 200.0),
        (JANUARY, 1, 100.0, 1, 1, 0, 0.0, 1.0, None, 100.0),
        (MARCH, 2, 200.0, 1, 0, 2, 1 / 3, None, 2.0, 300.0),
    ]
    assert_rows_equal(collect_rows(dashboard), expected)


def test_next_abc_class_starts_after_exactly_80_or_95_percent_of_revenue(report):
    units_by_product = {4: 40, 2: 40, 7: 15, 1: 5, 9: 0}
    items = [
        item(key, product_id=key, quantity=units, discount=Decimal(0))
        for key, units in units_by_product.items()
    ]
    classes = report(
        analytics.product_abc_classes,
        shop_orders=[order(1)] * 2,
        shop_order_items=items,
    )
    expected = [
        (2, 2000.0, 1, 0.4, "A"),
        (4, 2000.0, 2, 0.8, "A"),
        (7, 750.0, 3, 0.95, "B"),
        (1, 250.0, 4, 1.0, "C"),
    ]
    assert_rows_equal(collect_rows(classes), expected)


def test_change_detection_uses_latest_daily_version_and_reports_reverts(report):
    returned_order = order(1, order_status="returned", payment_method=None)
    versions = landed(
        ("05", returned_order),
        ("05", order(1)),
        ("06", returned_order),
        ("08", order(1)),
        ("08", order(2)),
    )
    changes = report(
        ingest.detect_order_changes, shop_orders=[order(1)], orders_raw=versions
    )
    assert collect_rows(
        changes, "landing_day", "order_id", "change_type", "changed_columns"
    ) == [
        (date(2025, 7, 6), 1, "update", "order_status,payment_method"),
        (date(2025, 7, 8), 1, "update", "order_status,payment_method"),
        (date(2025, 7, 8), 2, "insert", None),
    ]


def test_upsert_guard_flags_only_existing_keys_with_same_day_duplicates(report):
    duplicates = [
        ("05", order(1)),
        ("05", order(1)),
        ("05 23:59:59", order(1, customer_id=None)),
    ]
    non_conflicting = [
        ("05 23:59:59", order(2)),
        ("06", order(2)),
        *[("05", order(3)), ("05", order(None))] * 2,
    ]
    existing_orders = [order(1), order(1), order(2), order(None)]
    conflicts = report(
        ingest.upsert_guard,
        shop_orders=existing_orders,
        orders_raw=landed(*duplicates, *non_conflicting),
    )
    assert collect_rows(conflicts) == [("orders", date(2025, 7, 5), 1, 3, 2, 2)]


def test_feed_volume_is_anomalous_only_above_double_or_below_half_the_baseline(report):
    rows_by_day = {"05": 4, "06": 8, "07": 3, "08": 11, "09": 3, "11": 3}
    versions = landed(
        *((day, order(1)) for day, count in rows_by_day.items() for _ in range(count))
    )
    volumes = collect_rows(
        report(ingest.feed_volumes, orders_raw=versions),
        "landing_day",
        "verdict",
        "usual_rows",
    )
    assert [verdict for _, verdict, _ in volumes] == [
        "ok",
        "ok",
        "ok",
        "high",
        "low",
        "silent",
        "ok",
    ]
    assert [baseline for _, _, baseline in volumes] == pytest.approx(
        [None, 4, 6, 5, 6.5, 5.8, 29 / 6]
    )


def test_model_is_stale_only_when_older_than_24_hours(report):
    log = make_run_log_rows(
        ("fresh", "a", "success", "2025-06-30"),
        ("fresh", "b", "error", "2025-07-01"),
        ("stale", "a", "success", "2025-06-29 23:59:59"),
        ("stale", "c", "success", "2025-07-01 00:00:01"),
        ("unbuilt", "a", "error", "2025-06-30"),
    )
    freshness = report(runlog.runlog_freshness, run_log=log)
    expected = [
        ("fresh", 24.0, 1, False),
        ("stale", 24 + 1 / 3600, 0, True),
        ("unbuilt", None, 1, True),
    ]
    assert_rows_equal(
        collect_rows(
            freshness, "model_name", "age_hours", "runs_since_success", "is_stale"
        ),
        expected,
    )


def test_failure_streaks_ignore_skips_and_successful_retries_and_break_ties_by_batch_id(
    report,
):
    runs = [
        ("a", "error", 1),
        ("b", "skipped", 2),
        ("c", "error", 3),
        ("c", "success", 4),
    ]
    runs += [("e", "fail", 5), ("d", "warn", 5)]
    log = make_run_log_rows(
        *(
            ("sales", batch_id, status, f"2025-06-0{day}")
            for batch_id, status, day in runs
        )
    )
    streaks = report(runlog.runlog_failure_streaks, run_log=log)
    assert collect_rows(
        streaks, "first_batch_id", "last_failed_at", "failed_runs", "hours_to_recover"
    ) == [
        ("a", utc("2025-06-03"), 2, 96.0),
        ("e", utc("2025-06-05"), 1, None),
    ]
