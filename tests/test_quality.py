"""Tests for data quality rules and quarantine tables, using synthetic data."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.models.project import MODELS
from tallyhouse.models.staging import completed_orders, distinct_customers
from tallyhouse.plans.queries import dq_failing_values
from tallyhouse.quality import queries
from tallyhouse.quality.checks import RuleChecker
from tallyhouse.quality.rules import (
    AS_OF,
    Rule,
    parse_rules,
    get_model_rules,
    shop_rules,
)
from tallyhouse.sources.inputs import read_input
from tallyhouse.specs import spec_sql
from tests.shop_rows import TODAY
from tests.support import frame, ordered, collect_rows, run_sql

RULES = parse_rules("""
    [things]
    id = ["not_null", "unique", { kind = "relationships", to = "owners", column = "key" }]
    code = ["unique", { kind = "regex", pattern = "[a-z]+" }, { kind = "in_set", values = ["a"], severity = "warn" }]
    day = [{ kind = "between", max = "as_of" }, { kind = "type_list", types = ["timestamp"] }]
    """)
SAMPLE_ROWS = [
    (1, "a", TODAY),
    (2, "a", None),
    (2, "b\n", TODAY + timedelta(1)),
    (2, None, None),
    (None, None, None),
]


@pytest.fixture
def checker(spark) -> RuleChecker:
    return RuleChecker(
        TODAY, {"owners": frame(spark, "key bigint", [(1,), (1,), (7,), (7,), (None,)])}
    )


def things(spark, rows=SAMPLE_ROWS):
    return frame(spark, "id bigint, code string, day date", rows)


def test_shop_rules_have_expected_counts_and_cover_all_models():
    expected = {
        "not_null": 52,
        "between": 32,
        "unique": 9,
        "in_set": 3,
        "relationships": 2,
        "regex": 1,
        "type_list": 1,
    }
    assert Counter(rule.kind for rule in shop_rules()) == expected
    assert {rule.model for rule in shop_rules()} == set(MODELS)
    assert [rule.name for rule in shop_rules() if rule.severity == "warn"] == [
        "avg_order_value_not_null"
    ]


@pytest.mark.parametrize(
    "declaration",
    [
        '"nut_null"',
        '"between"',
        '{ kind = "unique", min = 1 }',
        '{ kind = "unique", severity = "low" }',
    ],
)
def test_invalid_rule_error_names_model_and_column(declaration):
    with pytest.raises(ValueError, match="things.id"):
        parse_rules(f"[things]\nid = [{declaration}]")


def test_counts_failures_for_each_rule_kind(spark, checker):
    row_count, results = checker.check(things(spark), RULES)
    assert row_count == 5
    assert [
        (result.rule.name, result.failures, result.is_error) for result in results
    ] == [
        ("id_not_null", 1, True),
        ("id_unique", 1, True),
        ("id_relationships", 3, True),
        ("code_unique", 1, True),
        ("code_regex", 1, True),
        ("code_in_set", 1, False),
        ("day_between", 1, True),
        ("day_type_list", 1, True),
    ]


def test_empty_model_fails_only_type_checks(spark, checker):
    row_count, results = checker.check(things(spark, []), RULES)
    assert (
        row_count,
        [result.rule.kind for result in results if not result.passed],
    ) == (0, ["type_list"])


@pytest.mark.parametrize(
    "model", sorted({rule.model for rule in shop_rules() if rule.kind == "between"})
)
def test_between_rules_accept_bounds_and_reject_values_just_outside(
    spark, checker, model
):
    def get_boundary_values(rule: Rule) -> list:
        low, high = (
            TODAY if rule.parameters.get(bound) == AS_OF else rule.parameters.get(bound)
            for bound in ("min", "max")
        )
        step = timedelta(1) if isinstance(low, date) else Decimal("0.0001")
        return [low - step, low + 0 * step] + (
            [] if high is None else [high + 0 * step, high + step]
        )

    rules = [
        rule for rule in get_model_rules(model, shop_rules()) if rule.kind == "between"
    ]
    fields = (
        f"{rule.column} {'date' if isinstance(get_boundary_values(rule)[0], date) else 'decimal(20, 4)'}"
        for rule in rules
    )
    df = frame(
        spark,
        ", ".join(fields),
        [{rule.column: value} for rule in rules for value in get_boundary_values(rule)],
    )
    assert [result.failures for result in checker.check(df, rules)[1]] == [
        len(rule.parameters) for rule in rules
    ]


def test_rows_are_annotated_with_violated_rules(spark, checker):
    annotated_df = checker.with_broken_rules(things(spark), RULES[:3])
    expected = [
        (1, None),
        *[(2, "id_unique,id_relationships")] * 3,
        (None, "id_not_null"),
    ]
    assert collect_rows(annotated_df, "id", "broken_rules") == expected


def test_failing_values_include_row_counts(spark, checker):
    assert collect_rows(
        checker.failing_values(things(spark), RULES[:5]),
        "column_name",
        "rule",
        "value",
        "row_count",
    ) == [
        ("code", "regex", "b\n", 1),
        ("code", "unique", "a", 2),
        ("id", "not_null", None, 1),
        ("id", "relationships", "2", 3),
        ("id", "unique", "2", 3),
    ]


def test_failing_values_reconcile_with_rule_failure_counts(spark, messy_shop):
    failure_counts = Counter()
    for model, column, rule, _, row_count in collect_rows(
        dq_failing_values(spark, messy_shop)
    ):
        failure_counts[model, column, rule] += 1 if rule == "unique" else row_count
    spec_output = run_sql(messy_shop, spec_sql("dq_rule_results"))
    results = collect_rows(spec_output, "model", "column_name", "rule", "failures")
    assert failure_counts == {result[:3]: result[3] for result in results if result[3]}


def test_union_of_clean_and_quarantined_customers_matches_staging(
    spark, warehouse, messy_shop
):
    quarantined_df = queries.dq_quarantine_customers(
        spark, messy_shop, warehouse.folder
    ).drop("broken_rules")
    staged_df = distinct_customers(read_input(spark, messy_shop, "shop_customers"))
    assert collect_rows(
        quarantined_df.union(warehouse.table("clean/customers").read())
    ) == collect_rows(staged_df)


def test_no_order_is_split_between_clean_and_quarantine_tables(
    spark, warehouse, messy_shop
):
    quarantined_ids = set(
        collect_rows(
            queries.dq_quarantine_orders(spark, messy_shop, warehouse.folder),
            "order_id",
        )
    )
    orders_df = completed_orders(read_input(spark, messy_shop, "shop_orders"))
    items_df = read_input(spark, messy_shop, "shop_order_items").dropna(
        subset="order_item_id"
    )

    for name, source_df in {
        "orders": orders_df,
        "order_items": items_df.join(orders_df, "order_id", "left_semi"),
    }.items():
        clean_df, quarantined_df = (
            warehouse.table(f"{zone}/{name}").read() for zone in ("clean", "quarantine")
        )
        assert ordered(
            collect_rows(clean_df) + collect_rows(quarantined_df)
        ) == collect_rows(source_df, *clean_df.columns)
        assert quarantined_ids.isdisjoint(collect_rows(clean_df, "order_id"))
        assert quarantined_ids.issuperset(collect_rows(quarantined_df, "order_id"))
