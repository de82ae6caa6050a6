"""Split staged rows into clean and quarantine tables according to the declared staging rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from tallyhouse.concurrency import run_concurrently
from tallyhouse.models.staging import (
    completed_orders,
    distinct_customers,
    filter_items_with_id,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.quality.checks import RuleChecker
from tallyhouse.quality.rules import Rule, get_model_rules
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import commit_atomically
from tallyhouse.sources.warehouse import Warehouse


def quarantine_customers(
    warehouse: Warehouse,
    customers_df: DataFrame,
    rules: Sequence[Rule],
    checker: RuleChecker,
) -> DataFrame:
    """Write `clean/customers` and `quarantine/customers`, and return the latter, which names the broken rules."""
    checked_df = checker.with_broken_rules(
        distinct_customers(customers_df), get_model_rules("stg_customers", rules)
    )
    checked_df = materialize(checked_df, "judged-customers")
    _publish_atomically(
        warehouse,
        {
            "clean/customers": checked_df.filter("broken_rules IS NULL").drop(
                "broken_rules"
            ),
            "quarantine/customers": checked_df.filter("broken_rules IS NOT NULL"),
        },
    )
    return warehouse.table("quarantine/customers").read()


def quarantine_orders(
    warehouse: Warehouse,
    orders_df: DataFrame,
    items_df: DataFrame,
    rules: Sequence[Rule],
    checker: RuleChecker,
) -> DataFrame:
    """Quarantine every completed order that has an invalid row or item, together with all of its items.

    Writes `orders` and `order_items` under both `clean/` and `quarantine/`, and returns one row per quarantined
    order, also stored as `quarantine/held_orders`.
    """
    orders_df = completed_orders(orders_df)
    items_df = filter_items_with_id(items_df)

    def flag_invalid_rows(df: DataFrame, model: str, flag_col: str) -> DataFrame:
        return df.select(
            "order_id",
            checker.breaks_any(df, get_model_rules(model, rules)).alias(flag_col),
        )

    def build_count_exprs(flag_col: str, entity: str) -> list[Column]:
        return [
            count(flag_col).alias(f"{entity}_rows"),
            count_if(flag_col).alias(f"bad_{entity}_rows"),
        ]

    checked_df = (
        flag_invalid_rows(orders_df, "stg_orders", "is_bad_order")
        .unionByName(
            flag_invalid_rows(items_df, "stg_order_items", "is_bad_item"),
            allowMissingColumns=True,
        )
        .groupBy("order_id")
        .agg(
            *build_count_exprs("is_bad_order", "order"),
            *build_count_exprs("is_bad_item", "item"),
        )
        .filter("order_rows > 0")
    )
    checked_df = materialize(checked_df, "judged-orders")
    is_quarantined = expr("bad_order_rows > 0 OR bad_item_rows > 0")
    quarantined_df = checked_df.filter(is_quarantined)
    clean_df = checked_df.filter(~is_quarantined)
    _publish_atomically(
        warehouse,
        {
            "clean/orders": skew_join(
                orders_df, quarantined_df, "order_id", "left_anti"
            ),
            "clean/order_items": skew_join(items_df, clean_df, "order_id", "left_semi"),
            "quarantine/orders": skew_join(
                orders_df, quarantined_df, "order_id", "left_semi"
            ),
            "quarantine/order_items": skew_join(
                items_df, quarantined_df, "order_id", "left_semi"
            ),
            "quarantine/held_orders": quarantined_df,
        },
    )
    return warehouse.table("quarantine/held_orders").read()


def _publish_atomically(warehouse: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Publish the tables in one atomic commit, so an interrupted run updates either all of them or none."""
    commit_atomically(
        run_concurrently(
            warehouse.spark,
            lambda name: warehouse.table(name).draft(tables[name]),
            tables,
        )
    )
