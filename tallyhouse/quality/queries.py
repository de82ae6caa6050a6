"""Data quality reports for the tables in `data_dir`. Any output is written to `output_dir`."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.models.project import (
    MODELS,
    RunContext,
    derive_models,
    get_upstream_feeds,
)
from tallyhouse.quality import integrity, quarantine, repair
from tallyhouse.quality.checks import RuleChecker
from tallyhouse.quality.profile import profile_columns
from tallyhouse.quality.results import (
    check_models,
    summarize_results_by_model,
    read_batch_results,
)
from tallyhouse.quality.rules import shop_rules
from tallyhouse.schemas import FEEDS
from tallyhouse.settings import DEFAULT_AS_OF
from tallyhouse.sources.inputs import read_base_tables, read_input
from tallyhouse.sources.warehouse import Warehouse


def rule_report(
    models: Collection[str],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: date,
) -> DataFrame:
    """Compute and validate `models`, returning one row per rule. Only the results are persisted, not the models."""
    warehouse = Warehouse(spark, output_dir)
    context = RunContext(as_of)
    rules = [rule for rule in shop_rules() if rule.model in models]
    unused_columns = {"shipping_address"} - {rule.column for rule in rules}
    relations = derive_models(
        models,
        read_base_tables(spark, data_dir, get_upstream_feeds(*models)),
        context,
        unused_columns,
    )
    check_models(warehouse, relations, rules, context)
    return read_batch_results(warehouse, context.batch_id)


def dq_rule_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run all 100 rules across all models and return each rule's severity and failure count."""
    return rule_report(MODELS, spark, data_dir, output_dir, as_of)


def check_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run all 100 rules without stopping on failures, persist the results, and return a pass/fail summary per model."""
    return summarize_results_by_model(
        dq_rule_results(spark, data_dir, output_dir, as_of)
    )


def dq_staging_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the 10 rules for the four staging models."""
    models = ("stg_customers", "stg_orders", "stg_order_items", "stg_products")
    return rule_report(models, spark, data_dir, output_dir, as_of)


def dq_customer_metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the 23 rules for the customer metrics mart and its upstream intermediate model."""
    return rule_report(
        ("int_customer_order_summary", "customer_metrics"),
        spark,
        data_dir,
        output_dir,
        as_of,
    )


def dq_customer_marts_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the 21 rules for the customer order summary and customer summary marts."""
    return rule_report(
        ("customer_order_summary", "customers_summary"),
        spark,
        data_dir,
        output_dir,
        as_of,
    )


def dq_period_marts_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the 28 rules for the monthly sales, daily item and retention marts."""
    models = (
        "monthly_sales_summary",
        "order_items_summary",
        "customer_retention_churn",
    )
    return rule_report(models, spark, data_dir, output_dir, as_of)


def dq_breakdown_marts_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the 18 rules for the payment, product and geography marts."""
    models = (
        "payment_method_analysis",
        "products_performance",
        "geographical_performance",
    )
    return rule_report(models, spark, data_dir, output_dir, as_of)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the base tables, distinguishing exact duplicates from conflicting rows."""
    return integrity.find_duplicate_keys(read_base_tables(spark, data_dir))


def repair_base_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate each base table by key, keeping the most recently loaded row, and return the quarantined rows."""
    warehouse = Warehouse(spark, output_dir).adopt_base_tables(data_dir)
    load_times = repair.get_batch_load_times(read_input(spark, data_dir, "run_log"))
    run_concurrently(
        spark, lambda feed: repair.repair_keys(warehouse, feed, load_times), FEEDS
    )
    return repair.read_removed_rows(warehouse)


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a missing customer, order or product."""
    return integrity.find_orphan_references(read_base_tables(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed orders whose billed total does not match the sum of their line items."""
    orders = read_input(spark, data_dir, "shop_orders")
    items = read_input(spark, data_dir, "shop_order_items")
    return integrity.reconcile_order_totals(orders, items)


def dq_quarantine_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Split staged customers into clean and quarantine tables, and return the quarantined rows with their violations."""
    customers = read_input(spark, data_dir, "shop_customers")
    return quarantine.quarantine_customers(
        Warehouse(spark, output_dir), customers, shop_rules(), RuleChecker(as_of, {})
    )


def dq_quarantine_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Quarantine orders with all their items if the order or any item fails a staging rule, and return those orders."""
    orders = read_input(spark, data_dir, "shop_orders")
    items = read_input(spark, data_dir, "shop_order_items")
    return quarantine.quarantine_orders(
        Warehouse(spark, output_dir),
        orders,
        items,
        shop_rules(),
        RuleChecker(as_of, {}),
    )


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, empty string and approximate distinct counts for every base table column."""
    profiles = (
        profile_columns(name, df)
        for name, df in read_base_tables(spark, data_dir).items()
    )
    return reduce(DataFrame.unionByName, profiles)
