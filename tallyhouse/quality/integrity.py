"""Integrity checks for the base tables, whose keys are not enforced: duplicates, orphans and mismatched totals."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.money import net_amount
from tallyhouse.functions.numbers import as_double, zero_if_null
from tallyhouse.models.staging import completed_orders, filter_items_with_id
from tallyhouse.operators.joins import skew_join
from tallyhouse.schemas import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed

# (child, parent) pairs. The child's foreign key column has the same name as the parent's key.
FOREIGN_KEYS = ((ORDERS, CUSTOMERS), (ORDER_ITEMS, ORDERS), (ORDER_ITEMS, PRODUCTS))


def find_duplicate_keys(base_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate keys in each base table. `versions` is 1 for exact duplicates and higher for conflicting rows."""

    def find_feed_duplicates(feed: Feed) -> DataFrame:
        df = base_tables[feed.base_table]
        # Duplicates are rare, so find them from the key column first and run the distinct counts only on those rows.
        duplicate_keys_df = (
            df.groupBy(feed.key).count().filter("count > 1").select(feed.key)
        )
        return (
            skew_join(df, duplicate_keys_df, feed.key, "left_semi")
            .groupBy(
                lit(feed.base_table).alias("table_name"),
                col(feed.key).alias("key_value"),
            )
            .agg(
                count("*").alias("row_count"),
                count_distinct(struct(*feed.value_columns)).alias("versions"),
                count_distinct("batch_id").alias("batches"),
            )
        )

    return reduce(DataFrame.unionByName, map(find_feed_duplicates, FEEDS))


def find_orphan_references(base_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys in orders and items that have no matching customer, order or product."""

    def find_orphans(child: Feed, parent: Feed) -> DataFrame:
        key = parent.key
        child_keys_df = base_tables[child.base_table].select(
            key, lit(False).alias("is_parent")
        )
        parent_keys_df = base_tables[parent.base_table].select(
            key, lit(True).alias("is_parent")
        )
        # Union and aggregate instead of joining, so partial aggregation reduces hot keys before the shuffle.
        return (
            child_keys_df.unionByName(parent_keys_df)
            .filter(isnotnull(key))
            .groupBy(col(key).alias("missing_id"))
            .agg(count("*").alias("child_rows"), bool_or("is_parent").alias("exists"))
            .filter(~col("exists"))
            .withColumns(
                {"child_table": lit(child.base_table), "column_name": lit(key)}
            )
            .select("child_table", "column_name", "missing_id", "child_rows")
        )

    return reduce(
        DataFrame.unionByName,
        (find_orphans(child, parent) for child, parent in FOREIGN_KEYS),
    )


def reconcile_order_totals(
    orders_df: DataFrame, items_df: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return completed orders whose billed total is missing, unverifiable, or differs from the sum of their items."""
    billed_df = (
        completed_orders(orders_df).select("order_id", "total_amount").distinct()
    )
    item_totals_df = (
        filter_items_with_id(items_df)
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            expr("count(quantity, unit_price, discount)").alias("complete_items"),
            F.sum(net_amount()).alias("value"),
        )
    )
    difference = col("total_amount") - zero_if_null("value")
    finding = (
        when(isnull("total_amount"), "no_total")
        .when(isnull("items"), "no_items")
        .when(col("complete_items") < col("items"), "incomplete_items")
        .when(F.abs(difference) > tolerance, "mismatch")
    )
    return (
        skew_join(billed_df, item_totals_df, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            zero_if_null("items").alias("item_rows"),
            as_double(zero_if_null("value")).alias("items_value"),
            as_double(difference).alias("difference"),
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )
