"""Slowly changing dimension (SCD Type 2) history and as-of price joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.numbers import as_double
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import highest, in_order, lowest, total
from tallyhouse.operators.versions import LANDING_ORDER
from tallyhouse.schemas import Feed
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def write_scd2_history(
    warehouse: Warehouse, feed: Feed, stored_df: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Write and return the SCD Type 2 table `history/<feed>`, using stored rows as the initial versions.

    Rows with a null key and stored rows with conflicting values for the same key are excluded and written to
    `quarantine/history_<feed>` with the reason.
    """
    key = feed.key
    stored_states_df = stored_df.filter(isnotnull(key)).select(feed.columns).distinct()
    conflicting_keys_df = materialize(
        stored_states_df.groupBy(key).count().filter("count > 1").select(key),
        "contradictions",
    )

    valid_stored_df = skew_join(stored_states_df, conflicting_keys_df, key, "left_anti")
    states_df = landed_df.filter(isnotnull(key)).unionByName(
        valid_stored_df, allowMissingColumns=True
    )
    null_key_df = landed_df.unionByName(stored_df, allowMissingColumns=True).filter(
        isnull(key)
    )
    quarantine_df = null_key_df.withColumn("reason", lit("no_id")).unionByName(
        skew_join(stored_df, conflicting_keys_df, key, "left_semi").withColumn(
            "reason", lit("contradiction")
        ),
        allowMissingColumns=True,
    )

    tables = {
        f"history/{feed.name}": build_scd2_versions(
            feed, states_df, at_most=stored_df.count() + landed_df.count()
        ),
        f"quarantine/history_{feed.name}": quarantine_df,
    }
    history_df, _ = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(tables[name]),
        tables,
    )
    return history_df


def build_scd2_versions(
    feed: Feed, states_df: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Drop consecutive duplicate states per key and add validity intervals. Rows with a null `landed_at` sort first."""
    state = struct(*feed.value_columns)
    return (
        in_order(states_df, [feed.key], LANDING_ORDER, at_most)
        .fold(
            earlier={"previous": highest(struct(*LANDING_ORDER, state.alias("state")))}
        )
        .transform(
            lambda df: df.filter(~state.eqNullSafe(col("previous.state"))).drop(
                "previous"
            )
        )
        .fold(
            earlier={"versions_before": total(lit(1))},
            later={"valid_to": lowest(col("landed_at"))},
        )
        .rows.select(
            *feed.columns,
            (col("versions_before") + 1).cast("int").alias("version"),
            col("landed_at").alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
    )


def join_prices_as_of(
    landed_items_df: DataFrame,
    landed_products_df: DataFrame,
    stored_products_df: DataFrame,
) -> DataFrame:
    """Join each landed item to the list price in effect when it landed, along with the source of that price.

    Items and prices are unioned into one timeline per product, so each item matches at most one price. The highest
    stored price is the initial price, and a price sorts before an item with the same landing timestamp.
    """

    def tag_prices(df: DataFrame, source: str) -> DataFrame:
        return df.withColumns({"price_source": lit(source), "is_item": lit(False)})

    items_df = landed_items_df.select(
        *LANDING_ORDER, "order_item_id", "product_id", "unit_price"
    )
    landed_prices_df = tag_prices(
        landed_products_df.select(*LANDING_ORDER, "product_id", "price"), "landed"
    )
    stored_prices_df = tag_prices(
        stored_products_df.groupBy("product_id").agg(F.max("price").alias("price")),
        "stored",
    )
    prices_df = landed_prices_df.unionByName(
        stored_prices_df, allowMissingColumns=True
    ).filter("product_id IS NOT NULL")
    timeline_df = items_df.withColumn("is_item", lit(True)).unionByName(
        prices_df, allowMissingColumns=True
    )

    price_struct = when(
        ~col("is_item"), struct(*LANDING_ORDER, "price", "price_source")
    )
    return (
        in_order(timeline_df, ["product_id"], ["landed_at", "is_item", "landing_id"])
        .fold(earlier={"in_force": highest(price_struct)})
        .rows.filter("is_item")
        .select(
            "landing_id",
            "order_item_id",
            "product_id",
            "unit_price",
            col("in_force.price").alias("list_price"),
            coalesce("in_force.price_source", lit("none")).alias("price_source"),
            as_double(col("unit_price") - col("in_force.price")).alias("price_gap"),
        )
    )
