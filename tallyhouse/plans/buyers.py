"""Incrementally refresh the customer mart from landed customers, orders and items.

Only the customers affected by the landed rows are recomputed. For the rest, the date-dependent metrics (idle days,
stage and age) are rolled forward from the values already in the mart.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.ingest.changes import stage_upsert
from tallyhouse.models import staging
from tallyhouse.models.customers import advance_metrics, customer_metrics_from_staging
from tallyhouse.models.project import RunContext
from tallyhouse.operators.joins import skew_join, having_key, anti_join
from tallyhouse.schemas import (
    BIGINT,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    Feed,
    build_schema,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizing import bounded_tasks
from tallyhouse.sources.table import StagedCommit, commit_atomically
from tallyhouse.sources.warehouse import Warehouse

Tables = Mapping[Feed, DataFrame]


def refresh_buyers(
    warehouse: Warehouse, landing_tables: Tables, context: RunContext
) -> DataFrame:
    """Upsert the three landing tables, refresh the published customer mart, and return it with a `touched` flag.

    The base tables and the mart are committed atomically, and the refresh is idempotent. The result equals a full
    rebuild, provided that the mart was consistent with the base tables beforehand. Rows with a null key stay in
    their landing table, since no model counts them.
    """
    base_tables = {feed: warehouse.base(feed).read() for feed in landing_tables}
    with bounded_tasks(
        warehouse.spark, [*base_tables.values(), *landing_tables.values()]
    ):
        mart, affected_ids = _commit_refresh(
            warehouse, base_tables, landing_tables, context
        )
    flagged = skew_join(
        mart, affected_ids.withColumn("touched", lit(True)), "customer_id", "left"
    )
    return flagged.fillna(False, ["touched"])


def _commit_refresh(
    warehouse: Warehouse,
    base_tables: Tables,
    landing_tables: Tables,
    context: RunContext,
) -> tuple[DataFrame, DataFrame]:
    """Commit the refresh, and return the mart and the affected customer ids."""
    mart = warehouse.model("customer_metrics")
    affected_ids_table = warehouse.table(
        "state/refreshed_customers", build_schema(customer_id=BIGINT)
    )
    built_as_of = date.fromisoformat(mart.note("as_of"))

    def stage_feed(feed: Feed) -> tuple[DataFrame, StagedCommit | None]:
        return stage_upsert(
            warehouse.base(feed),
            feed,
            landing_tables[feed],
            context.batch_id,
            with_unkeyed=False,
        )

    upserts = dict(
        zip(
            landing_tables,
            run_concurrently(warehouse.spark, stage_feed, landing_tables),
        )
    )
    staged_commits = {feed: staged for feed, (_, staged) in upserts.items() if staged}
    if staged_commits or built_as_of != context.as_of:
        staged_ids = affected_ids_table.draft(
            _find_affected_customers(
                base_tables, {feed: changes for feed, (changes, _) in upserts.items()}
            )
        )
        updated_tables = base_tables | {
            feed: staged.read() for feed, staged in staged_commits.items()
        }
        unaffected = advance_metrics(
            anti_join(mart.read(), staged_ids.read()), built_as_of, context.as_of
        )
        staged_mart = mart.draft(
            unaffected.unionByName(
                _compute_customer_metrics(staged_ids.read(), updated_tables, context)
            )
        )
        commit_atomically(
            [
                staged_mart.noting({"as_of": str(context.as_of), "build": None}),
                staged_ids,
                *staged_commits.values(),
            ]
        )
    return mart.read(), affected_ids_table.read()


def _find_affected_customers(base_tables: Tables, changes: Tables) -> DataFrame:
    """Return the ids of changed customers, and of the old and new owners of orders that changed or had item changes."""
    overwritten_items = having_key(
        base_tables[ORDER_ITEMS], changes[ORDER_ITEMS].select(ORDER_ITEMS.key)
    )
    order_ids = _union_column(
        "order_id", changes[ORDERS], changes[ORDER_ITEMS], overwritten_items
    )
    return _union_column(
        "customer_id",
        changes[CUSTOMERS],
        changes[ORDERS],
        having_key(base_tables[ORDERS], order_ids),
    ).distinct()


def _compute_customer_metrics(
    customer_ids: DataFrame, tables: Tables, context: RunContext
) -> DataFrame:
    orders = staging.stg_orders(tables[ORDERS])
    order_ids = materialize(
        having_key(orders, customer_ids).select("order_id").distinct(), "order-ids"
    )
    # Items are counted once per order row with the same order id, including rows that belong to other customers.
    return customer_metrics_from_staging(
        staging.stg_customers(
            having_key(tables[CUSTOMERS], customer_ids), context.as_of
        ),
        having_key(orders, order_ids),
        having_key(staging.stg_order_items(tables[ORDER_ITEMS]), order_ids),
        context.as_of,
        context.run_time,
    )


def _union_column(column: str, *dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, (df.select(column) for df in dfs)).dropna()
