"""Read published models by name from any session, given only the warehouse directory.

A build persists the rows of a table, but only the as-of date of a view. Views are evaluated against the current base
tables at read time. Marts are stored unsorted, and their declared sort order is applied on read.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, struct, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.models.project import MODELS, RunContext
from tallyhouse.operators.ordered import highest, in_order, total
from tallyhouse.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from tallyhouse.sources.warehouse import Warehouse

_DASHBOARD_SCHEMA = build_schema(
    model=STRING,
    position=BIGINT,
    sort_rank=BIGINT,
    month=DATE,
    product_id=BIGINT,
    country=STRING,
    city=STRING,
    revenue=DOUBLE,
    total_orders=BIGINT,
    total_active_customers_this_month=BIGINT,
)
_DASHBOARD_COLUMN_ALIASES = {
    "activity_month": "month",
    "net_revenue": "revenue",
    "total_revenue": "revenue",
    "total_spent": "revenue",
}


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a published model in its declared sort order, if any. Raises `FileNotFoundError` if it is unpublished."""
    model, table = MODELS[name], warehouse.model(name)
    if not model.is_view:
        return model.in_order(table.read())
    if not (as_of := table.note("as_of")):
        raise FileNotFoundError(f"No view has been published in {table.folder}")
    return model.apply(warehouse.base_tables(), RunContext(date.fromisoformat(as_of)))


def published_models(warehouse: Warehouse, context: RunContext) -> dict[str, DataFrame]:
    """Return the published tables and the views evaluated for `context`, and register each as a temp view."""
    base_tables = warehouse.base_tables()
    relations = {}
    for name, model in MODELS.items():
        if model.is_view or warehouse.model(name).exists():
            relations[name] = (
                model.apply(base_tables, context)
                if model.is_view
                else warehouse.model(name).read()
            )
            model.in_order(relations[name]).createOrReplaceTempView(name)
    return relations


def register_models(warehouse: Warehouse, database: str) -> None:
    """Expose each published table to dashboards as a persistent view in `database`, in its declared sort order."""
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, model in MODELS.items():
        if not model.is_view and warehouse.model(name).exists():
            direction = "DESC NULLS FIRST" if model.descending else "ASC NULLS LAST"
            warehouse.model(name).register(
                f"{database}.{name}", [f"{col} {direction}" for col in model.order]
            )


def read_ranked_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a sorted mart, adding a 1-based row number (`position`) and a rank shared by ties (`sort_rank`)."""
    model = MODELS[name]
    df = warehouse.model(name).read()
    sort_exprs = (
        (isnotnull(col), -F.col(col)) if model.descending else (isnull(col), col)
        for col in model.order
    )
    keyed_df = df.withColumns(
        {
            "sort_key": struct(*(struct(*exprs) for exprs in sort_exprs)),
            "stored_at": struct("_metadata.file_name", "_metadata.row_index"),
        }
    )
    # The max of this struct over the preceding rows identifies the first row with the greatest sort key so far.
    tie_start = struct("sort_key", (-F.col("before")).alias("negated"))
    rank_offset = when(
        F.col("run.sort_key") == F.col("sort_key"), -F.col("run.negated")
    ).otherwise(F.col("before"))
    numbered = in_order(keyed_df, [], ["sort_key", "stored_at"]).fold(
        earlier={"before": total(lit(1))}
    )
    return numbered.fold(earlier={"run": highest(tie_start)}).rows.select(
        (F.col("before") + 1).alias("position"),
        (rank_offset + 1).alias("sort_rank"),
        *df.columns,
    )


def dashboard_rows(warehouse: Warehouse) -> DataFrame:
    """Union the ranked rows of all sorted marts, mapping their key metrics to a common schema."""

    def read_for_dashboard(name: str) -> DataFrame:
        ranked_df = read_ranked_rows(warehouse, name).withColumnsRenamed(
            _DASHBOARD_COLUMN_ALIASES
        )
        return ranked_df.withColumn("model", lit(name)).to(_DASHBOARD_SCHEMA)

    mart_names = [name for name, model in MODELS.items() if model.order]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(warehouse.spark, read_for_dashboard, mart_names),
    )
